"""Data sources and sinks: input tables, topics, the data lake, day folders, history files and stored tables."""
