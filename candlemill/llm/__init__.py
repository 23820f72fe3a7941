"""Prepare text corpora for language-model training: scoring, deduplication, scrubbing and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for an overview.
"""
