"""Statistical models fitted to daily bars."""
