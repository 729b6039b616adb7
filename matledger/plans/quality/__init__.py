"""Data quality checks for the log, the catalogs and the stored tables."""
