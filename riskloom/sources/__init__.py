"""Data sources: landing tables, report files on disk, and CSV, JSON and XML stored in a string column."""
