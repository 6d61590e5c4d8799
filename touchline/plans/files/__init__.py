"""CSV import and export jobs."""
