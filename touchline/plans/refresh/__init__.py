"""Incremental refresh of the stored tables from fetched pages."""
