"""Data extraction from fetched pages and tracking of pages still to fetch."""
