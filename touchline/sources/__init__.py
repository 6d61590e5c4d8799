"""Readers and writers for stored tables, CSV folders and fetched pages."""
