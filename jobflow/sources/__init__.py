"""Readers: base tables, fetched pages, feeds, dimension files, databases, lake."""
