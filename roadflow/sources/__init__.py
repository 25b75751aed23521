"""Readers and writers for the landing zone, raw store, curated layer, databases and map files."""
