"""Readers and writers: CSV, the JSON feed, versioned tables and forecast files."""
