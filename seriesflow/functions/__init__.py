"""Column expressions for TIMESTAMP_NTZ arithmetic, strict parsing and the JSON wire format."""
