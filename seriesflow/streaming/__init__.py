"""Structured Streaming jobs for the JSON feed. Each recovers from its own directory on restart."""
