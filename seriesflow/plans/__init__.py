"""End-to-end jobs: batch forecast, replay, ingest and refresh."""
