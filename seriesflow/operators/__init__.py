"""DataFrame operators on records and series."""
