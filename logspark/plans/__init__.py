"""End-to-end jobs: the hour-partitioned log table and the ingest runs that fill it."""
