"""Data sources and sinks: exported tables, the raw directory tree and the table store."""
