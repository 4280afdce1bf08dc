"""Data sources and sinks: delimited files, JSON documents and the table store."""
