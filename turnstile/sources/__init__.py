"""Table sources and sinks: declared-schema scans, delimited text, writers."""
