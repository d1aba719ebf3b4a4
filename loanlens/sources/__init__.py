"""I/O for input formats, report formats, scratch storage and persisted tables."""
