"""Table I/O: declared schemas, readers, writers and shared storage."""
