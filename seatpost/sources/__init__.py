"""Data I/O: schema definitions, input tables and the output store."""
