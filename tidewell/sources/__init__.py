"""Schema definitions, readers and writers."""
