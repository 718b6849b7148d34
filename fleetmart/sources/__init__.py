"""Input schemas, table readers and table writers."""
