"""Input schemas, table loading and writers."""
