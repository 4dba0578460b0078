"""Table sources: the typed catalog and the delimited-text readers and writers."""
