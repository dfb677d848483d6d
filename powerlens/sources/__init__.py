"""Table readers and parsers of landed documents."""
