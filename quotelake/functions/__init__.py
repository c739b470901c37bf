"""Column expressions: locale-aware parsing, spreads and JSON encoding."""
