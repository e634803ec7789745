"""Column expressions for text, URLs, JSON and HTML."""
