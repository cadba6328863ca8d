"""streaming for tradelens."""
