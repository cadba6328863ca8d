"""sources for tradelens."""
