"""operators for tradelens."""
