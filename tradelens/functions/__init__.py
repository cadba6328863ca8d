"""functions for tradelens."""
