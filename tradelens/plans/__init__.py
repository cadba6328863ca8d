"""plans for tradelens."""
