"""Training-data operators: filtering, deduplicating, scanning and tokenising a text corpus."""
