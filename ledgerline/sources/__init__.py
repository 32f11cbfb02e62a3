"""Sources: raw line tables, raw text files, CSV with a header, JSON Lines."""
