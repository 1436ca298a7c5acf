"""Sources: archive extraction, line-table parsing, member selection, municipality feed."""
