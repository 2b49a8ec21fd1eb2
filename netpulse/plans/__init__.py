"""Report plans over the gold and silver tables."""
