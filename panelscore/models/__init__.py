"""Models fitted to ratings. Parameters that grow with the data are stored in tables."""
