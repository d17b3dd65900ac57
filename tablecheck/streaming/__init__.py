"""streaming of tablecheck."""
