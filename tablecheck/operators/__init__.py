"""operators of tablecheck."""
