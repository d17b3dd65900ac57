"""sources of tablecheck."""
