"""functions of tablecheck."""
