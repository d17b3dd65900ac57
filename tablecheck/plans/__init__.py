"""plans of tablecheck."""
