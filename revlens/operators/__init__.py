"""DataFrame operators over review tables."""
