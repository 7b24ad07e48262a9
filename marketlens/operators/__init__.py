"""General DataFrame operators used by the marketplace queries."""
