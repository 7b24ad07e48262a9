"""Column expressions shared by the marketplace queries."""
