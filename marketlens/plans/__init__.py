"""The marketplace queries, grouped by subject."""
