"""Schemas, table loading, ingest and storage of the marketplace tables."""

from marketlens.sources.tables import Marketplace, distinct_rows, query_job, read_table

__all__ = ["Marketplace", "distinct_rows", "query_job", "read_table"]
