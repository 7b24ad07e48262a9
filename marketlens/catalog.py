"""Every query by name, as a function of (spark, tables folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    audit,
    baskets,
    customers,
    delivery,
    late_risk,
    marts,
    measures,
    nearby,
    payments,
    quality,
    repurchase,
    revenue,
    reviewing,
    sellers,
    shipping,
    sketches,
    warehouse,
    warehouse_update,
)
from marketlens.sources import csv_ingest
from marketlens.streaming import jobs, overdue

Job = Callable[[SparkSession, str], DataFrame]

# Jobs that store results as well as returning them.
STORING_JOBS: dict[str, Job] = {
    "warehouse_load": warehouse.warehouse_load,
    "warehouse_update": warehouse_update.warehouse_update,
    "publish_marts": warehouse.publish_marts,
    "csv_ingest": csv_ingest.csv_table,
    "delivery_audit_insert": audit.store_new_deliveries,
    "delivery_audit_backfill": audit.store_filled_scores,
    "delivery_audit_refresh": audit.delivery_audit_refresh,
    "people_overlap_approx": sketches.people_overlap_approx,
    "order_volume_stream": jobs.order_volume_stream,
    "payment_method_stream": jobs.payment_method_stream,
    "delivery_audit_stream": jobs.delivery_audit_stream,
    "overdue_orders_stream": overdue.overdue_orders_stream,
}


def all_jobs() -> dict[str, Job]:
    """Batch form of every query, keyed by query name."""
    found: dict[str, Job] = {}
    modules = (
        quality, revenue, customers, repurchase, reviewing, baskets, sellers, delivery, late_risk, shipping, nearby,
        payments, marts, measures, audit, sketches, warehouse,
    )
    for mod in modules:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and hasattr(fn, "job") and getattr(fn, "__module__", "") == mod.__name__:
                found[name] = fn.job
    found.update(STORING_JOBS)
    return dict(sorted(found.items()))
