"""Measures of published marts equal those over the raw tables; stored output outlasts the session."""

import os
import subprocess
import sys

from marketlens.functions.labels import delivery_class, register_delivery_class
from marketlens.plans import measures, warehouse
from marketlens.sources.tables import Marketplace


def test_measures_of_published_marts(spark, sf0001, scratch_dir):
    warehouse.publish_marts(spark, sf0001, scratch_dir)
    t = Marketplace.from_path(spark, sf0001)
    order_master, segments = spark.table("order_master"), spark.table("customer_segments")
    rows = lambda df: sorted(map(str, df.collect()))
    for name in (
        "revenue_trend_calendar", "top_categories", "revenue_by_state", "delivery_status_split",
        "seller_revenue_vs_review", "state_delivery_kpis", "mart_review_distribution", "revenue_kpis", "operations_kpis",
    ):
        assert rows(getattr(measures, f"{name}_of")(order_master)) == rows(getattr(measures, name)(t)), name
    for name in ("segment_profile", "customers_by_state", "new_vs_returning", "customer_kpis"):
        assert rows(getattr(measures, f"{name}_of")(segments)) == rows(getattr(measures, name)(t)), name


def test_a_sliced_measure_reads_only_its_years(spark, sf0001, scratch_dir):
    warehouse.publish_marts(spark, sf0001, scratch_dir)
    mart = spark.table("order_master")
    year = mart.agg({"order_year": "max"}).first()[0]
    sliced = measures.revenue_by_state_of(measures.slice_mart(mart, years=[year]))
    assert "PartitionFilters: [isnotnull(order_year" in sliced._jdf.queryExecution().executedPlan().toString()
    assert sum(r.gross_revenue for r in sliced.collect()) == mart.where(mart.order_year == year).agg({"price": "sum"}).first()[0]


def test_delivery_class_in_sql(spark, sf0001):
    register_delivery_class(spark)
    orders = Marketplace.from_path(spark, sf0001).orders
    dates = ("order_delivered_customer_date", "order_estimated_delivery_date")
    found = orders.selectExpr(f"delivery_class({', '.join(dates)}) AS a", "*").select("a", delivery_class(*dates).alias("b"))
    assert found.where("a != b").isEmpty() and found.select("a").distinct().count() > 2


SESSION = """
import sys
from pyspark.sql import SparkSession
from marketlens.plans import audit, warehouse
from marketlens.sources.storage import output_root
from marketlens.streaming import jobs

tables, folder = sys.argv[1:]
builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
spark = builder.config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", folder).getOrCreate()
stored = audit.store_new_deliveries(spark, tables)
streamed = jobs.delivery_audit_stream(spark, tables)
warehouse.publish_marts(spark, tables)
marts = warehouse.latest_marts(spark, output_root(spark, "marts", tables))
print("found", stored.count(), stored.agg({"flagged_at": "max"}).first()[0], streamed.count(),
      streamed.agg({"flagged_at": "max"}).first()[0], marts[-10:], sep="|")
"""


def test_a_second_session_goes_on_from_the_first(sf0001, scratch_dir):
    def session() -> list[str]:
        command = [sys.executable, "-c", SESSION, sf0001, scratch_dir]
        out = subprocess.run(command, capture_output=True, text=True, check=True, timeout=300, env=os.environ).stdout
        return next(line for line in out.splitlines() if line.startswith("found")).split("|")

    first, second = session(), session()
    assert first[1:5] == second[1:5] and first[1] == first[3] != "0"
    assert (first[5], second[5]) == ("v000000001", "v000000002")
    assert not os.path.exists(os.path.join(scratch_dir, "marketlens-stable"))
