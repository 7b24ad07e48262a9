import os

from marketlens.__main__ import main
from marketlens.catalog import all_jobs


def test_catalog_names_every_query():
    names = set(all_jobs())
    assert {"monthly_revenue", "rfm_scores", "warehouse_load", "order_volume_stream"} <= names
    assert len(names) >= 80


def test_cli_writes_the_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    assert main(["monthly_revenue", sf0001, out]) == 0
    back = spark.read.parquet(out).orderBy("month").collect()
    from marketlens.plans import revenue

    assert back == revenue.monthly_revenue.job(spark, sf0001).collect()
