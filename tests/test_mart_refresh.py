"""The stored order master follows its tables and rewrites only months that changed."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import mart_refresh, warehouse
from marketlens.plans.marts import order_master
from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace


def rows(df):
    return sorted(map(str, df.collect()))


def with_orders(t, change):
    frames = {name: t.table(name) for name in schemas.TABLES}
    return Marketplace.from_frames(frames | {"market_orders": change(t.orders)})


def folders(target):
    return {os.path.join(base, d) for base, names, _ in os.walk(f"{target}/rows") for d in names if d.startswith("written=")}


def changed(result):
    return {str(r.order_month)[:7] for r in result.collect() if r.changed}


def test_refresh_rewrites_only_changed_months(spark, sf0001, scratch_dir):
    t = Marketplace.from_path(spark, sf0001)
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    # Made-up earlier state: one month is missing, and one order's status differs in another.
    one = t.orders.join(t.items, "order_id", "left_semi").where(month == "2020-11").agg(F.min("order_id")).first()[0]
    status = F.when(F.col("order_id") == one, F.lit("created")).otherwise(F.col("order_status"))
    earlier = with_orders(t, lambda o: o.where(month != "2021-03").withColumn("order_status", status))
    stored = mart_refresh.StoredOrderMaster(spark, scratch_dir)
    assert stored.read() is None
    first = stored.refresh(earlier)
    assert len(changed(first)) == first.count() > 5
    assert rows(stored.read()) == rows(order_master(earlier))

    before = folders(scratch_dir)
    assert changed(stored.refresh(t)) == {"2020-11", "2021-03"}
    assert len(folders(scratch_dir) - before) == 2
    assert stored.read().dtypes == order_master(t).dtypes
    assert rows(stored.read()) == rows(order_master(t))

    before = folders(scratch_dir)
    again = stored.refresh(t)
    assert changed(again) == set() and folders(scratch_dir) == before
    assert stored.manifests.versions() == [1, 2]
    assert sum(r.row_count for r in again.collect()) == order_master(t).count()

    # A month that is gone leaves the mart, and repeated input rows change nothing.
    less = with_orders(t, lambda o: o.where(month != "2021-03").union(o.where(month == "2020-12")))
    assert changed(stored.refresh(less)) == set()
    assert rows(stored.read()) == rows(order_master(less))


def test_first_refresh_builds_the_mart_once(spark, sf0001, scratch_dir, monkeypatch):
    compared = []
    monkeypatch.setattr(mart_refresh, "month_fingerprints", lambda m, f=mart_refresh.month_fingerprints: compared.append(m) or f(m))
    mart_refresh.StoredOrderMaster(spark, scratch_dir).refresh(Marketplace.from_path(spark, sf0001))
    assert len(compared) == 1 and compared[0].inputFiles()[0].startswith(f"file://{scratch_dir}")


def test_a_later_refresh_builds_the_mart_once(spark, sf0001, scratch_dir, monkeypatch):
    t = Marketplace.from_path(spark, sf0001)
    stored = mart_refresh.StoredOrderMaster(spark, scratch_dir)
    stored.refresh(with_orders(t, lambda o: o.where("order_purchase_timestamp < '2021-03-01'")))
    read = []
    monkeypatch.setattr(mart_refresh, "month_fingerprints", lambda m, f=mart_refresh.month_fingerprints: read.extend(m.inputFiles()) or f(m))
    assert changed(stored.refresh(t))
    # Months are compared, and those that changed written, from rows built before.
    assert read and not any(f"{sf0001}/" in file for file in read)


def test_a_filter_on_the_month_reads_only_that_month(spark, sf0001, scratch_dir):
    stored = mart_refresh.StoredOrderMaster(spark, scratch_dir)
    stored.refresh(Marketplace.from_path(spark, sf0001))
    one = stored.read().where("order_month = TIMESTAMP_NTZ'2020-11-01 00:00:00'")
    assert one.inputFiles() and one.count() > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_a_stopped_refresh_leaves_the_earlier_mart(spark, sf0001, scratch_dir, monkeypatch):
    t = Marketplace.from_path(spark, sf0001)
    earlier = with_orders(t, lambda o: o.where("order_purchase_timestamp < '2021-03-01'"))
    stored = mart_refresh.StoredOrderMaster(spark, scratch_dir)
    stored.refresh(earlier)

    def stop(self, df):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(mart_refresh.VersionedTable, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            stored.refresh(t)
    assert rows(stored.read()) == rows(order_master(earlier))
    stored.refresh(t)
    assert rows(stored.read()) == rows(order_master(t))


def test_marts_of_empty_tables(spark, scratch_dir):
    for name, (schema, _) in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    path = f"{scratch_dir}/in"
    assert {r.row_count for r in warehouse.publish_marts(spark, path, f"{scratch_dir}/out").collect()} == {0}
    assert spark.table("order_master").columns == order_master.job(spark, path).columns
    stored = mart_refresh.StoredOrderMaster(spark, f"{scratch_dir}/stored")
    assert stored.refresh(Marketplace.from_path(spark, path)).count() == 0
    assert stored.read().count() == 0
