"""New records in the stored warehouse.  All records are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import warehouse
from marketlens.plans.warehouse_update import update_warehouse, warehouse_update
from marketlens.sources import schemas
from marketlens.sources.csv_ingest import csv_table
from marketlens.sources.tables import Marketplace, read_table

DAY = dt.datetime(2021, 5, 4)


def order(key, status="delivered"):
    return (key, "c1", status, DAY, None, None, None, DAY)


def point(city):
    return ("01000", Decimal("-23.5"), Decimal("-46.6"), city, "SP")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name][0])


@pytest.fixture()
def loaded(spark, scratch_dir):
    """A warehouse of three orders and two points; the other tables are empty."""
    tables = {"market_orders": [order("a"), order("b"), order("c")], "geolocation": [point("x"), point(None)]}
    for name in schemas.TABLES:
        frame(spark, name, tables.get(name, [])).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    warehouse.warehouse_load(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    return f"{scratch_dir}/out"


def counts(result):
    return {r[0]: tuple(r)[1:] for r in result.collect()}


def test_new_changed_equal_and_broken_records(spark, loaded):
    records = {
        "market_orders": frame(spark, "market_orders", [
            order("a"), order("a"), order("b", "canceled"), order("d"), order(None), order("c", "x"), order("c", "y"),
        ]),
        "geolocation": frame(spark, "geolocation", [point("x"), point(None), point("y")]),
    }
    first = counts(update_warehouse(spark, loaded, records))
    assert first["market_orders"] == (7, 1, 1, 1, 3, 4)
    assert first["geolocation"] == (3, 1, 0, 2, 0, 3)
    assert first["products"] == (0,) * 6
    assert first["order_master"][:5] == (None,) * 5
    folder = warehouse.latest_load(spark, loaded)
    orders = read_table(spark, folder, "market_orders")
    assert {(r.order_id, r.order_status) for r in orders.collect()} == {
        ("a", "delivered"), ("b", "canceled"), ("c", "delivered"), ("d", "delivered"),
    }
    rules = spark.read.parquet(f"{folder}/quarantine").groupBy("table_name", "rule").count().collect()
    assert set(map(tuple, rules)) == {("market_orders", "null_key", 1), ("market_orders", "conflicting_key", 2)}

    again = counts(update_warehouse(spark, loaded, records))
    assert again["market_orders"] == (7, 0, 0, 3, 3, 4)
    assert warehouse.latest_load(spark, loaded) == folder


def test_a_stopped_update_changes_nothing_and_can_start_again(spark, loaded, monkeypatch):
    before = warehouse.latest_load(spark, loaded)
    records = {"market_orders": frame(spark, "market_orders", [order("d")])}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(warehouse, "write_marts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            update_warehouse(spark, loaded, records)
    assert warehouse.latest_load(spark, loaded) == before
    assert counts(update_warehouse(spark, loaded, records))["market_orders"] == (1, 1, 0, 0, 0, 4)


def test_a_malformed_record_changes_nothing(spark, loaded, scratch_dir):
    before = warehouse.latest_load(spark, loaded)
    header = ",".join(schemas.TABLES["category_translation"][0].fieldNames())
    files = [(1, "category_translation", f"{header}\na,b\n"), (2, "category_translation", f"{header}\na,b,c\n")]
    spark.createDataFrame(files, "file_id long, table_name string, content string").write.parquet(f"{scratch_dir}/new/csv_files.parquet")
    with pytest.raises(Exception, match="MALFORMED|alformed"):
        warehouse_update(spark, f"{scratch_dir}/new", loaded)
    assert warehouse.latest_load(spark, loaded) == before


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_files_of_all_tables(spark, tables, request, scratch_dir):
    path = request.getfixturevalue(tables)
    if not os.path.exists(f"{path}/csv_files.parquet"):
        pytest.skip("no CSV files there")
    found = counts(warehouse_update(spark, path, scratch_dir))
    folder = warehouse.latest_load(spark, scratch_dir)
    loaded = f"{scratch_dir}/v000000001"
    for name, (_, key) in schemas.TABLES.items():
        read, inserted, replaced, unchanged, broken, stored = found[name]
        records = csv_table(spark, path, name)
        assert read == records.count() and inserted + replaced + unchanged + broken == records.distinct().count()
        now, then = read_table(spark, folder, name), read_table(spark, loaded, name)
        assert stored == now.count() == then.count() + inserted
        # Rows that left are those replaced, and rows that came are among the records.
        assert then.exceptAll(now).count() == replaced and now.exceptAll(then).exceptAll(records.distinct()).isEmpty()
        if key:
            assert now.groupBy(*key).count().where(F.col("count") > 1).isEmpty()
    assert sum(found[name][1] for name in schemas.TABLES) > 0
    marts = warehouse.write_marts(Marketplace.from_path(spark, folder), f"{scratch_dir}/marts")
    for name in marts:
        assert spark.read.parquet(f"{scratch_dir}/marts/{name}.parquet").count() == found[name][5]
