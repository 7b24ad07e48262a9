"""Files that differ from the declared tables fail instead of giving other results."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import customers, delivery, warehouse
from marketlens.sources import schemas
from marketlens.sources.csv_ingest import csv_ingest
from marketlens.sources.tables import read_table


def test_a_renamed_column_stops_a_query(spark, sf0001, scratch_dir):
    for name in schemas.TABLES:
        table = read_table(spark, sf0001, name)
        table.withColumnRenamed("customer_state", "state").write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(ValueError, match="customer_state"):
        delivery.delivery_by_state.job(spark, scratch_dir)


def write_payments(folder: str, header: str, row: str) -> str:
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(f"{header}\n{row}\n")
    return folder


# The payment rows are made up for the tests.
HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value"


def test_csv_with_a_bad_value_in_an_unused_column_fails(spark, scratch_dir):
    folder = write_payments(f"{scratch_dir}/bad", HEADER, "o1,1,voucher,many,10.00")
    with pytest.raises(Exception, match="many|MALFORMED"):
        csv_ingest(spark, folder, "order_payments").select("order_id").collect()


def test_csv_with_swapped_columns_fails(spark, scratch_dir):
    swapped = "payment_type,payment_sequential,order_id,payment_installments,payment_value"
    folder = write_payments(f"{scratch_dir}/swapped", swapped, "voucher,1,o1,1,10.00")
    with pytest.raises(Exception, match="header"):
        csv_ingest(spark, folder, "order_payments").collect()
    right = write_payments(f"{scratch_dir}/right", HEADER, "o1,1,voucher,1,10.00")
    assert [r.order_id for r in csv_ingest(spark, right, "order_payments").collect()] == ["o1"]


def test_rows_to_quarantine(spark):
    rows = [
        ("c1", "p1", "z", "city", "SP"), ("c1", "p1", "z", "city", "SP"),  # a repeated row
        ("c2", "p2", None, "x", "SP"), ("c2", "p2", "x", None, "SP"),  # differ only in which column is NULL
        (None, "p3", "z", "city", "SP"),
        ("c4", "p4", "z", "city", "SPX"),
        ("c5", "p5", "z", "city", None),
    ]
    good, bad = warehouse.split_rows("customers", spark.createDataFrame(rows, schemas.CUSTOMERS))
    assert sorted(r.customer_id for r in good.collect()) == ["c1", "c5"]
    found = sorted((r.customer_id or "", *r._ml_rules) for r in bad.collect())
    assert found == [("", "null_key"), ("c2", "conflicting_key"), ("c2", "conflicting_key"), ("c4", "customer_state_length")]


def test_rows_with_a_key_of_their_own_are_not_moved(spark, sf0001):
    from marketlens.sources.tables import read_table

    good, _ = warehouse.split_rows("market_orders", read_table(spark, sf0001, "market_orders"))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert good.count() == good.select("order_id").distinct().count() > 0


def test_one_person_with_half_of_all_orders(spark, sf0001):
    """The join by person may be split, as the aggregation has its own shuffle."""
    from marketlens.sources.tables import Marketplace

    t = Marketplace.from_path(spark, sf0001)
    half = F.when(F.crc32("customer_id") % 2 == 0, F.lit("p")).otherwise(F.col("customer_unique_id"))
    frames = {name: t.table(name) for name in schemas.TABLES}
    frames["customers"] = t.customers.withColumn("customer_unique_id", half)
    found = customers.first_two_purchases(Marketplace.from_frames(frames))
    plan = found._jdf.queryExecution().executedPlan().toString()
    above_join = plan[: plan.index("Join")]
    assert "Exchange hashpartitioning" in above_join
    times = sorted(
        r.order_purchase_timestamp
        for r in frames["market_orders"].distinct().where("order_status = 'delivered'")
        .join(frames["customers"].distinct().where("customer_unique_id = 'p'"), "customer_id").collect()
    )
    p = found.where("customer_unique_id = 'p'").first()
    assert (p.first_purchase, p.second_purchase, p.last_purchase) == (times[0], times[1], times[-1])
    assert p.delivered_orders == len(times) > 2
