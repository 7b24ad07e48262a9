import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import audit
from marketlens.sources.tables import read_table
from marketlens.streaming import jobs
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("name", ["order_volume_stream", "payment_method_stream"])
def test_stream_matches_batch(spark, odd, scratch_dir, name):
    df = getattr(jobs, name)(spark, odd, os.path.join(scratch_dir, name))
    assert_matches(df, duck(odd), getattr(jobs, name.upper() + "_SQL"))


def _split(spark, src, name, folder, parts):
    # The table cut into several files, oldest rows first, to feed a stream in pieces.
    df = read_table(spark, src, name).repartition(parts)
    df.write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name,table", [("order_volume_stream", "market_orders"), ("payment_method_stream", "order_payments")])
def test_stream_restart_neither_loses_nor_repeats(spark, odd, scratch_dir, name, table):
    staged = os.path.join(scratch_dir, "staged")
    _split(spark, odd, table, staged, 6)
    live = os.path.join(scratch_dir, "live", f"{table}.parquet")
    os.makedirs(live)
    files = sorted(f for f in os.listdir(f"{staged}/{table}.parquet") if f.endswith(".parquet"))
    state = os.path.join(scratch_dir, "state")
    run = getattr(jobs, name)
    for f in files[:3]:
        os.link(f"{staged}/{table}.parquet/{f}", f"{live}/{f}")
    run(spark, os.path.dirname(live), state, max_files_per_trigger=1)
    run(spark, os.path.dirname(live), state, max_files_per_trigger=1)  # a restart with nothing new
    for f in files[3:]:
        os.link(f"{staged}/{table}.parquet/{f}", f"{live}/{f}")
    df = run(spark, os.path.dirname(live), state, max_files_per_trigger=2)
    assert_matches(df, duck(odd), getattr(jobs, name.upper() + "_SQL"))


def test_audit_stream_equals_batch_insert(spark, odd, scratch_dir):
    state = os.path.join(scratch_dir, "audit_stream")
    streamed = jobs.delivery_audit_stream(spark, odd, state)
    again = jobs.delivery_audit_stream(spark, odd, state)
    batch = audit.delivery_audit_insert.job(spark, odd)
    cols = [c for c in audit.AUDIT_COLUMNS if c != "flagged_at"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert sorted(again.collect()) == sorted(streamed.collect())
    assert streamed.where(F.col("flagged_at").isNull()).count() == 0


def test_audit_stream_restart_adds_each_order_once(spark, odd, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    _split(spark, odd, "market_orders", staged, 5)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(f"{live}/market_orders.parquet")
    for name in ("customers", "order_reviews"):
        read_table(spark, odd, name).write.parquet(f"{live}/{name}.parquet")
    files = sorted(f for f in os.listdir(f"{staged}/market_orders.parquet") if f.endswith(".parquet"))
    state = os.path.join(scratch_dir, "state")
    for f in files[:2]:
        os.link(f"{staged}/market_orders.parquet/{f}", f"{live}/market_orders.parquet/{f}")
    jobs.delivery_audit_stream(spark, live, state, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f"{staged}/market_orders.parquet/{f}", f"{live}/market_orders.parquet/{f}")
    streamed = jobs.delivery_audit_stream(spark, live, state, max_files_per_trigger=1)
    batch = audit.delivery_audit_insert.job(spark, odd)
    cols = [c for c in audit.AUDIT_COLUMNS if c != "flagged_at"]
    assert streamed.count() == streamed.select("order_id").distinct().count()
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


@pytest.mark.parametrize("name", ["order_volume", "payment_method", "delivery_audit"])
def test_continuous_streams_reach_the_batch_result(spark, odd, scratch_dir, name):
    state = os.path.join(scratch_dir, name)
    running = getattr(jobs, f"start_{name}_stream")(spark, odd, state, interval="1 second")
    try:
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    current = getattr(jobs, f"{name}_current")(spark, state)
    if name == "delivery_audit":
        cols = [c for c in audit.AUDIT_COLUMNS if c != "flagged_at"]
        batch = audit.delivery_audit_insert.job(spark, odd)
        assert sorted(current.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    else:
        assert_matches(current, duck(odd), getattr(jobs, f"{name.upper()}_STREAM_SQL"))
