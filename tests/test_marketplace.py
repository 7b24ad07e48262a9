"""Loading and deduplicating the tables."""

from pyspark.sql import functions as F

from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace


def test_filtered_distinct_equals_distinct_then_filter(spark, odd):
    t = Marketplace.from_path(spark, odd)
    delivered = F.col("order_status") == "delivered"
    fast = t.distinct("market_orders", "customer_id", where=delivered)
    slow = t.clean.orders.where(delivered).select("order_id", "customer_id")
    assert sorted(fast.collect()) == sorted(slow.collect())
    items = t.distinct("order_items", "price")
    assert items.columns == ["order_id", "order_item_id", "price"]
    assert items.count() == t.items.select("order_id", "order_item_id").distinct().count()


def test_clean_tables_have_unique_keys(spark, odd):
    t = Marketplace.from_path(spark, odd).clean
    for name, (_, key) in schemas.TABLES.items():
        df = t.table(name)
        if key:
            assert df.count() == df.select(*key).distinct().count(), name
        else:
            assert df.count() == df.distinct().count(), name


def test_from_frames_uses_the_given_frames(spark):
    frames = {n: spark.createDataFrame([], s) for n, (s, _) in schemas.TABLES.items()}
    t = Marketplace.from_frames(frames)
    assert t.orders.count() == 0 and t.clean.items.count() == 0
