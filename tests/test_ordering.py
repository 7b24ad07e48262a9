"""The distributed order statistics equal Spark's single-partition built-ins."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import (
    continuous_percentiles,
    global_ntile,
    global_row_number,
    tile_of,
    value_ranks_many,
    weighted_prefix,
)


def _rows(n, seed):
    rnd = random.Random(seed)
    # Heavy ties: most values are 1, as with order counts per person.
    return [
        (f"k{i:06d}", rnd.choice([1] * 20 + [2, 3, 7]), Decimal(rnd.randint(0, 500)) / 100 if rnd.random() > 0.1 else None)
        for i in range(n)
    ]


@pytest.mark.parametrize("n,parts", [(1, 1), (4, 3), (5, 2), (103, 7), (2000, 16)])
def test_global_ntile_equals_builtin(spark, n, parts):
    df = spark.createDataFrame(_rows(n, n), "key string, f int, m decimal(10,2)").repartition(parts)
    for k in (5, 10):
        got = {r.key: r.t for r in global_ntile(df, [F.col("f").desc(), F.col("key").asc()], k, "t").collect()}
        want = {
            r.key: r.t
            for r in df.select("key", F.ntile(k).over(Window.orderBy(F.col("f").desc(), "key")).alias("t")).collect()
        }
        assert got == want


def test_tile_formula_matches_ntile_for_small_counts(spark):
    rows = [(n, i) for n in range(1, 40) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, i long")
    got = df.select("n", "i", tile_of("i", "n", 5).alias("t"))
    want = df.select("n", "i", F.ntile(5).over(Window.partitionBy("n").orderBy("i")).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_row_numbers_are_a_permutation(spark):
    df = spark.createDataFrame(_rows(777, 3), "key string, f int, m decimal(10,2)").repartition(5)
    rn = [r.rn for r in global_row_number(df, [F.col("m").asc_nulls_first(), F.col("key")], "rn").collect()]
    assert sorted(rn) == list(range(1, 778))


def test_ranks_equal_builtin_rank_with_nulls(spark):
    df = spark.createDataFrame(_rows(1500, 9), "key string, f int, m decimal(10,2)").repartition(6)
    got = value_ranks_many(df, [("m", "r1", True, True), ("f", "r2", False, False), ("m", "r3", False, False)])
    want = df.select(
        "key",
        F.rank().over(Window.orderBy(F.col("m").desc_nulls_first())).alias("r1"),
        F.rank().over(Window.orderBy(F.col("f").asc())).alias("r2"),
        F.rank().over(Window.orderBy(F.col("m").asc_nulls_last())).alias("r3"),
    )
    assert sorted(got.select("key", "r1", "r2", "r3").collect()) == sorted(want.collect())


def test_weighted_prefix_is_a_running_sum(spark):
    rows = [(i, (i * 7) % 5 + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "v long, w long").repartition(4)
    got = {r.v: r.c for r in weighted_prefix(df, [F.col("v").desc()], "w", "c").collect()}
    running, want = 0, {}
    for v, w in sorted(rows, reverse=True):
        running += w
        want[v] = running
    assert got == want


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1001])
def test_percentiles_interpolate_exactly(spark, n):
    rnd = random.Random(n)
    vals = [Decimal(rnd.randint(0, 50)) / 4 for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x decimal(10,2)").repartition(3)
    fr = ["0.05", "0.25", "0.5", "0.99"]
    row = continuous_percentiles(df, "x", fr).first()
    s = sorted(vals)
    for i, p in enumerate(fr):
        pos = 1 + Decimal(p) * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = s[lo - 1] + (pos - lo) * (s[hi - 1] - s[lo - 1])
        assert row[i] == want


def test_percentiles_of_nothing_have_no_row(spark):
    df = spark.createDataFrame([(None,)], "x decimal(10,2)")
    assert continuous_percentiles(df, "x", ["0.5"]).count() == 0


@pytest.mark.parametrize("n,parts", [(1, 1), (7, 2), (1234, 9)])
def test_stacked_ntiles_equal_builtin(spark, n, parts):
    from marketlens.operators.ordering import global_ntiles

    df = spark.createDataFrame(_rows(n, n + 1), "key string, f int, m decimal(10,2)").repartition(parts)
    got = global_ntiles(df, ["key"], [("a", "f", True, 5), ("b", "m", False, 10), ("c", "m", True, 3)])
    want = df.select(
        "key",
        F.ntile(5).over(Window.orderBy(F.col("f").desc(), "key")).alias("a"),
        F.ntile(10).over(Window.orderBy(F.col("m").asc(), "key")).alias("b"),
        F.ntile(3).over(Window.orderBy(F.col("m").desc(), "key")).alias("c"),
    )
    assert sorted(got.select("key", "a", "b", "c").collect()) == sorted(want.collect())
