"""Shipping, margin and cube queries, and the load of CSV files kept as text."""

import csv
import io
import os
from collections import Counter
from itertools import product

import pytest

from marketlens.plans import marts, measures
from marketlens.sources import csv_ingest
from marketlens.sources.tables import Marketplace
from tests.oracle import duck


def test_cube_rows_equal_the_cards_of_their_slices(spark, sf0001):
    mart = marts.order_master(Marketplace.from_path(spark, sf0001)).checkpoint()
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in measures.dashboard_cube_of(mart).collect()}
    some = mart.groupBy("order_year", "order_status", "customer_state", "product_category").count().orderBy("count").tail(1)[0]
    year, status, state, category = tuple(some)[:4]
    for key in [(None,) * 4, (year, None, None, None), (None, status, state, None), (year, status, state, category)]:
        lists = {name: [v] for name, v in zip(measures.SLICERS, key) if v is not None}
        m = measures.slice_mart(mart, **lists)
        want = [*measures.revenue_kpis_of(m).first(), *measures.operations_kpis_of(m).first()]
        assert list(cube[key]) == pytest.approx(want), key
    assert sum(v[0] for k, v in cube.items() if k[0] is not None and k[1:] == (None,) * 3) == cube[(None,) * 4][0]


@pytest.mark.parametrize("table", ["order_reviews", "products"])
def test_csv_table_reads_every_record(spark, sf001, table):
    got = csv_ingest.csv_table(spark, sf001, table)
    files = duck(sf001).execute("SELECT content FROM csv_files WHERE table_name = ?", [table]).fetchall()
    want = []
    for (content,) in files:
        want += list(csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL))[1:]
    texts = [i for i, f in enumerate(got.schema.fields) if f.dataType.simpleString() == "string"]
    key = lambda rows: sorted(repr([r[i] for i in texts]) for r in rows)
    assert want and key(got.collect()) == key(want)


@pytest.mark.parametrize("content", [
    "seller_id,seller_zip_code,seller_state,seller_city\na,1,b,SP\n",
    "seller_id,seller_zip_code,seller_city,seller_state\na,1,b\n",
    "seller_id,seller_zip_code,seller_city,seller_state\na,1,b,SP,x\n",
])
def test_malformed_files_fail_the_load(spark, scratch_dir, content):
    """Files with a swapped header, a missing field and a field too many, made up for the test."""
    files = spark.createDataFrame([(1, "sellers", content)], "file_id long, table_name string, content string")
    files.write.parquet(os.path.join(scratch_dir, "csv_files.parquet"))
    with pytest.raises(Exception):
        csv_ingest.csv_table(spark, scratch_dir, "sellers").collect()


def test_cube_counts_ids_once_without_repeating_rows(spark):
    """People and sellers with several orders, states and categories; rows are not repeated for each choice."""
    rows = [
        (2020 + i % 2, ("delivered", "shipped", None)[i % 3], "ABC"[i % 5 % 3], "xyz"[i % 7 % 3], f"o{i // 2}", f"p{i % 4}", f"s{i % 3}")
        for i in range(60)
    ]
    slicers = [*measures.SLICERS.values()]
    mart = spark.createDataFrame(rows, [*slicers, "order_id", "customer_unique_id", "seller_id"]).selectExpr(
        "*", "1.50BD price", "0.50BD freight_value", "'Late' delivery_status", "3S review_score",
        "TIMESTAMP_NTZ'2020-01-01' order_purchase_timestamp", "TIMESTAMP_NTZ'2020-01-03' order_delivered_customer_date",
    )
    cube = measures.dashboard_cube_of(mart)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    want = Counter()
    for chosen in product((True, False), repeat=4):
        groups = {}
        for r in rows:
            groups.setdefault(tuple(v if c else None for v, c in zip(r, chosen)), []).append(r)
        want.update((g, *(len({r[i] for r in of}) for i in (4, 5, 6))) for g, of in groups.items())
    counts = cube.select(*slicers, "total_orders", "unique_customers", "active_sellers").collect()
    assert Counter((tuple(r[:4]), *r[4:]) for r in counts) == want
