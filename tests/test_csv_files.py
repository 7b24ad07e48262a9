"""CSV files with quoted line breaks, read by one task and by many.

All records are made up for the tests.
"""

import csv
import datetime as dt
import io
import os
import random

import pytest

from marketlens.sources import csv_ingest, schemas

WORDS = ["bom", "ótimo 👍", 'diz "sim"', "linha\nnova", "duas\r\nlinhas", "a,b", "fim\\", "", "\n\n", '"', "x" * 40]


@pytest.fixture()
def small_splits(spark):
    """Files are read in splits of about 300 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def some_value(rng, kind):
    if rng.random() < 0.15:
        return None
    if kind == "string":
        return rng.choice(WORDS)
    if kind == "timestamp_ntz":
        return dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rng.randrange(10**8))
    return rng.randrange(5)


def write_file(path, names, rows):
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    out.write(",".join(names) + "\n")
    writer.writerows(rows)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(out.getvalue())


def written_and_read(spark, folder, table):
    """Random rows of a table in two files, and what comes back."""
    schema, _ = schemas.TABLES[table]
    kinds = [f.dataType.simpleString() for f in schema.fields]
    rng = random.Random(table)
    rows = [[some_value(rng, k) for k in kinds] for _ in range(120)]
    os.makedirs(folder)
    write_file(f"{folder}/a.csv", schema.fieldNames(), rows[:100])
    write_file(f"{folder}/b.csv", schema.fieldNames(), rows[100:])
    got = csv_ingest.csv_ingest(spark, folder, table)
    assert got.schema == schema
    return sorted(map(repr, rows)), sorted(repr([int(v) if hasattr(v, "quantize") else v for v in r]) for r in got.collect()), got


@pytest.mark.parametrize("table", sorted(schemas.TABLES))
def test_line_breaks_in_quotes_load_in_every_table(spark, scratch_dir, table):
    want, got, _ = written_and_read(spark, f"{scratch_dir}/files", table)
    assert got == want


@pytest.mark.parametrize("table", ["order_reviews", "sellers"])
def test_records_across_splits(spark, small_splits, scratch_dir, table):
    want, got, rows = written_and_read(spark, f"{scratch_dir}/files", table)
    assert got == want
    assert rows.rdd.getNumPartitions() > 10


def test_text_longer_than_several_splits(spark, small_splits, scratch_dir):
    long = "\n".join(["a line of a long comment"] * 100)
    rows = [[f"r{i}", f"o{i}", 5, None, long if i % 3 == 0 else "short", None, None] for i in range(9)]
    write_file(f"{scratch_dir}/a.csv", schemas.ORDER_REVIEWS.fieldNames(), rows)
    got = csv_ingest.csv_ingest(spark, scratch_dir, "order_reviews")
    assert sorted(list(r) for r in got.collect()) == rows


HEADER = "seller_id,seller_zip_code,seller_city,seller_state\n"


@pytest.mark.parametrize("content", [
    HEADER + "a,1,b,SP\n\nc,2,d,RJ\n",  # an empty line between records
    HEADER + "a,1,b,SP\n\n",
    HEADER + 'a,1,"b,SP\n',  # a quotation mark that is never closed
    HEADER + "a,1,b\n",
    HEADER + "a,1,b,SP,x\n",
    "a,1,b,SP\n",
    HEADER.replace("\n", "\r\n"),
])
@pytest.mark.parametrize("action", ["count", "collect"])
def test_malformed_files_fail(spark, scratch_dir, content, action):
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(content)
    with pytest.raises(Exception):
        getattr(csv_ingest.csv_ingest(spark, scratch_dir, "sellers"), action)()


def test_a_file_of_just_a_header_has_no_rows(spark, scratch_dir):
    write_file(f"{scratch_dir}/a.csv", schemas.SELLERS.fieldNames(), [])
    assert csv_ingest.csv_ingest(spark, scratch_dir, "sellers").collect() == []
