"""Reading the marketplace tables from comma-separated files.

Files have a header that names the declared columns in their order; any other
header fails the read.  So does a record with too few or too many fields (an empty
line is one), and a malformed value, also in a column that the query does not
use.  An unquoted empty field is NULL while a quoted empty field (``""``) stays an
empty string, so review comments that were left empty on purpose are not counted
as missing.

Quoted text may hold line breaks, in any table.  Files are still split and read by
many tasks: a line break lies inside quotes if the number of quotation marks before
it in its file is odd.  Quotation marks are first counted per split, which tells
each task whether its split starts inside quotes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import ensure_checkpoint_dir, stable
from marketlens.sources import schemas

# How a line or record lies in its split.
WHOLE, HEADER, CONTINUED, OPEN = range(4)

_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": "true",  # keeps line breaks within quotes as they are
    "quote": '"',
    "escape": '"',
    # Stands for an unquoted empty field; no text field can hold it by chance.
    "nullValue": "\x00null\x00",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def _split_starts(lines: DataFrame) -> DataFrame:
    """One row per split of the files, with a number and whether it starts inside quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    in_file = Window.partitionBy("file")
    before = F.sum("quotes").over(in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    unclosed = F.raise_error(F.concat(F.lit("a quotation mark is never closed in "), F.col("file"))).cast("boolean")
    inside = F.when(F.sum("quotes").over(in_file) % 2 == 1, unclosed).otherwise(F.coalesce(before, F.lit(0)) % 2 == 1)
    starts = counts.select("file", "block", inside.alias("inside"))
    return stable(starts.withColumn("split", F.monotonically_increasing_id()))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record.

    Lines come in file order, one split after the other.  Text that belongs to a
    record of an earlier split, and a record left open at the end of a split, are
    marked as such.
    """

    def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        split, kind, record = zip(*found) if found else ((), (), ())
        columns = [pa.array(split, pa.int64()), pa.array(kind, pa.int32()), pa.array(record, pa.string())]
        return pa.record_batch(columns, ["split", "kind", "record"])

    now, kind, inside, held = None, WHOLE, False, []
    for batch in batches:
        splits = np.asarray(batch["split"])
        odd = np.asarray(pc.count_substring(batch["value"], '"')) % 2 == 1
        if not held and not odd.any() and len(splits) and (splits == now).all():
            yield pa.record_batch([batch["split"], pa.array(np.full(len(odd), WHOLE, "i4")), batch["value"]], ["split", "kind", "record"])
            continue
        found = []
        for split, first, starts_inside, value, flips in zip(
            splits.tolist(), batch["first"].to_pylist(), batch["inside"].to_pylist(), batch["value"].to_pylist(), odd.tolist()
        ):
            if split != now:
                if held:
                    found.append((now, CONTINUED if kind == CONTINUED else OPEN, "\n".join(held)))
                now, inside, held = split, starts_inside, []
                kind = CONTINUED if inside else HEADER if first else WHOLE
            held.append(value)
            inside ^= flips
            if not inside:
                found.append((now, kind, "\n".join(held)))
                kind, held = WHOLE, []
        yield rows(found)
    if held:
        yield rows([(now, CONTINUED if kind == CONTINUED else OPEN, "\n".join(held))])


def csv_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The records of the CSV file(s) at ``path`` as text in a column ``record``.

    Fails when a file's first line is not ``header``.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    starts = _split_starts(lines)
    changed = F.raise_error(F.lit("the files were split differently on a second read; set spark.sql.files.minPartitionNum"))
    # Two numbers and a path for each split, so every task gets them.
    known = lines.join(F.broadcast(starts), ["file", "block"], "left").select(
        F.coalesce("split", changed.cast("long")).alias("split"), (F.col("block") == 0).alias("first"), "inside", "value"
    )
    found = known.mapInArrow(_join_lines, "split long, kind int, record string")
    wrong = F.raise_error(F.concat(F.lit(f"expected the header {header}, found "), F.col("record")))
    is_record = F.when(F.col("kind") == HEADER, F.when(F.col("record") == header, F.lit(False)).otherwise(wrong.cast("boolean")))
    whole = found.where(F.col("kind") <= HEADER).where(F.coalesce(is_record, F.lit(True))).select("record")
    if starts.where("inside").isEmpty():
        return whole
    return whole.unionByName(_across_splits(found, starts))


def _across_splits(found: DataFrame, starts: DataFrame) -> DataFrame:
    """Records whose text lies in several splits: an open end and what continues it."""
    parts = stable(found.where(F.col("kind") > HEADER)).join(starts, "split")
    order = Window.partitionBy("file").orderBy("block", "kind")
    parts = parts.withColumn("number", F.count_if(F.col("kind") == OPEN).over(order))
    joined = parts.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("block", "kind", "record"))).alias("parts"))
    return joined.select(F.array_join("parts.record", "\n").alias("record"))


def csv_ingest(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's CSV file(s) at ``path`` with its declared schema."""
    schema, _ = schemas.TABLES[table]
    record: Column = F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), _OPTIONS)
    # As a row of its own, a record is parsed whole whatever columns a query uses.
    return csv_records(spark, path, ",".join(schema.fieldNames())).select(F.inline(F.array(record)))


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header to a new folder, quoting empty
    strings so they read back as empty rather than NULL."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def store_csv_files(files: DataFrame) -> str:
    """Write whole CSV files kept as text to a new folder, and return it.

    ``files`` has a row per file: ``file_id``, ``table_name`` and ``content``.  The
    files of a table lie in ``table_name=<name>``.  The folder is below the
    checkpoint folder and goes when the application ends.
    """
    spark = files.sparkSession
    # Writing text ends it with a line break of its own.
    content = F.regexp_replace("content", r"\n\z", "")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/marketlens-csv/{uuid.uuid4().hex}"
    files.select("table_name", "file_id", content.alias("content")).write.partitionBy("table_name", "file_id").text(folder)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(stored)
    return folder


def csv_table(spark: SparkSession, path: str, table: str = "order_reviews") -> DataFrame:
    """Load one table from whole CSV files kept as text in ``<path>/csv_files.parquet``.

    Each row there holds a file's ``table_name`` and ``content``.  The files of
    the table are stored as files again and read with ``csv_ingest``.
    """
    files = spark.read.parquet(f"{path.rstrip('/')}/csv_files.parquet").where(F.col("table_name") == table)
    return csv_ingest(spark, f"{store_csv_files(files)}/table_name={table}", table)
