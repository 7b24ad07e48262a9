"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space as the operators understand it: space and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(doc_id: Column, n: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``n``; assigns documents to folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def held_out(doc_id: Column, n: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(remainder(doc_id, n) == fold, F.lit(False))
