"""Exact duplicates by an extendible-hash index in shared files.

Every text without white space gets a 64-bit key.  Where several documents
share a key, their texts are compared byte by byte; different texts under one
key form a chain, with one link for each.  The index holds one entry per link:
the document that stays and the number of copies.  An entry goes to a bucket by
the first bits of its key; the directory, an array of buckets, doubles until no
bucket holds more entries than allowed.  The index is written as files in key
order, so that each task owns a range of keys, and every document then looks up
its entry there.

A text that occurs once is never moved.  Copies are combined before each
shuffle, so a text with very many copies is no heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import SPACE, read
from marketlens.operators.ordering import stable

KEY_BITS = 64
#: The directory never has more than 2^MAX_DEPTH places; deeper buckets just grow.
MAX_DEPTH = 12
BUCKET_ENTRIES = 1_000_000


def squeezed(text: Column) -> Column:
    """The text without white space; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACE + "+", "")


def directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Bucket of each place, by the number of entries under each ``max_depth``-bit prefix.

    Starts with one bucket.  While a bucket is overfull, it is split by one
    more bit, and the directory doubles when that bit is new to it.  Places
    that share a bucket hold the bucket's first place.
    """
    depth, places = 0, [(0, 0)]  # (first place at full depth, bits) of each bucket
    while True:
        size = {p: sum(counts.get(i, 0) for i in range(p[0], p[0] + (1 << max_depth - p[1]))) for p in set(places)}
        over = {p for p, n in size.items() if n > capacity and p[1] < max_depth}
        if not over:
            break
        if any(bits == depth for _, bits in over):
            depth, places = depth + 1, [p for p in places for _ in range(2)]
        width = 1 << max_depth - depth
        for i, p in enumerate(places):
            if p in over:
                half = 1 << max_depth - p[1] - 1
                places[i] = (p[0] + half * ((i * width - p[0]) // half), p[1] + 1)
    return [p[0] for p in places for _ in range(1 << max_depth - depth)]


def write_index(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Store one row per link of each ``key`` with its bucket, in key order, and return the stored table."""
    place = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    sizes = {r[0]: r[1] for r in entries.groupBy(place).count().collect()}  # at most 2^MAX_DEPTH rows
    buckets = F.array(*map(F.lit, directory(sizes, capacity)))
    filed = entries.withColumn("bucket", F.element_at(buckets, place + 1))
    return stable(filed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))


def exact_duplicates(docs: DataFrame, key_bits: int = KEY_BITS, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Group documents whose texts are the same but for white space.

    Reads ``doc_id`` and ``text``; a null text counts as empty.  Of each group
    the longest original text stays, then the smallest ``doc_id``.  Returns one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  ``key_bits`` shortens the
    keys and only changes how many texts are chained.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("size"),
        squeezed(F.col("text")).alias("body"),
    ).withColumn("key", F.shiftleft(F.xxhash64("body"), 64 - key_bits))
    row = ["doc_id", "size", "key", F.sha2("body", 256).alias("text_sha256")]
    rows = stable(texts.select(*row))
    shared = stable(rows.groupBy("key").count().where("count > 1").select("key"))
    different = texts.join(shared, "key", "left_semi").select("key", "body").distinct()
    chains = stable(different.groupBy("key").count().where("count > 1").select("key"))
    linked = rows.withColumn("link", F.lit(""))
    if not chains.isEmpty():
        chained = texts.join(chains, "key", "left_semi").select(*row, F.col("body").alias("link"))
        linked = linked.join(chains, "key", "left_anti").unionByName(chained)
    best = F.max(F.struct("size", (-F.col("doc_id")).alias("nearest")))
    entries = linked.groupBy("key", "link").agg((-best["nearest"]).alias("keep_id"), F.count("*").alias("group_size"))
    index = write_index(stable(entries), capacity)
    return linked.join(index, ["key", "link"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate group of every document."""
    return exact_duplicates(read(spark, folder, "documents"))
