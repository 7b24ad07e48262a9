"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded as 16 bit counts, one for each four-bit segment.
Flipping one bit moves the embedding by one step, so the Manhattan distance of
two embeddings never exceeds the number of differing bits.  Two fingerprints
within two bits therefore both lie at most one step from some common grid
cell.  The range join meets them there, and cells that only one fingerprint
reaches are dropped.  The exact check works inside the remaining cells: two
fingerprints differ in at most two bits exactly when flipping at most one bit
of each gives the same value.  Grouping by that value finds every link without
comparing pairs, however many fingerprints share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import read

SEED = 42
SHINGLE_WORDS = 3
SEGMENT_BITS = 4
#: Shingles whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for no words.

    A-Z is lower-cased.  A bit is set if it is set in over half of the
    shingles' XXH64 values, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = [xxhash.xxh64_digest(s, SEED) for s in shingles]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), CHUNK):
        part = np.frombuffer(b"".join(digests[at : at + CHUNK]), np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``bits``; a null text counts as empty."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = [fingerprint(t.as_py(), shingle_words) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, bits long"
    )


def embedding(bits):
    """Bit counts of the 16 four-bit segments, packed into the same places."""
    first = F.lit(0x1111111111111111)
    return sum(F.shiftrightunsigned(bits, i).bitwiseAND(first) for i in range(SEGMENT_BITS))


def links(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct ``bits`` within two bits of each other.

    Returns ``bits`` and ``lowest``: each value is linked to the smallest one
    among those that share a one-bit neighbour with it.
    """
    home = prints.select("bits", embedding(F.col("bits")).alias("home"))
    steps = [F.lit(0)]
    for at in range(0, 64, SEGMENT_BITS):
        count = F.shiftright("home", at).bitwiseAND(F.lit(7))
        steps += [F.when(count < SEGMENT_BITS, F.lit(1 << at)), F.when(count > 0, F.lit(-(1 << at)))]
    reach = home.select("bits", F.explode(F.array_compact(F.array(*steps))).alias("step"), "home").select(
        "bits", "step", (F.col("home") + F.col("step")).alias("cell")
    )
    shared = reach.groupBy("cell").agg(F.min("bits").alias("lo"), F.max("bits").alias("hi"))
    near = reach.join(shared.where("lo != hi").select("cell"), "cell")
    # The values in this cell that are one flip away, or the fingerprint itself.
    flips = [F.when(F.col("step") == 0, F.col("bits"))]
    for i in range(SEGMENT_BITS):
        mask = F.shiftleft(F.abs("step"), i)
        was_set = F.col("bits").bitwiseAND(mask) != 0
        flips.append(F.when((F.col("step") != 0) & (was_set == (F.col("step") < 0)), F.col("bits").bitwiseXOR(mask)))
    middles = near.select("bits", F.explode(F.array_compact(F.array(*flips))).alias("middle"))
    lowest = middles.groupBy("middle").agg(F.min("bits").alias("lowest"), F.max("bits").alias("hi"))
    return (
        middles.join(lowest.where("lowest != hi").select("middle", "lowest"), "middle")
        .where("bits != lowest")
        .select("bits", "lowest")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Reads ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group.  Null and empty texts have fingerprint zero and
    are linked like any other.  An empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    found = connected_components(links(distinct))
    rooted = distinct.join(found, distinct["bits"] == found["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
