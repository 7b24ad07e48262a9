"""One training order that mixes sources to target weights, by Pfair scheduling.

Time is a row of slots, one for each block of documents.  The k-th block of a
source with weight w may not come before slot floor((k - 1) / w) and must come
before slot ceil(k / w).  Serving the released block with the earliest deadline
meets all deadlines, so at every point each source is less than one block away
from its exact share.

Weights are whole numbers out of a fixed total, so the schedule repeats after
that many slots.  Only one such period is computed, on one machine; each
document finds its place in it by its rank within its source.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.tables import read

#: Slots in a period, which bounds the driver's work; a weight is a multiple of 1/SLOTS.
SLOTS = 2_000
#: Documents in a block.
BLOCK = 1
#: A source of n documents gets a weight in proportion to n^TEMPERATURE: large ones give way to small ones.
TEMPERATURE = 0.7


def shares(weights: dict, slots: int = SLOTS) -> dict:
    """Slots of each source in a period: at least one, in proportion to its weight, ``slots`` in all.

    With more sources than slots, the period grows to one slot for each.
    """
    slots, total = max(slots, len(weights)), sum(weights.values())
    exact = {k: max(1.0, w / total * slots) for k, w in weights.items()}
    found = {k: int(x) for k, x in exact.items()}
    order = sorted(weights, key=lambda k: (found[k] - exact[k], str(k)))
    for i in range(slots - sum(found.values())):
        found[order[i % len(order)]] += 1
    while sum(found.values()) > slots:  # many small sources were rounded up to one slot
        found[max(found, key=lambda k: (found[k], str(k)))] -= 1
    return found


def schedule(slots: dict) -> list:
    """Source of each slot in a period, by the earliest deadline among released blocks.

    ``slots`` has each source's number of blocks in the period.  Ties go to the
    larger source, then by name.
    """
    total = sum(slots.values())
    names = sorted(slots, key=lambda k: (-slots[k], str(k)))
    coming: list[list[int]] = [[] for _ in range(total)]
    coming[0] = list(range(len(names)))
    released: list[tuple[int, int]] = []
    done, order = [0] * len(names), []
    for now in range(total):
        for i in coming[now]:
            heapq.heappush(released, (-(-(done[i] + 1) * total // slots[names[i]]), i))
        _, i = heapq.heappop(released)
        order.append(names[i])
        done[i] += 1
        if done[i] < slots[names[i]]:
            coming[max(now + 1, done[i] * total // slots[names[i]])].append(i)
    return order


def phases(sizes: dict, weights: dict, block: int = BLOCK, slots: int = SLOTS) -> list[tuple]:
    """Stretches of the order in which the same sources still have documents.

    When a source runs out, the others go on with their weights raised in
    proportion.  Returns rows (source, first block, blocks per period, start,
    period length, places in the period), at most one per source and stretch.
    """
    left = {k: -(-n // block) for k, n in sizes.items() if n}
    used, start, rows = dict.fromkeys(left, 0), 0, []
    while left:
        share = shares({k: weights[k] for k in left}, slots)
        order = schedule(share)
        places: dict = {k: [] for k in left}
        for at, k in enumerate(order):
            places[k].append(at)
        # The first source to run out ends the stretch, with its last block.
        last = lambda k: (left[k] - 1) // share[k] * len(order) + places[k][(left[k] - 1) % share[k]]
        length = min(map(last, left)) + 1
        whole, rest = divmod(length, len(order))
        for k in list(left):
            taken = whole * share[k] + sum(at < rest for at in places[k])
            rows.append((k, used[k], used[k] + taken, start, len(order), places[k]))
            used[k] += taken
            left[k] -= taken
            if not left[k]:
                del left[k]
        start += length
    return rows


def ranked(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Numbers the documents of each source from 0, in an order that a hash of ``doc_id`` shuffles.

    The rows are sorted over many tasks.  Each task numbers its own rows and
    adds the counts of the tasks before it, so no task holds a whole source.
    """
    keys = docs.select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("doc_id").cast("long").alias("doc_id")
    ).withColumn("mix", F.xxhash64("doc_id", F.lit(seed)))
    order = ["source", "mix", "doc_id"]
    rows = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    # One row per task and source in it; sorted tasks hold few sources each.
    starts = rows.groupBy(part.alias("part"), "source").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("part", "source", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("part", part).join(starts, ["part", "source"]).select(
        "doc_id", "source", (F.col("place") - F.col("first") + F.col("before")).alias("rank")
    )


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK, slots: int = SLOTS) -> DataFrame:
    """Position of every document in the mixed order, from 0 without gaps in slots of one block.

    Reads ``doc_id`` and ``source``; a null source counts as the empty name.
    ``weights`` gives target weights by source; by default they follow the
    sources' sizes, softened by TEMPERATURE.  No document is dropped or
    repeated: when a source is used up, the others share its slots.  Returns
    ``doc_id``, ``source``, ``slot`` (the block's place), ``place`` (within the
    block) and ``target_weight`` at that slot.  An empty table gives an empty
    result.
    """
    rows = ranked(docs).checkpoint()
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count("*").alias("n")).collect()}  # one row per source
    weights = {k: (weights or {}).get(k, 0.0) for k in sizes} if weights else {k: n**TEMPERATURE for k, n in sizes.items()}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("every source needs a positive weight")
    plan = docs.sparkSession.createDataFrame(
        phases(sizes, weights, block, slots), "source string, first long, after long, start long, period long, places array<int>"
    )
    number = F.floor(F.col("rank") / block)
    count = F.size("places")
    own = number - F.col("first")
    within = F.get("places", (own % count).cast("int"))
    return (
        rows.withColumn("number", number)
        .join(F.broadcast(plan), "source")  # at most SLOTS numbers for each source
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("after")))
        .select(
            "doc_id",
            "source",
            (F.col("start") + F.floor(own / count) * F.col("period") + within).alias("slot"),
            (F.col("rank") % block).alias("place"),
            (count / F.col("period")).alias("target_weight"),
        )
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents, mixed over their sources."""
    return mix(read(spark, folder, "documents"))
