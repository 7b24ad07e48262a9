"""Documents that contain passages of a benchmark.

A document is compared with each benchmark item in windows of the item's
length, as SimHash fingerprints of their five-word shingles.  Each fingerprint
is cut into four blocks.  Fingerprints within 15 bits of each other have a
block that differs in three bits at most, so an index of the items' blocks with
up to three bits flipped finds all of them.  The shingles themselves, weighted
by how often they occur, then decide.

A window that passes must share most of its shingles with the item.  A bit map
of all benchmark shingles therefore rules out nearly all windows before any
fingerprint is made, without losing one that could pass.

Windows of very long items would take too much room.  For these items, each
shingle of a document adds to a range of window starts, so that running sums
give the common shingles of all windows at once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import SPACE, read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_BITS, FLIPS = 16, 3
#: The bit map has 2^MAP_BITS bits in words of 32; more items only let more windows through.
MAP_BITS = 21
#: Counts of 16 bits each are added up in one number, enough for items of up to MOST_SHINGLES.
LANE, MOST_SHINGLES = 16, 1_000


def shingles(text: Column) -> Column:
    """Hashes of all five-word shingles, in text order; empty below five words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SPACE + "+"), "")
    starts = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS))
    hashed = lambda w: F.transform(starts(w), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE_WORDS))))
    # The words are an element of an array, so that they are split once and not for each shingle.
    return F.coalesce(F.get(F.transform(F.array(words), hashed), F.lit(0)), F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """Fingerprint whose bits are set in over half of the hashes."""
    lanes = F.lit(sum(1 << LANE * i for i in range(64 // LANE)))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    shifted = lambda value, by: F.call_function("shiftrightunsigned", value, by)
    total = lambda k: F.aggregate(hashes, zero, lambda n, h: n + shifted(h, k).bitwiseAND(lanes))

    def bits(found: Column) -> Column:
        ones = lambda bit: shifted(F.get(found, bit % LANE), bit - bit % LANE).bitwiseAND(F.lit((1 << LANE) - 1))
        value = lambda bit: F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", one, bit)).otherwise(zero)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda result, bit: result.bitwiseOR(value(bit)))

    return F.get(F.transform(F.array(F.transform(F.sequence(F.lit(0), F.lit(LANE - 1)), total)), bits), F.lit(0))


def constant(numbers: list[int]) -> Column:
    """An array that the optimizer folds into one constant, much faster than a literal for each number."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def blocks(fingerprint: Column, flips: int) -> Column:
    """Numbered blocks of a fingerprint, with every choice of up to ``flips`` bits flipped."""
    masks = [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(BLOCK_BITS), n)]

    def block(i: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        return F.transform(constant(masks), lambda m: value.bitwiseXOR(m) + (i << BLOCK_BITS))

    return F.concat(*map(block, range(64 // BLOCK_BITS)))


def similarity(a: Column, b: Column) -> Column:
    """Common over all shingles, each weighted by its occurrences."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    counted = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    unique = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    common = F.when(unique, F.size(F.array_intersect(a, b))).otherwise(counted)
    return common / (F.size(a) + F.size(b) - common)


def long_leaks(hashed: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Same as ``leaks`` for items of any length, from the shingles ``all`` of documents and ``own`` of items."""
    pair = ["doc_id", "item_id"]
    counts = items.select("item_id", F.size("own").alias("size"), F.explode("own").alias("h"))
    counts = counts.groupBy("item_id", "size", "h").agg(F.count("*").cast("int").alias("times"))
    shared = hashed.select("doc_id", F.size("all").alias("end"), F.posexplode("all").alias("at", "h")).join(counts, "h")
    # A window that passes has this many shingles of the item.
    enough = F.count("*").over(Window.partitionBy(*pair)) >= least * F.col("size")
    same = shared.withColumn("enough", enough).where("enough").groupBy(*pair, "end", "size", "times", "h")
    places = same.agg(F.array_sort(F.collect_list("at")).alias("places"))
    each = places.select(*pair, "end", "size", "times", "places", F.posexplode("places").alias("i", "at"))
    # A shingle counts in a window unless as many equal ones as the item has come before it there.
    before = F.when(F.col("i") >= F.col("times"), F.get("places", F.col("i") - F.col("times")) + 1).otherwise(0)
    first = F.greatest(before, F.col("at") - F.col("size") + 1)
    change = lambda at, n, starts: F.struct(at.alias("first_word"), F.lit(n).alias("n"), F.lit(starts).alias("starts"))
    changes = F.array(change(first, 1, False), change(F.col("at"), 0, True), change(F.col("at") + 1, -1, False))
    steps = each.select(*pair, "end", "size", F.inline(changes)).groupBy(*pair, "end", "size", "first_word")
    steps = steps.agg(F.sum("n").alias("n"), F.max("starts").alias("starts"))
    common = F.sum("n").over(Window.partitionBy(*pair).orderBy("first_word"))
    length = F.least("size", F.col("end") - F.col("first_word"))
    windows = steps.withColumn("common", common).where("starts").withColumn("length", length)
    windows = windows.withColumn("similarity", F.col("common") / (F.col("length") + F.col("size") - F.col("common")))
    best = F.struct("similarity", (-F.col("first_word")).alias("at"), (F.col("length") + SHINGLE_WORDS - 1).alias("n_words"))
    found = windows.where(F.col("similarity") >= least).groupBy(*pair).agg(F.max(best).alias("best"))
    return found.select(*pair, (-F.col("best.at")).alias("first_word"), "best.n_words", "best.similarity")


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark.
    Returns one row per document and item, for the most similar window, the
    first one of equals; words count from 0.  Null texts count as empty.  Items
    under five words are no evidence of a leak and match nothing.  At the end
    of a text, windows may be shorter than the item.
    """
    # Stored before they are used many times, as the optimizer would copy the expressions.
    items = benchmark.select("item_id", shingles(F.col("text")).alias("own")).checkpoint()
    long = items.where(F.size("own") > MOST_SHINGLES)
    items = items.where(F.size("own").between(1, MOST_SHINGLES)).withColumn("size", F.size("own"))
    items = items.withColumn("print", simhash(F.col("own"))).checkpoint()
    longest = items.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0]

    slot = lambda h: F.shiftrightunsigned(h, 64 - MAP_BITS + 5).cast("int")
    bit = lambda h: F.shiftrightunsigned(h, 64 - MAP_BITS).bitwiseAND(F.lit(31)).cast("int")
    one = F.lit(1).cast("long")
    marks = items.select(F.explode("own").alias("h")).groupBy(slot(F.col("h")).alias("slot"))
    bitmap = [0] * (1 << MAP_BITS - 5)
    for row in marks.agg(F.bit_or(F.call_function("shiftleft", one, bit(F.col("h")))).alias("bits")).collect():
        bitmap[row["slot"]] = row["bits"]  # at most 2^16 rows
    table = constant(bitmap)
    marked = lambda h: F.call_function("shiftright", F.get(table, slot(h)), bit(h)).bitwiseAND(one) == 1

    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), shingles(F.col("text")).alias("all"))
    places = F.filter(F.transform("all", lambda h, i: F.when(marked(h), i)), lambda i: i.isNotNull())
    # Moving a window on to its first shared shingle never loses one, so windows start at those.
    # The outer form keeps the optimizer from making all shingles twice, to filter first.
    starts = hashed.select("doc_id", F.explode_outer(places).alias("first_word"), "all").where("first_word is not null").select(
        "doc_id", "first_word", F.slice("all", F.col("first_word") + 1, F.lit(longest)).alias("rest")
    )
    sizes = items.select(F.explode("own").alias("h"), "size").distinct()
    windows = (
        starts.withColumn("h", F.get("rest", F.lit(0)))
        .join(sizes, "h")
        .select("doc_id", "first_word", "size", F.slice("rest", F.lit(1), F.col("size")).alias("window"))
        .where(F.size(F.filter("window", marked)) >= least * F.col("size"))
    )
    keyed = windows.select("*", simhash(F.col("window")).alias("print")).select("*", F.explode(blocks(F.col("print"), 0)).alias("block"))
    index = items.select("item_id", "size", F.explode(blocks(F.col("print"), FLIPS)).alias("block"))
    alike = similarity(F.col("window"), F.col("own"))
    best = F.struct("similarity", (-F.col("first_word")).alias("at"), (F.size("window") + SHINGLE_WORDS - 1).alias("n_words"))
    found = (
        keyed.join(index, ["size", "block"])
        .join(items.select("item_id", "own"), "item_id")
        .withColumn("similarity", alike)
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.at")).alias("first_word"), "best.n_words", "best.similarity")
    )
    return found if long.isEmpty() else found.unionAll(long_leaks(hashed, long, least))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
