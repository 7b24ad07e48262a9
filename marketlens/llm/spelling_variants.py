"""Grouping spelling variants: frequent words and the rarer words one edit away.

Words are looked up through grams of variable length.  Every letter of a word
starts a gram of two letters; a pair of letters that is frequent among the words
is no help in a search, so its grams take a third letter.

An edit touches only the grams around its place, at most three of each word, so
two words one edit apart share all others.  For every place where an edit may
be, a word's untouched grams form one key.  Joining on that key merges the lists of
all these grams at once, and few words meet that are not really near.  Pairs are
then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import stable

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Pairs of letters that more than one in FREQUENT words holds get a third letter.
#: At most FREQUENT times a word's mean length of them exist.
FREQUENT = 1000


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``least`` Latin letters in the texts, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"([a-zÀ-ÿ]{{{least},}})"), 1)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_pairs(words: DataFrame) -> set[str]:
    """Pairs of letters that occur in words more often than once in ``FREQUENT`` words."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = words.where(F.length("word") > 1).select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    return {r.pair for r in counts.where(F.col("count") > words.count() / FREQUENT).collect()}


def untouched(word: str, frequent: set[str]) -> tuple[list[str], list[str]]:
    """Keys of the grams that an edit leaves alone: for each letter changed, and for each gap filled.

    Grams before the place count if they end before it, and all that start after
    it do.  A gram cut short by the end of the word is left out before the last gap.
    """
    covered = [0] * (len(word) + 1)
    for start in range(len(word) - 1):
        end = start + 2 + (word[start : start + 2] in frequent)
        if end <= len(word):
            covered[end] = end
    for i in range(1, len(covered)):
        covered[i] = max(covered[i], covered[i - 1])
    letters = [f"{word[:covered[i]]} {i} {word[i + 1:]}" for i in range(len(word))]
    gaps = [f"{word[:covered[i]]} {i} {word[i:]}" for i in range(len(word) + 1)]
    return letters, gaps


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter put in, left out or replaced.

    ``words`` has distinct, non-null ``word`` and their count ``n``.  Returns each
    pair once: ``a``, ``a_n``, ``b``, ``b_n``.
    """
    frequent = frequent_pairs(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                letters, gaps = untouched(word, frequent)
                rows += [(key, i, False, word, n) for i, key in enumerate(letters)]
                rows += [(key, i, True, word, n) for i, key in enumerate(gaps)]
            key, place, gap, word, n = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [pa.array(key, pa.string()), pa.array(place, pa.int32()), pa.array(gap, pa.bool_()),
                 pa.array(word, pa.string()), pa.array(n, pa.int64())],
                ["key", "place", "gap", "word", "n"],
            )

    keys = stable(words.select("word", "n").mapInArrow(index, "key string, place int, gap boolean, word string, n bigint"))
    a = keys.select("key", "place", "gap", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = keys.where("NOT gap").select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    same_start = F.expr("left(a, place) = left(b, place)")
    replaced = F.expr("NOT gap AND a < b AND length(a) = length(b) AND substr(a, place + 2) = substr(b, place + 2)")
    # A letter that repeats its neighbour may have been put in at either place: the last one counts.
    put_in = F.expr("gap AND substr(a, place + 1) = substr(b, place + 2) AND substr(a, place + 1, 1) != substr(b, place + 1, 1)")
    return a.join(b, "key").where(same_start & (replaced | put_in)).select("a", "a_n", "b", "b_n")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form of each rare spelling.

    ``words`` has distinct ``word`` and their count ``n``; rows with a null are left
    out, and an empty table gives no rows.  A word's ``form`` is the most frequent
    word one edit away (at equal counts the first in code-point order) if that is
    at least ``ratio`` times as frequent, else null.  ``root`` follows forms to the
    last one.  ``n_near`` counts all words one edit away; ``form_n`` is the form's count.
    """
    words = stable(words.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL"))
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("near")),
    )).alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "near")).alias("top"))
    found = words.join(near, "word", "left").withColumn("is_variant", F.expr(f"coalesce(-top.less >= {ratio} * n, false)"))
    found = stable(found.select(
        "word",
        F.when(F.col("is_variant"), F.col("top.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_variant"), -F.col("top.less")).alias("form_n"),
    ))
    # Every form is more frequent than its word, so forms end; each step doubles the distance looked ahead.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stable(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
