"""Likelihood of texts under a unigram model over all subword segmentations.

The pieces come from an existing subword vocabulary, whose order gives their
first weights.  Expectation maximisation over the corpus word counts turns
these into probabilities; the vocabulary itself never changes.  A word's
probability adds up those of all its segmentations, by a forward recursion in
log space over the lattice of pieces.

A piece that starts with a space opens a word, and each piece has one score for
ending a word and one for going on.  Opening pieces share one distribution with
the end mark, all others share a second one.

A word seen in the corpus also has itself as a segmentation, weighted by its
count.  Counts are kept per language and smoothed by the lattice and a little by
the counts of all languages.  A text's probability adds up those under each
language.  So the probabilities of all texts add up to one.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.tables import held_out, read

FOLDS, TEST_FOLD = 5, 1
ROUNDS = 3
#: The most frequent words go to every task; all other words are joined.
COMMON_WORDS = 200_000
#: Words and expected counts held at once in a task.
GATHER = 1_000_000
BATCH = 200_000
#: Languages with counts of their own; all others share one more set.
LANGUAGES = 15
#: Weight of all languages' counts, against the lattice's, for words new to a language.
OTHERS = 0.1
MODEL_FILE = "piece_bpe_32k.model"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def vocabulary(path: str) -> dict[bytes, float]:
    """Lower-case pieces of a SentencePiece model and all single bytes, with weights that fall with rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = dict.fromkeys((bytes([b]) for b in range(256)), 1e-6)
    order = sorted(range(model.get_piece_size()), key=lambda i: -model.get_score(i))
    for rank, i in enumerate(order):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or b" " in piece[1:] or piece != piece.lower()):
            pieces[piece] = 1 / (rank + 100)
    return pieces


class Lattice:
    """Prefix tree of the pieces; node 0 is no piece, node 1 the root."""

    def __init__(self, pieces: dict[bytes, float]):
        tree: dict[tuple[int, int], int] = {}
        ends = {}
        for piece, weight in pieces.items():
            node = 1
            for b in piece:
                node = tree.setdefault((node, b), len(tree) + 2)
            ends[node] = weight
        self.next = np.zeros((len(tree) + 2, 256), np.int32)
        for (node, b), to in tree.items():
            self.next[node, b] = to
        self.ends = np.array(sorted(ends))
        self.weights = np.zeros((2, len(self.next)))
        self.weights[:, self.ends] = [ends[i] for i in self.ends]
        self.opens = np.zeros(len(self.next), bool)
        for (node, b), to in sorted(tree.items(), key=lambda x: x[1]):
            self.opens[to] = self.opens[node] or (node == 1 and b == 32)

    def normalised(self, weights: np.ndarray, end: float = 0.0) -> np.ndarray:
        """Weights as the two distributions; ``end`` is the end mark's weight among the opening pieces."""
        opening = weights[:, self.opens].sum() + end
        return weights / np.where(self.opens, opening, weights[:, ~self.opens].sum())

    def steps(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """All (start, end, nodes) at which some row of equally long byte strings has a path."""
        size = text.shape[1]
        for i in range(size):
            node = self.next[1, text[:, i]]
            for j in range(i + 1, size + 1):
                yield i, j, node
                if j < size:
                    node = self.next[node, text[:, j]]
                    if not node.any():
                        break

    def forward(self, text: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Log probability of every prefix, summed over segmentations; ``score`` has rows for going on and ending."""
        alpha = np.full((text.shape[1] + 1, len(text)), -np.inf)
        alpha[0] = 0
        for i, j, node in self.steps(text):
            alpha[j] = np.logaddexp(alpha[j], alpha[i] + score[int(j == text.shape[1])][node])
        return alpha

    def usage(self, text: np.ndarray, times: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Expected number of uses of each node's piece in words that occur ``times`` times."""
        alpha = self.forward(text, score)
        beta = np.full(alpha.shape, -np.inf)
        beta[-1] = 0
        used = np.zeros(score.shape)
        for i, j, node in reversed(list(self.steps(text))):
            last = int(j == text.shape[1])
            rest = score[last][node] + beta[j]
            beta[i] = np.logaddexp(beta[i], rest)
            np.add.at(used[last], node, np.exp(alpha[i] + rest - alpha[-1]) * times)
        return used


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equally long words, and the words after a space as rows of bytes."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for part in np.array_split(at, len(at) * (int(size) + 1) // (1 << 22) + 1):
            rows = np.frombuffer(b"".join(b" " + words[i] for i in part), np.uint8).reshape(len(part), -1)
            yield part, rows


def gathered(parts: Iterator[pa.RecordBatch], rows: int = BATCH) -> Iterator[pa.Table]:
    """Joins small batches, as look-ups by word length work on many words at once."""
    waiting, n = [], 0
    for part in parts:
        waiting.append(part)
        n += part.num_rows
        if n >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


def word_counts(docs: DataFrame, learn: Column, languages: list[str]) -> DataFrame:
    """Every distinct ``word`` and its counts where ``learn`` holds: ``n``, and ``n0``, ``n1``, ... by language.

    The last of these counts the rows whose ``lang`` is not in ``languages``.
    """
    group = {x: i for i, x in enumerate(languages)}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(len(group) + 2)]  # the last: words of rows not learned from

        def flush() -> Iterator[pa.RecordBatch]:
            for i, found in enumerate(counts):
                words, n = pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([words, pa.array([i] * len(found), pa.int32()), n], ["word", "i", "n"])
                found.clear()

        for part in parts:
            for text, lang, learned in zip(part.column(0), part.column(1).to_pylist(), part.column(2).to_pylist()):
                counts[group.get(lang, -2) if learned else -1].update(words_of(text.as_py()))
                if sum(map(len, counts)) > GATHER:
                    yield from flush()
        yield from flush()

    rows = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"), learn)
    sums = [F.sum(F.when(F.col("i") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(group) + 1)]
    learned = F.sum(F.when(F.col("i") <= len(group), F.col("n")).otherwise(0)).alias("n")
    return rows.mapInArrow(batches, "word binary, i int, n long").groupBy("word").agg(learned, *sums)


def learn_scores(counts: DataFrame, lattice: Lattice, texts: int, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Log probability of every node's piece and of the end mark, from the words' counts.

    Each round gathers one expected count per piece, so at most the size of the
    vocabulary reaches the driver.
    """
    shared = counts.sparkSession.sparkContext.broadcast(lattice)
    weights, end = lattice.normalised(lattice.weights), 1.0
    for _ in range(rounds):
        with np.errstate(divide="ignore"):
            score = np.log(weights)

        def batches(parts: Iterator[pa.RecordBatch], score=score) -> Iterator[pa.RecordBatch]:
            used = np.zeros(score.shape)
            for part in gathered(parts):
                words, times = part["word"].to_pylist(), part["n"].to_numpy()
                for at, rows in by_length(words):
                    used += shared.value.usage(rows, times[at], score)
            place = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(used.flat[place])], ["place", "used"])

        found = counts.where("n > 0").mapInArrow(batches, "place long, used double")
        table = found.groupBy("place").agg(F.sum("used").alias("used")).toArrow()
        used = np.zeros(weights.shape)
        used.flat[table["place"].to_numpy()] = table["used"].to_numpy()
        used[:, lattice.ends] += 0.01
        weights = lattice.normalised(used, texts + 1)
        end = 1 - weights[:, lattice.opens].sum()
    with np.errstate(divide="ignore"):
        return np.log(weights), float(np.log(end))


def word_scores(counts: DataFrame, lattice: Lattice, score: np.ndarray) -> DataFrame:
    """Adds ``log_p``, the log10 of each word's probability over all segmentations into pieces."""
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(parts):
            p = np.zeros(part.num_rows)
            for at, rows in by_length(part["word"].to_pylist()):
                p[at] = shared.value.forward(rows, score)[-1] / np.log(10)
            yield from part.append_column("log_p", pa.array(p)).to_batches()

    return counts.mapInArrow(batches, StructType([*counts.schema, StructField("log_p", DoubleType())]))


def score_texts(docs: DataFrame, vocabulary_file: str, folds: int = FOLDS, test_fold: int = TEST_FOLD) -> DataFrame:
    """Log10 probability of every text under the lattice model and under plain word counts.

    Reads ``doc_id``, ``text`` and ``lang``; a null text counts as empty and
    holds only the end mark.  Documents of the test fold are scored but never
    learned from, and no row's own ``lang`` is used to score it.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word counts plus one half) and ``score``.
    """
    spark = docs.sparkSession
    out = held_out(F.col("doc_id"), folds, test_fold)
    langs = docs.where(~out).groupBy(F.col("lang").cast("string").alias("lang")).count()
    texts = langs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    named = langs.where("lang is not null").orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    by_lang = [x["count"] for x in named]
    by_lang.append(texts - sum(by_lang))

    counts = word_counts(docs, ~out, [x["lang"] for x in named]).checkpoint()
    columns = ["n", *(f"n{i}" for i in range(len(by_lang)))]
    sums = counts.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in columns), *(F.count_if(F.col(c) > 0) for c in columns)
    ).first()
    ends = np.array([texts, *by_lang])
    total, kinds = np.array(sums[: len(ends)]) + ends, np.array(sums[len(ends) :]) + (ends > 0)

    def logs(n, own: list, log_p, log, plus):
        """Log10 probabilities of a token with these counts: by the base, then by each language.

        ``plus`` adds a number to one given by its log10, which may be too small for a plain number.
        """
        found = [log((n + 0.5) / float(total[0] + 0.5 * (kinds[0] + 1)))]
        for x, t, v in zip(own, total[1:], np.maximum(kinds[1:], 1).tolist()):
            counted = x + n * (v * OTHERS / float(max(total[0], 1)))
            found.append(plus(counted, log_p + math.log10(v * (1 - OTHERS))) - math.log10(t + v))
        return found

    def plus(x, log_y):
        return np.where(x > 0, np.log10(np.where(x > 0, x, 1) + np.power(10.0, log_y)), log_y)

    lattice = Lattice(vocabulary(vocabulary_file))
    score, end = learn_scores(counts, lattice, texts)
    words = word_scores(counts, lattice, score).checkpoint()
    top = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    n = top["n"].to_numpy()
    table = np.column_stack([n > 0, *logs(n, [top[c].to_numpy() for c in columns[1:]], top["log_p"].to_numpy(), np.log10, plus)])
    shared = spark.sparkContext.broadcast(({w: i for i, w in enumerate(top["word"].to_pylist())}, table))
    mark = np.array([texts > 0, *logs(texts, by_lang, end / math.log(10), np.log10, plus)], float)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, values = shared.value
        for part in parts:
            ids, words, times, heads = [], [], [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                found = Counter(words_of(text.as_py()))
                at = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
                k = np.fromiter(found.values(), np.int64, len(found))
                common = at >= 0
                heads.append([1 + k.sum(), *(mark + k[common] @ values[at[common]])])
                rest = [(w, n) for w, n, c in zip(found, k.tolist(), common.tolist()) if not c]
                # A text without rare words has one row that no word matches, different for each text.
                rest = rest or [(b" %d" % (doc_id or 0), 0)]
                heads += [None] * (len(rest) - 1)
                ids += [doc_id] * len(rest)
                words += [w for w, _ in rest]
                times += [n for _, n in rest]
            columns = [pa.array(ids, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(heads, pa.list_(pa.float64()))], ["doc_id", "word", "k", "head"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, word binary, k int, head array<double>"
    )
    # Every word of the corpus has a row in words; only the rows without a word find none.
    native_plus = lambda x, log_y: F.when(x > 0, F.log10(x + F.pow(F.lit(10.0), log_y))).otherwise(log_y)
    native = logs(F.col("n"), [F.col(c) for c in columns[1:]], F.col("log_p"), F.log10, native_plus)
    each = [F.lit(0), (F.col("n") > 0).cast("int"), *native]
    zero = F.lit(0.0)
    sums = [F.sum(F.coalesce(F.get("head", F.lit(i)), zero) + F.coalesce(F.col("k") * x, zero)) for i, x in enumerate(each)]
    found = rows.join(words, "word", "left").groupBy("doc_id").agg(*(x.alias(f"s{i}") for i, x in enumerate(sums)))
    prior = np.log10((np.array(by_lang) + 1) / (texts + len(by_lang)))
    under = [F.col(f"s{i + 3}") + float(x) for i, x in enumerate(prior)]
    best = F.greatest(*under, F.lit(-np.inf))
    return found.select(
        "doc_id",
        out.alias("held_out"),
        F.col("s0").cast("long").alias("n_tokens"),
        F.col("s1").cast("long").alias("n_known"),
        F.lit(int(total[0])).cast("long").alias("train_tokens"),
        F.col("s2").alias("base_score"),
        (best + F.log10(sum(F.pow(F.lit(10.0), x - best) for x in under))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the vocabulary file lies in the folder that TOKENIZER_DIR names."""
    return score_texts(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
