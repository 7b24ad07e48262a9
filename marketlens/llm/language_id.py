"""Language identification by prediction by partial matching (PPM).

For each language a tree of two-byte, one-byte and empty contexts counts the
bytes that followed.  A byte not seen in a context costs an escape and is coded
in the next shorter one, without the bytes already ruled out.  A text's
language is the one whose frozen counts code it in the fewest bits.

The frozen code lengths depend on three consecutive symbols only, so they are
written out once as a table and summed by look-up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import held_out, read

UNDETERMINED = "und"
FOLDS, TEST_FOLD = 4, 2
#: Bytes coded at once; bounds memory for very long texts.
CHUNK = 1 << 20


def _symbols() -> np.ndarray:
    """Symbol of each byte: 0 for ASCII other than letters, letters without case, then the bytes from 128."""
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = 1 + i
    table[128:] = np.arange(27, 27 + 128)
    return table


SYMBOL = _symbols()
N = int(SYMBOL.max()) + 1


def codes(text: str) -> Iterator[np.ndarray]:
    """Numbers of all (two bytes before, byte) triples of a text, in chunks."""
    data = np.frombuffer(b"  " + text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data) - 2, CHUNK):
        s = SYMBOL[data[at : at + CHUNK + 2]]
        yield (s[:-2] * N + s[1:-1]) * N + s[2:]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def context_counts(docs: DataFrame) -> DataFrame:
    """How often each triple occurs per language: ``lang``, ``code``, ``n``.

    At most N^3 rows (3.7 million) per language, whatever the input's size.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            langs = part.column(0)
            for lang in langs.unique().to_pylist():
                rows = np.flatnonzero(np.array([x == lang for x in langs.to_pylist()]))
                total, waiting, size = np.zeros(N**3, np.int64), [], 0
                for i in rows:
                    for c in codes(part.column(1)[int(i)].as_py()):
                        waiting.append(c)
                        size += len(c)
                        if size > CHUNK:
                            total += np.bincount(np.concatenate(waiting), minlength=N**3)
                            waiting, size = [], 0
                if waiting:
                    total += np.bincount(np.concatenate(waiting), minlength=N**3)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                    ["lang", "code", "n"],
                )

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        batches, "lang string, code int, n long"
    )
    return counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context: seen bytes by count, the rest by escaping to the shorter context."""
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    free = np.where(seen, 0, np.broadcast_to(shorter, counts.shape))
    left = free.sum(-1, keepdims=True)
    whole = np.maximum(total + np.where(left > 0, kinds, 0), 1)
    escape = np.where(total > 0, kinds / whole, 1)
    return np.where(seen, counts / whole, escape * free / np.where(left > 0, left, 1))


def code_lengths(triples: np.ndarray) -> np.ndarray:
    """Bits that each of the N^3 triples costs under one language's counts."""
    three = triples.reshape(N, N, N).astype(np.float32)
    two = three.sum(0)
    order0 = _blend(two.sum(0), np.full(N, 1 / N, np.float32))
    order1 = _blend(two, order0)
    out = np.empty((N, N, N), np.float32)
    for i in range(N):
        out[i] = -np.log2(np.maximum(_blend(three[i], order1), 1e-30))
    return out.reshape(-1)


class Languages:
    """Frozen code lengths of all languages: 15 MB each."""

    def __init__(self, names: list[str], bits: np.ndarray):
        self.names, self.bits = names, bits

    @classmethod
    def learn(cls, docs: DataFrame) -> Languages:
        """Count the rows' ``text`` under their ``lang``; rows with a null in either are left out."""
        table = context_counts(docs).toArrow()
        lang = table["lang"].combine_chunks().dictionary_encode()
        found = lang.dictionary.to_pylist()
        names = sorted(found)
        which, code, n = lang.indices.to_numpy(), table["code"].to_numpy(), table["n"].to_numpy()
        bits = np.empty((N**3, len(names)), np.float32)
        for k, name in enumerate(names):
            mine = which == found.index(name)
            counts = np.zeros(N**3, np.int64)
            counts[code[mine]] = n[mine]
            bits[:, k] = code_lengths(counts)
        return cls(names, bits)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language with the shortest code, and its probability if all were equally likely before."""
        if not self.names or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        cost = sum(self.bits[c].sum(0, dtype=np.float64) for c in codes(text))
        best = int(np.argmin(cost))
        return self.names[best], float(1 / np.exp2(np.maximum(cost[best] - cost, -1000)).sum())


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Only ``text`` is looked at.  Null texts and texts without a letter get
    ``und`` and score 0, as does every text if no language was learned.  Ties
    go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [shared.value.predict(t.as_py()) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, lang_pred string, score double"
    )


def labelled(docs: DataFrame, languages: Languages) -> DataFrame:
    """The rows whose language can be told, with the predicted one as ``lang`` where that is null.

    All other columns and values stay as they are, and so do repeated rows and
    null ids.  Rows that ``identify`` gives ``und`` are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = pa.array([shared.value.predict(t.as_py())[0] for t in part.column(text)], pa.string())
            known = pc.coalesce(part.column(lang), found.cast(part.column(lang).type))
            yield part.set_column(lang, part.schema.field(lang), known).filter(pc.not_equal(found, UNDETERMINED))

    return docs.mapInArrow(batches, docs.schema)


def learning_rows(docs: DataFrame) -> DataFrame:
    """The labelled documents outside the test fold."""
    return docs.where(~held_out(F.col("doc_id"), FOLDS, TEST_FOLD))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read(spark, folder, "documents")
    found = identify(docs, Languages.learn(learning_rows(docs)))
    return found.select("doc_id", held_out(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out"), "lang_pred", "score")
