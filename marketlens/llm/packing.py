"""Packing tokenised documents into training sequences of one size.

A document's token ids are cut at every ``size`` ids.  Full pieces are
sequences of their own and never move.  The shorter rests are dealt into random
groups of bounded size, and each group is packed by itself: longest rest first,
each into the first sequence with room for it (first-fit decreasing).  A tree of
the sequences' free room, in which every node holds the largest room below it,
finds that sequence in logarithmic time.

Sequences that end up with much free room are cut into lengths that are powers
of two, which need no padding; sequences are otherwise padded to ``size``.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketlens.llm.tables import read
from marketlens.operators.ordering import stable

#: Vocabulary of the documents' sequences: BPE with word ends.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Rests packed together; bounds a group's memory at 4 * size * GROUP bytes.
GROUP = 4096
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Bytes of text encoded at once, unless a single text is longer.
BATCH = 4 << 20

class WordIds:
    """Token ids of words, each encoded once and then remembered."""

    def __init__(self, tokenizer: str):
        # Spark runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer).encode
        self.forget()

    def forget(self) -> None:
        """Start anew.  Word ``n`` has the ids from ``starts[n]`` up to ``starts[n + 1]``."""
        self.known: dict[str, int] = {}
        self.starts, self.ids = array("q", [0]), array("I")

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text; a token belongs to the word in which it starts."""
        found = self.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted([a for a, _ in found.offsets], ends)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts.extend((len(self.ids) + cuts).tolist())
        self.ids.extend(found.ids)

    def of_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text, of which none is null."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        word = np.array([self.known[w] for w in distinct], "i8")[np.asarray(coded.indices)]
        # Copy each word's ids to its place in the texts.
        starts = np.asarray(self.starts)
        first, size = starts[word], starts[word + 1] - starts[word]
        end = np.concatenate([[0], np.cumsum(size)])
        out = np.asarray(self.ids)[np.repeat(first - end[:-1], size) + np.arange(end[-1])]
        cuts = end[np.asarray(words.offsets)]
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.cache
def word_ids(tokenizer: str) -> WordIds:
    """The words that this worker knows; they last over its tasks."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Token ids of each document and the end id, cut at every ``size`` ids.

    ``tokenizer`` is the file of a tokenizer that drops white space and joins
    nothing across it, so words can be encoded by themselves.
    Returns ``doc_id``, ``doc_tokens``, ``start`` and ``ids`` (little-endian
    32-bit integers).  A null or empty text has just the end id.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [docs.schema["doc_id"], *(StructField(c, LongType()) for c in ("doc_tokens", "start"))]
    schema = StructType([*fields, StructField("ids", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            upto = np.cumsum(np.asarray(pc.binary_length(texts), "i8")) // BATCH
            # Rows are taken together until they hold BATCH bytes.
            cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                rows = []
                for doc_id, found in zip(batch["doc_id"][a:b].to_pylist(), encoder.of_texts(texts[a:b])):
                    ids = found.tobytes() + end
                    rows += [(doc_id, len(ids) // 4, at // 4, ids[at : at + 4 * size]) for at in range(0, len(ids), 4 * size)]
                yield _batch(rows, batch.schema.field("doc_id").type)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [id_type, pa.int64(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "doc_tokens", "start", "ids"])


def first_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Sequence and offset of each length, taken in the given order.

    Each goes to the first sequence with room for it.  ``room`` is a binary tree
    with one leaf per sequence; a node holds the largest room of its leaves.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [size] * (2 * leaves)
    places = []
    for length in lengths:
        node = 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= length else 2 * node + 1
        places.append((node - leaves, size - room[node]))
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places


def power_cuts(fill: int) -> list[int]:
    """Ends of the parts, largest first, when ``fill`` is cut into distinct powers of two."""
    ends, at = [], 0
    for bit in reversed(range(fill.bit_length())):
        if fill >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return ends


def _plan(lengths: list[int], size: int, slack: int) -> list[tuple[int, int, int, int, int]]:
    """Where each part of each rest goes: its index, start, length, sequence and offset."""
    places = first_fit(lengths, size)
    fill: dict[int, int] = {}
    for (sequence, offset), length in zip(places, lengths):
        fill[sequence] = offset + length
    cuts = {s: power_cuts(n) for s, n in fill.items() if size - n > slack}
    first, free = {}, len(fill)
    for s, ends in cuts.items():
        first[s], free = free, free + len(ends)
    plan = []
    for i, ((sequence, offset), length) in enumerate(zip(places, lengths)):
        if sequence not in cuts:
            plan.append((i, 0, length, sequence, offset))
            continue
        begin = 0
        for part, end in enumerate(cuts[sequence]):
            if begin < offset + length and end > offset:
                a, b = max(begin, offset), min(end, offset + length)
                plan.append((i, a - offset, b - a, first[sequence] + part, a - begin))
            begin = end
    return plan


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, slack: int | None = None) -> DataFrame:
    """Every document's ids, laid out in sequences of at most ``size`` ids.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` (ids of the
    document before the piece), ``ids``, ``sequence_id`` and ``offset``.  Pieces of
    a sequence follow each other without gaps.  A sequence with more than
    ``slack`` free places (a 64th of ``size`` unless given) is cut into powers of
    two.  Other columns are ignored; an empty table gives no rows.
    """
    slack = size // 64 if slack is None else slack
    pieces = stable(token_pieces(docs, tokenizer, end_id, size)).withColumn("_row", F.monotonically_increasing_id())
    whole = F.length("ids") == 4 * size
    columns = ["doc_id", "doc_tokens", "start", "ids", "sequence_id", "offset"]
    # Even ids number the full pieces, odd ones the packed sequences.
    full = pieces.where(whole).select(*columns[:4], (F.col("_row") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = pieces.where(~whole)
    groups = rests.count() // GROUP + 1
    schema = StructType([*full.schema.fields[:4], *(StructField(c, LongType()) for c in ("sequence_id", "offset"))])

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.append_column("n", pc.binary_length(table["ids"]))
        table = table.sort_by([("n", "descending"), ("_row", "ascending")])
        plan = _plan([n // 4 for n in table["n"].to_pylist()], size, slack)
        rest, begin, length, sequence, offset = np.array(plan, "i8").T
        ids = table["ids"].to_pylist()
        base = table["_group"][0].as_py() << 32
        packed = table.take(rest)
        return pa.table({
            "doc_id": packed["doc_id"],
            "doc_tokens": packed["doc_tokens"],
            "start": pa.array(np.asarray(packed["start"]) + begin),
            "ids": pa.array([ids[i][4 * a : 4 * (a + n)] for i, a, n, _, _ in plan], pa.binary()),
            "sequence_id": pa.array((base + sequence) * 2 + 1),
            "offset": pa.array(offset),
        })

    group = F.pmod(F.xxhash64("_row"), F.lit(groups))
    packed = rests.withColumn("_group", group).groupBy("_group").applyInArrow(pack_group, schema)
    return full.unionByName(packed)


def document_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where each part of each document lies in training sequences of 2,048 tokens.

    One row per piece, with the CRC-32 of its ids in place of the ids.
    """
    packed = pack(read(spark, path, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), end_id=1)
    return packed.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
