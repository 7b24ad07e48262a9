"""Passages of fifty words or more that occur in several documents, exactly or nearly.

Two passages that are alike have at least 25 words in a row in common, as more
than one change within them leaves too few shingles alike.  Each position of a
text stands for the SEED_WORDS words that begin there.  Under a hash function, all
stretches of some length whose smallest value lies at the same position form one
compact window.  The windows are the nodes of the Cartesian tree over the values.
Equal stretches have their smallest value at the same place, so passages alike
nearly always have a window's value in common (a changed word in fifty: 997 of
1,000), while texts that only share a phrase do not meet.

Windows that share a value are lined up at it.  Their intervals overlap in a
passage if enough of the five-word shingles around agree, which is then checked
shingle by shingle, also with a few words put in or left out.  For exact repeats, a
hash of each stretch of a window leads to the first window that has it, whatever
else the two windows hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read

SHINGLE_WORDS = 5
MIN_SHINGLES = 46
SIMILARITY = 0.8
#: Words of which a window's value is made; whole shingles side by side.
SEED_WORDS = 3 * SHINGLE_WORDS
#: Words in a row that lead two passages to each other for certain; with a few less, they nearly always do.
RUN_WORDS = 29
#: A seed that repeats one so few words before it belongs to stuttering text, and comes last in the order of values.
PERIOD = 4
#: Shingles kept on both sides of the smallest one: any passage of MIN_SHINGLES around it fits.
SIDE = MIN_SHINGLES - 1
#: Bits of the map of repeated values; with more values it lets more single ones through.
MAP_BITS = 25
#: Windows of one value that a task compares; more frequent values are split, and their parts compared by rare shingles.
GROUP = 5_000


#: White space, and a number for each byte in the words' hashes.
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0xD6E8FEB86659FD93
BYTE_VALUES = np.array([0 if BLANK[b] else xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
#: Bytes of text that are hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20


class Block(NamedTuple):
    """Shingles and compact windows of some consecutive documents.

    ``shingles`` has a hash for each word and ``doc`` its document's row.  The
    windows' smallest shingles are at ``at`` and have the values ``values``.
    Their stretches of MIN_SHINGLES begin at ``begin`` and the ``more`` positions
    after it; ``more`` is -1 if there are none.
    """

    shingles: np.ndarray
    doc: np.ndarray
    at: np.ndarray
    begin: np.ndarray
    more: np.ndarray
    values: np.ndarray


def compact_windows(values: np.ndarray, doc: np.ndarray, least: int = MIN_SHINGLES) -> np.ndarray:
    """Positions of the smallest values of all compact windows of at least ``least`` positions."""
    return extents(values, doc, least)[0]


def extents(
    values: np.ndarray, doc: np.ndarray, least: int = MIN_SHINGLES, words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest value's position, first stretch and number of further stretches of all compact windows.

    A node of the Cartesian tree spans that many positions if and only if it is
    the first smallest value of some stretch of just ``least``.  So all nodes
    come from the smallest values of such stretches, found by doubling their
    length.  ``doc`` is the document of every word; a stretch with all ``words`` of
    its last value stays within one.
    """
    stretches = len(values) - least - words + 2
    if stretches <= 0:
        return (np.zeros(0, np.int64),) * 3
    # The position takes the low bits, so that the first of equal values is the smallest.
    place = np.uint64((1 << len(values).bit_length()) - 1)
    low, width = values & ~place | np.arange(len(values), dtype=np.uint64), 1
    while width < least:
        step = min(width, least - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    begin = np.flatnonzero(doc[:stretches] == doc[-stretches:])
    at = (low[begin] & place).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return at[new], begin[new], np.diff(new, append=len(at)) - 1


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word in the bytes of texts that end at ``ends``.

    A word's hash is a polynomial in its bytes' values; A-Z count as a-z.
    """
    word = ~BLANK[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = ends[ends < len(data)]
    first[edges] = word[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    power = np.full(len(data), BASE, np.uint64).cumprod()
    h = np.add.reduceat(BYTE_VALUES[data] * power, starts)
    # Moved to the text's start, so that equal words are equal anywhere.
    h *= np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64).cumprod()[starts]
    return h ^ h >> np.uint64(32), np.searchsorted(ends, starts, "right")


def seeds(shingles: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compact windows of a block: their positions, first stretches, numbers of further stretches and values."""
    v = shingles.copy()
    for i in range(SHINGLE_WORDS, SEED_WORDS, SHINGLE_WORDS):
        v[:-i] = v[:-i] * np.uint64(0x100000001B3) + shingles[i:]
    v ^= v >> np.uint64(32)
    v *= np.uint64(0x9E3779B97F4A7C15)
    v ^= v >> np.uint64(32)
    again = np.zeros(len(v), bool)
    for i in range(1, PERIOD + 1):
        again[i:] |= v[i:] == v[:-i]
    v = v >> np.uint64(1) | again.astype(np.uint64) << np.uint64(63)
    # Whether a seed repeats one before it is known within a stretch from its PERIOD-th position on.
    at, begin, more = extents(v, doc, MIN_SHINGLES + SHINGLE_WORDS - SEED_WORDS - PERIOD, SEED_WORDS)
    near = extents(v, doc, RUN_WORDS - SEED_WORDS + 1, SEED_WORDS)[0]
    taken = np.zeros(len(v), bool)
    taken[at] = True
    near = near[~taken[near] & ~again[near]]
    at = np.concatenate([at, near])
    begin, more = np.concatenate([begin - PERIOD, near]), np.concatenate([more, np.full(len(near), -1)])
    # A shorter document has no passage.
    words = np.searchsorted(doc, doc[at], "right") - np.searchsorted(doc, doc[at])
    found = words >= MIN_SHINGLES + SHINGLE_WORDS - 1
    return at[found], begin[found], more[found], v[at[found]]


def blocks(texts: pa.Array) -> Iterator[tuple[int, Block]]:
    """First row and windows of every block of texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(ends, ends[start] + BLOCK_BYTES, "right")) - 1, start + 1)
        h, doc = word_hashes(data[ends[start] : ends[end]], ends[start + 1 : end + 1] - ends[start])
        h = np.pad(h, (0, SHINGLE_WORDS - 1))
        total = np.zeros(len(doc), np.uint64)
        for i in range(SHINGLE_WORDS):
            total = total * np.uint64(0x100000001B3) + h[i : i + len(total)]
        total ^= total >> np.uint64(29)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        yield start, Block(total, doc, *seeds(total, doc))
        start = end


def bit_map(rows: DataFrame, column: str) -> np.ndarray:
    """Bit map of the values of a column."""
    # The leading bits are no use: the smallest of many values begins with zeros.
    place = F.shiftright(column, 3).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(31)).cast("int"))
    found = rows.groupBy(F.shiftright(place, 5).cast("int").alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS - 5, np.uint32)  # at most as many rows
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return bits


def in_map(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be in a bit map; all that are in it are found."""
    place = values >> np.uint64(3) & np.uint64((1 << MAP_BITS) - 1)
    return bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1 != 0


def repeated_values(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Bit map of the values that several windows have, and the number of parts for very frequent ones."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, block in blocks(part.column(0)):
                value, doc = block.values.view(np.int64), block.doc[block.at]
                # Stuttering text has the same window all along, of which two are kept.
                stutter = np.flatnonzero(value < 0)
                stutter = stutter[np.lexsort((value[stutter], doc[stutter]))]
                a, b = stutter[:-2], stutter[2:]
                value = np.delete(value, b[(value[a] == value[b]) & (doc[a] == doc[b])])
                yield pa.RecordBatch.from_arrays([pa.array(value)], ["value"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(batches, "value long").groupBy("value").count()
    counts = counts.where("count > 1").checkpoint()
    bits = bit_map(counts, "value")
    # A share of all windows has at most one such value for each GROUP windows.
    frequent = counts.where(F.col("count") > GROUP).collect()
    return bits, {r["value"]: -(-r["count"] // GROUP) for r in frequent}


def around(block: Block, at: np.ndarray) -> np.ndarray:
    """Shingles on both sides of the given positions, one row each; zero beyond the document's."""
    shingles = np.pad(block.shingles.astype(np.uint32) | np.uint32(1), SIDE)
    rows = np.lib.stride_tricks.sliding_window_view(shingles, 2 * SIDE + 1)[at]
    first = np.searchsorted(block.doc, block.doc[at]) - at
    last = np.searchsorted(block.doc, block.doc[at], "right") - SHINGLE_WORDS - at
    for i in np.flatnonzero((first > -SIDE) | (last < SIDE)):
        rows[i, : max(SIDE + first[i], 0)] = 0
        rows[i, SIDE + last[i] + 1 :] = 0
    return rows


def first_and_last_repeats(doc: np.ndarray, value: np.ndarray, at: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows without those between repeats close by in a document, and how far each one's repeats go on.

    The first of equal surroundings stays by itself, and the others become one
    window as long as their passages overlap.
    """
    order = np.lexsort((at, value, doc))
    same = (np.diff(doc[order]) == 0) & (np.diff(value[order]) == 0)
    some = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    factors = np.full(near.shape[1], BASE, np.uint64).cumprod()
    h = (near[some] * factors).sum(axis=1, dtype=np.uint64) ^ value[some].view(np.uint64)
    some = some[np.lexsort((at[some], h, doc[some]))]
    last = np.zeros(len(at), np.int64)
    keep = np.ones(len(at), bool)
    if len(some) > 2:
        a, b = some[:-1], some[1:]
        close = (doc[a] == doc[b]) & (value[a] == value[b]) & (at[b] - at[a] <= MIN_SHINGLES) & (near[a] == near[b]).all(axis=1)
        joined = np.r_[False, close[1:] & close[:-1]]  # of b, with the one before it, which is itself a repeat
        keep[b[joined]] = False
        starts = np.flatnonzero(~joined)
        last[b[starts]] = at[b[np.r_[starts[1:], len(b)] - 1]] - at[b[starts]]
    return np.flatnonzero(keep), last[keep]


WIDTH = 2 * SIDE + 1


def packed(near: np.ndarray, whole: np.ndarray) -> pa.Array:
    """Surroundings as bytes, with two for each shingle or, in the rows ``whole``, four.

    Two are enough to compare stretches of shingles, but not to tell single ones apart among many windows.
    """
    short = np.maximum(near >> np.uint32(16), near != 0).astype(np.uint16)
    ends = np.cumsum(np.r_[0, np.where(whole, 4 * WIDTH, 2 * WIDTH)]).astype(np.int32)
    data = short if not whole.any() else b"".join((near if w else short)[i].tobytes() for i, w in enumerate(whole))
    return pa.Array.from_buffers(pa.binary(), len(near), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """Surroundings from their bytes, one row each."""
    rows = column.to_pylist()
    whole = np.fromiter((len(x) == 4 * WIDTH for x in rows), bool, len(rows))
    near = np.zeros((len(rows), WIDTH), np.uint32)
    for wide, kind in ((False, np.uint16), (True, np.uint32)):
        near[whole == wide] = np.frombuffer(b"".join(x for x, w in zip(rows, whole) if w == wide), kind).reshape(-1, WIDTH)
    return near


def surroundings(docs: DataFrame, bits: np.ndarray, parts_of: dict[int, int]) -> DataFrame:
    """Windows with repeated values: ``value``, ``part``, ``doc_id``, ``at`` and the ``near`` shingles.

    The window's own stretches begin at the shingle ``begin`` of these and the
    ``further`` ones after it.  The same surroundings follow again and again for
    ``again`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bits, parts_of))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, parts_of = shared.value
        for part in parts:
            for start, block in blocks(part.column(1)):
                hit = in_map(bits, block.values)
                at, value, more = block.at[hit], block.values[hit].view(np.int64), block.more[hit]
                near, begin = around(block, at), block.begin[hit] - at + SIDE
                # In stuttering text only the window's own stretches count, which are the same all along.
                for i in np.flatnonzero(value < 0):
                    near[i, : max(begin[i], 0)] = 0
                    near[i, begin[i] + more[i] + MIN_SHINGLES :] = 0
                keep, again = first_and_last_repeats(block.doc[at], value, at, near)
                at, value, more, near, begin = (x[keep] for x in (at, value, more, near, begin))
                doc = block.doc[at]
                ids = part.column(0).take(pa.array(start + doc))
                split = np.fromiter((parts_of.get(v, 1) for v in value.tolist()), np.int64, len(value)) if parts_of else 1
                split = pc.fill_null(ids, 0).to_numpy() % split
                near = packed(near, np.isin(value, [*parts_of]))
                at = at - np.searchsorted(block.doc, doc)
                split, at, begin, more, again = (pa.array(x.astype(np.int32)) for x in (split, at, begin, more, again))
                columns = [pa.array(value), split, ids, at, near, begin, more, again]
                yield pa.RecordBatch.from_arrays(columns, NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "value long, part int, doc_id long, at int, near binary, begin int, further int, again int"
    )


NAMES = ["value", "part", "doc_id", "at", "near", "begin", "further", "again"]


#: Shingles out of MIN_SHINGLES that two passages share at the least similarity.
ENOUGH = int(np.ceil(2 * MIN_SHINGLES * SIMILARITY / (1 + SIMILARITY)))


#: Words put in or left out at one place; with more, no MIN_SHINGLES reach the least similarity.
SHIFT = 2


#: Every so many shingles are compared first, and the least number of these that agree in a passage.
STEP = 4
ENOUGH_STEPS = MIN_SHINGLES // STEP - (MIN_SHINGLES - ENOUGH)


def overlap(near: np.ndarray, others: np.ndarray) -> tuple[int, int, int] | None:
    """Best of ``others`` and the first and last shingle of the stretch that is alike, if any is."""
    likely = None
    if len(others) > 16:  # with fewer, the whole comparison is as fast
        few = near[SHIFT:-SHIFT:STEP]
        agree = np.zeros((len(others), len(few)), bool)
        for i in range(2 * SHIFT + 1):
            agree |= others[:, i : near.size - 2 * SHIFT + i : STEP] == few
        likely = np.flatnonzero(np.count_nonzero(agree, axis=1) >= ENOUGH_STEPS)
        if not len(likely):
            return None
        others = others[likely]
    equal = others == near
    same = np.zeros((len(others), near.size + 1), np.int16)
    for shifts in (range(0), range(1, SHIFT + 1)):
        for i in shifts:
            equal[:, i:] |= others[:, :-i] == near[i:]
            equal[:, :-i] |= others[:, i:] == near[:-i]
        np.cumsum(equal & (near != 0), axis=1, out=same[:, 1:])
        counts = same[:, MIN_SHINGLES:] - same[:, :-MIN_SHINGLES]
        best = int(counts.argmax()) // counts.shape[1]
        starts = np.flatnonzero(counts[best] >= ENOUGH)
        if len(starts):
            break
    else:
        return None
    agree = starts[0] + np.flatnonzero(np.diff(same[best, starts[0] : starts[-1] + MIN_SHINGLES + 1]))
    return best if likely is None else int(likely[best]), int(agree[0]), int(agree[-1])


def alike(near: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare each row of surroundings with the same row of others.

    Returns whether a stretch is alike, its first and last shingle, and which
    stretches are equal.
    """
    n = len(near)
    found, first, last = np.zeros(n, bool), np.zeros(n, np.int64), np.zeros(n, np.int64)
    exact = np.zeros((n, MIN_SHINGLES), bool)
    place = np.arange(near.shape[1])
    for begin in range(0, n, 4_096):  # these stay in the processor's cache
        rows = np.arange(begin, min(begin + 4_096, n))
        a, b = near[rows], others[rows]
        equal = a == b
        for shifts in (range(0), range(1, SHIFT + 1)):
            for i in shifts:
                equal[:, i:] |= b[:, :-i] == a[:, i:]
                equal[:, :-i] |= b[:, i:] == a[:, :-i]
            equal &= a != 0
            same = np.zeros((len(rows), near.shape[1] + 1), np.uint8)
            np.cumsum(equal, axis=1, dtype=np.uint8, out=same[:, 1:])
            counts = same[:, MIN_SHINGLES:] - same[:, :-MIN_SHINGLES]
            if not shifts:
                exact[rows] = counts == MIN_SHINGLES
            enough = counts >= ENOUGH
            hit = enough.any(axis=1)
            enough, agree = enough[hit], equal[hit]
            agree &= place >= enough.argmax(axis=1)[:, None]
            agree &= place < (near.shape[1] - enough[:, ::-1].argmax(axis=1))[:, None]
            some = rows[hit]
            found[some], first[some], last[some] = True, agree.argmax(axis=1), near.shape[1] - 1 - agree[:, ::-1].argmax(axis=1)
            rows, a, b, equal = rows[~hit], a[~hit], b[~hit], equal[~hit]
    return found, first, last, exact


class Alike:
    """Different windows of one value, and which of them are linked, directly or by others."""

    def __init__(self) -> None:
        self.near = np.zeros((16, 2 * SIDE + 1), np.uint32)
        self.clear()

    def clear(self) -> None:
        self.places: list[int] = []
        self.group: list[int] = []  # of each window, the number of its group
        self.groups: dict[int, list[int]] = {}  # windows of each group, the first one gives the number

    def add(self, near: np.ndarray, place: int) -> list[tuple[int, int, int]]:
        """Link a window to one of each group that has a window alike.

        Returns that one's place and the first and last shingle.  The first
        window of each group is tried before the others.
        """
        n, links, joined = len(self.places), [], []
        for left in (list(self.groups), None):
            if left is None:
                if len(self.groups) - len(joined) == 0 or len(self.groups) == n:
                    break
                left = [i for g, all_of in self.groups.items() if g not in joined for i in all_of[1:]]
            while left and (found := overlap(near, self.near[:n] if len(left) == n else self.near[left])):
                links.append((self.places[left[found[0]]], *found[1:]))
                joined.append(self.group[left[found[0]]])
                left = [i for i in left if self.group[i] != joined[-1]]
        if n == len(self.near):
            self.near = np.concatenate([self.near, np.zeros_like(self.near)])
        self.near[n] = near
        group = min(joined, default=n)
        for g in joined:
            if g != group:
                for i in self.groups[g]:
                    self.group[i] = group
                self.groups[group] += self.groups.pop(g)
        self.groups.setdefault(group, []).append(n)
        self.group.append(group)
        self.places.append(place)
        return links


def stretches(near: np.ndarray) -> np.ndarray:
    """Hash of each stretch of MIN_SHINGLES in rows of surroundings; zero if it leaves the document."""
    power = np.full(near.shape[1], BASE, np.uint64).cumprod()
    back = np.full(near.shape[1], pow(BASE, -1, 1 << 64), np.uint64).cumprod()
    total = np.zeros((len(near), near.shape[1] + 1), np.uint64)
    np.cumsum((near * np.uint64(0x9E3779B97F4A7C15) ^ near.astype(np.uint64) << np.uint64(17)) * power, axis=1, out=total[:, 1:])
    h = (total[:, MIN_SHINGLES:] - total[:, :-MIN_SHINGLES]) * back[: MIN_SHINGLES]
    # The middle is never zero, so a stretch is whole if both of its ends are.
    whole = (near[:, :MIN_SHINGLES] != 0) & (near[:, SIDE:] != 0)
    return np.where(whole, h | np.uint64(1), np.uint64(0))


def whole_groups(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut only where the first two columns change."""
    waiting, key = [], None
    for part in parts:
        if not len(part):
            continue
        a, b = (part.column(i).to_numpy() for i in range(2))
        new = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        cut = int(new[-1]) if len(new) else 0
        if waiting and (cut or key != (a[0], b[0])):
            yield pa.Table.from_batches([*waiting, part[:cut]])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([part[:cut]])
        waiting.append(part[cut:])
        key = a[-1], b[-1]
    if waiting:
        yield pa.Table.from_batches(waiting)


def near_links(near: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of rows to earlier ones of their group whose passages are alike: row, other, first and last shingle.

    Also returns which stretches each row has in common with the first one of its group.
    """
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    first_row = np.repeat(starts, sizes)
    found, first, last, exact = alike(near, near[first_row])
    # Where all are alike to the first one, or only two are not, nothing is left to compare.
    found[starts] = True
    apart = np.logical_and.reduceat(found, starts) | (sizes < 3)
    found[starts] = False
    row = np.flatnonzero(found & np.repeat(apart, sizes))
    links = [np.stack([row, first_row[row], first[row], last[row]], axis=1)]
    windows, more = Alike(), []
    for start, size in zip(starts[~apart].tolist(), sizes[~apart].tolist()):
        windows.clear()
        seen: dict[bytes, list[tuple[int, int, int]]] = {}  # surroundings equal to earlier ones link like those
        for i in range(start, start + size):
            known = near[i].tobytes()
            links_of = seen.get(known)
            if links_of is None:
                links_of = windows.add(near[i], i)
                if links_of:
                    seen[known] = links_of
            more += [(i, *link) for link in links_of]
    if more:
        links.append(np.array(more, np.int64))
    return np.concatenate(links), exact


def exact_links(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of stretches that an earlier row of the group has: row, other, first and last shingle.

    ``keys`` has the stretches' hashes, or zeros.  Also returns which of them are the first in their group.
    """
    row, i = np.nonzero(keys)
    order = np.lexsort((row, keys[row, i], group[row]))
    row, i = row[order], i[order]
    new = np.r_[True, (np.diff(group[row]) != 0) | (np.diff(keys[row, i]) != 0)][: len(row)]
    fresh = np.zeros(keys.shape, bool)
    fresh[row[new], i[new]] = True
    other = row[np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))]
    # Equal stretches have their smallest value at the same shingle, so they begin at the same one.
    row, i, other = row[~new], i[~new], other[~new]
    order = np.lexsort((i, row))
    row, i, other = row[order], i[order], other[order]
    begins = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(other) != 0) | (np.diff(i) != 1)][: len(row)])
    ends = np.append(begins[1:], len(row))[: len(begins)] - 1
    return np.stack([row[begins], other[begins], i[begins], i[ends] + MIN_SHINGLES - 1], axis=1), fresh


def classes(rows: DataFrame, by: list[str], frequent: dict[int, int]) -> DataFrame:
    """Link windows of one value whose passages are alike, so that all of a class are linked, directly or by others.

    Each is compared with the first one of its value, and where some differ from
    that, with all earlier ones, except those of a class that it is linked to
    already.  It is also linked to the first windows that have some of its own
    stretches exactly.  Rows are sorted, so a task only keeps the windows of the
    values at hand.  Under ``frequent`` values, each different window also has a
    row without ``other_id``, with its ``near`` shingles and in ``fresh`` the hashes
    of its stretches that are new to its part, with zeros for the others.
    """
    values = np.array(sorted(frequent), np.int64)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(parts):
            part = part.combine_chunks()
            value, split, at, begin, further, again = (part.column(i).to_numpy() for i in (0, 1, 3, 5, 6, 7))
            doc_id = part.column(2).combine_chunks()
            near = unpacked(part.column(4))
            group = np.cumsum(np.r_[False, (np.diff(value) != 0) | (np.diff(split) != 0)])
            links, exact = near_links(near, group)

            # Stretches that the first window has too are linked to it above.
            often = np.isin(value, values)
            start = np.arange(MIN_SHINGLES)
            own = (start >= begin[:, None]) & (start <= (begin + further)[:, None])
            own &= ~exact | often[:, None]
            some = np.flatnonzero(own.any(axis=1))
            keys = np.where(own[some], stretches(near[some]), np.uint64(0))
            more, fresh = exact_links(keys, group[some])
            more[:, :2] = some[more[:, :2]]
            links = np.concatenate([links, more])

            row, other, first, last = links.T
            columns = [
                pa.array(value[row]), pa.array(split[row]), doc_id.take(pa.array(row)), pa.array(at[row]),
                pa.nulls(len(row), pa.binary()), pa.nulls(len(row), pa.binary()),
                pa.array((at[row] + first - SIDE).astype(np.int32)), pa.array((last - first + again[row]).astype(np.int32)),
                doc_id.take(pa.array(other)), pa.array((at[other] + first - SIDE).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, LINK_NAMES)
            if often.any():
                new = np.zeros((len(near), MIN_SHINGLES), np.uint64)
                new[some] = np.where(fresh, keys, np.uint64(0))
                different = {(g, x.tobytes()): i for i, (g, x) in reversed([*enumerate(zip(group.tolist(), near))]) if often[i]}
                row = np.array(sorted(different.values()))
                near_of, new_of = ([x[i].tobytes() for i in row] for x in (near, new))
                columns = [pa.array(value[row]), pa.array(split[row]), doc_id.take(pa.array(row)), pa.array(at[row])]
                columns += [pa.array(near_of, pa.binary()), pa.array(new_of, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(row), t) for t in LINK_TYPES[6:])], LINK_NAMES)

    if by == ["value"]:
        rows = rows.withColumn("part", F.lit(0))
    dealt = rows.select(NAMES).repartition(*by).sortWithinPartitions("value", "part", "doc_id", "at")
    return dealt.mapInArrow(
        batches,
        "value long, part int, doc_id long, at int, near binary, fresh binary, first_word int, more int, other_id long, other_first_word int",
    )


LINK_NAMES = ["value", "part", "doc_id", "at", "near", "fresh", "first_word", "more", "other_id", "other_first_word"]
LINK_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]


#: A stretch and another that is alike have one of this many shingles in common, if both take their first in the same order.
LEADING = MIN_SHINGLES - ENOUGH + 2 * SHIFT + 1
#: Shingles in more windows of a value than this come last in that order, by their number.
COMMON = 200


def leading(near: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which shingles are among the LEADING first of a stretch by ``order``, for rows of surroundings."""
    # Ties are told apart by the shingle, so equal shingles stand together in every row.
    rank = order.astype(np.uint64) << np.uint64(32) | near
    rank[near == 0] = 0
    last = np.stack(
        [np.partition(rank[:, i : i + MIN_SHINGLES], LEADING - 1, axis=1)[:, LEADING - 1] for i in range(MIN_SHINGLES)], axis=1
    )
    chosen = np.zeros(near.shape, bool)
    for i in range(MIN_SHINGLES):
        chosen[:, i : i + MIN_SHINGLES] |= rank[:, i : i + MIN_SHINGLES] <= last[:, i : i + 1]
    return chosen & (near != 0)


def by_rare_shingles(windows: DataFrame) -> DataFrame:
    """Windows of frequent values, once for each rare shingle that others alike would share.

    ``value`` becomes a hash of the value and the shingle.  So texts that have no
    more than a frequent phrase in common do not meet, and the work grows with
    the passages that are alike and not with the square of the windows.
    """

    def keys(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        near = np.frombuffer(b"".join(part.column("near").to_pylist()), np.uint32).reshape(-1, 2 * SIDE + 1)
        value = part.column("value").to_numpy().view(np.uint64)[:, None]
        h = (value ^ near * np.uint64(BASE)) * np.uint64(0x9E3779B97F4A7C15)
        return near, h ^ h >> np.uint64(31)

    def shingles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            near, key = keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(key[near != 0].view(np.int64))], ["key"])

    counts = windows.select("value", "near").mapInArrow(shingles, "key long").groupBy("key").count().where("count > 1").checkpoint()
    bits = bit_map(counts, "key")
    common = counts.where(F.col("count") > COMMON).orderBy("key").toArrow()  # at most 91 for each COMMON windows
    shared = windows.sparkSession.sparkContext.broadcast((bits, common["key"].to_numpy(), common["count"].to_numpy()))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known, number = shared.value
        for part in parts:
            near, key = keys(part)
            order = np.zeros(key.shape, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, key.view(np.int64)), len(known) - 1)
                order = np.where(known[at] == key.view(np.int64), number[at], 0)
            row, i = np.nonzero(leading(near, order) & in_map(bits, key))
            pairs = np.unique(np.stack([row, key[row, i].view(np.int64)]), axis=1)
            for some in np.array_split(pairs, max(pairs.shape[1] // 10_000, 1), axis=1):
                rest = part.select(["doc_id", "at", "near"]).take(pa.array(some[0]))
                yield pa.RecordBatch.from_arrays([pa.array(some[1]), *rest.columns], ["value", "doc_id", "at", "near"])

    return windows.select("value", "doc_id", "at", "near").mapInArrow(batches, "value long, doc_id long, at int, near binary")


def links_between_parts(found: DataFrame) -> DataFrame:
    """Exact repeats of frequent values in different parts, by the first window of each part that has a stretch."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint64).reshape(-1, MIN_SHINGLES)
            row, i = np.nonzero(keys)
            words = part.column(2).to_numpy()[row] + i - SIDE
            columns = [pa.array(keys[row, i].view(np.int64)), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.astype(np.int32))], ["stretch", "part", "doc_id", "first_word"])

    rows = found.where("fresh is not null").select("part", "doc_id", "at", "fresh")
    rows = rows.mapInArrow(batches, "stretch long, part int, doc_id long, first_word int")
    # One row for each part, so that no group is larger than the number of parts.
    firsts = rows.groupBy("stretch", "part").agg(F.min(F.struct("doc_id", "first_word")).alias("first"))
    groups = firsts.groupBy("stretch").agg(F.min("first").alias("other"), F.collect_list("first").alias("all")).where("size(all) > 1")
    each = groups.select("other", F.explode("all").alias("own")).where("own != other")
    return each.select(
        "own.doc_id",
        "own.first_word",
        F.lit(MIN_SHINGLES - 1).alias("more"),
        F.col("other.doc_id").alias("other_id"),
        F.col("other.first_word").alias("other_first_word"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that share a passage of fifty words or more with another place.

    Reads ``doc_id`` and ``text``; null and short texts have no passages.
    Returns ``doc_id``, ``other_id``, ``first_word``, ``last_word`` and
    ``other_first_word``: a range in which passages of a document are alike
    to some of another document.  Documents with passages alike are linked by
    such rows, directly or by others between them.  Two documents that share several passages have a row for each.  A passage
    repeated within a document links it to itself.  Similarity is at least 0.8 of
    the shingles of some fifty words.
    """
    bits, frequent = repeated_values(docs)
    found = classes(surroundings(docs, bits, frequent), ["value", "part"], frequent)
    columns = ["doc_id", "first_word", "more", "other_id", "other_first_word"]
    if frequent:
        # The windows of each part of a frequent value are compared with those of the other parts.
        found = found.checkpoint()
        # Exact repeats are linked below, so no stretches are looked up.
        none = {"begin": F.lit(0), "further": F.lit(-1), "again": F.lit(0)}
        again = by_rare_shingles(found.where("near is not null")).withColumns(none)
        again = classes(again, ["value"], {}).select(columns).checkpoint()  # read twice below
        found = found.select(columns).unionAll(again).unionAll(links_between_parts(found))
    # Two windows of a document may hold the same stretch of it, which repeats nothing.
    links = found.select(columns).where("other_id != doc_id or other_first_word != first_word")
    back = links.select(
        F.col("other_id").alias("doc_id"),
        F.col("other_first_word").alias("first_word"),
        "more",
        F.col("doc_id").alias("other_id"),
        F.col("first_word").alias("other_first_word"),
    )
    # A class's first document needs one partner to be reported, if possible not itself.
    partner = F.struct((F.col("other_id") == F.col("doc_id")).alias("itself"), "other_id", "other_first_word")
    back = back.groupBy("doc_id", "first_word", "more").agg(F.min(partner).alias("other"))
    links = links.unionAll(back.select("doc_id", "first_word", "more", "other.other_id", "other.other_first_word"))
    # Ranges that overlap or touch are one passage; ranges with other text between them stay apart.
    links = links.withColumn("last_word", F.col("first_word") + F.col("more") + SHINGLE_WORDS - 1)
    in_pair = Window.partitionBy("doc_id", "other_id").orderBy("first_word", "last_word")
    before = F.max("last_word").over(in_pair.rowsBetween(Window.unboundedPreceding, -1))
    apart = links.withColumn("apart", F.coalesce(F.col("first_word") > before + 1, F.lit(False)))
    return apart.withColumn("passage", F.count_if("apart").over(in_pair)).groupBy("doc_id", "other_id", "passage").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min_by("other_first_word", "first_word").alias("other_first_word"),
    ).drop("passage")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read(spark, folder, "documents"))
