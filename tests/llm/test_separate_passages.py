import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import repeated_passages
from marketlens.llm.repeated_passages import SHINGLE_WORDS


def test_two_shared_passages_are_two_ranges(spark):
    """Documents that share their first and last 60 words, with other text between."""
    first, last = ([f"{side}{i}" for i in range(60)] for side in "ab")
    texts = [" ".join([*first, *(f"own{n}x{i}" for i in range(300 + 20 * n)), *last]) for n in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in repeated_passages.repeated_passages(docs).collect():
        found.setdefault(r.doc_id, set()).add((r.first_word, r.last_word))
    for n in range(3):
        start = 60 + 300 + 20 * n
        assert found[n] == {(0, 59), (start, start + 59)}, (n, SHINGLE_WORDS)


@pytest.mark.parametrize("group", [5_000, 20])
def test_exact_repeats_equal_brute_force(spark, monkeypatch, group):
    """Documents put together from a few sentences, so that most values have many windows, also within one document."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    rng = random.Random(11)
    sentences = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(8, 30))] for _ in range(40)]
    texts = [sum(rng.choices(sentences, k=k), []) for k in [*rng.choices(range(2, 9), k=120), 300]]
    texts += [[f"alone{i}x{j}" for j in range(200)] for i in range(5)]
    # One sentence said twice with fewer than fifty words is no repeated passage.
    texts.append([*(f"a{j}" for j in range(30)), *sentences[0][:6], *(f"b{j}" for j in range(20)), *sentences[0][:6], *(f"c{j}" for j in range(30))])
    places = {}
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            places.setdefault(tuple(words[at : at + 50]), []).append((i, at))
    want = {p for group in places.values() if len(group) > 1 for p in group}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    covered = {(r.doc_id, at) for r in found for at in range(r.first_word, r.last_word - 48)}
    assert want and want <= covered
    assert not {r.doc_id for r in found} & set(range(121, 127))
    assert all((r.doc_id, r.first_word) != (r.other_id, r.other_first_word) for r in found)


@pytest.mark.parametrize("group", [5_000, 1])
def test_passages_alike_to_no_first_one_are_linked(spark, monkeypatch, group):
    """Of three versions of a passage, each is alike to the next only."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    texts = []
    for i in range(60):
        passage = [f"p{i}x{j}" for j in range(50)]
        for changed in (None, 10, 40):
            if changed:
                passage = [*passage[:changed], f"new{changed}", *passage[changed + 1 :]]
            texts.append(" ".join(passage))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = {(r.doc_id, r.other_id) for r in repeated_passages.repeated_passages(docs).collect()}
    assert not [p for p in pairs if abs(p[0] - p[1]) != 1]
    # Each link is missed with a chance of 0.04.
    assert sum((3 * i + 2, 3 * i + 1) in pairs for i in range(60)) >= 50


def test_a_frequent_phrase_brings_only_alike_windows_together(spark):
    """Texts with one phrase in common, some of them with a changed copy of their surroundings."""
    rng = np.random.default_rng(3)
    near = rng.integers(1, 1 << 32, (400, 2 * repeated_passages.SIDE + 1), np.uint32) | np.uint32(1)
    near[:, 35:56] = near[0, 35:56]
    near[200:210] = near[:10]
    near[200:210, 60:65] = 1
    rows = [(7, i, 0, bytearray(row.tobytes())) for i, row in enumerate(near)]
    found = repeated_passages.by_rare_shingles(spark.createDataFrame(rows, "value long, doc_id long, at int, near binary"))
    groups = {}
    for r in found.collect():
        groups.setdefault(r.value, set()).add(r.doc_id)
    together = {frozenset((i, j)) for g in groups.values() for i in g for j in g if i < j}
    assert {frozenset((i, 200 + i)) for i in range(10)} <= together
    assert len(together) < 100


def test_a_phrase_of_many_texts_brings_no_windows_together(spark):
    """Texts with a line of thirteen words in common, and two with a changed copy of a passage."""
    line = [f"line{j}" for j in range(13)]
    texts = [[*(f"a{i}x{j}" for j in range(60)), *line, *(f"b{i}x{j}" for j in range(60))] for i in range(80)]
    texts.append([*texts[0][:30], "new", *texts[0][31:]])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    bits, frequent = repeated_passages.repeated_values(docs)
    windows = repeated_passages.surroundings(docs, bits, frequent)
    assert {r.doc_id for r in windows.select("doc_id").collect()} == {0, 80}
    assert {(r.doc_id, r.other_id) for r in repeated_passages.repeated_passages(docs).collect()} == {(0, 80), (80, 0)}


def test_stuttering_text_has_few_windows(spark):
    """Words said over and over, made up for the test: one passage for each text, however long."""
    texts = [" ".join([*(f"a{i}x{j}" for j in range(60)), *["ha", "ho"] * 2_000, *(f"b{i}x{j}" for j in range(60))]) for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits, frequent = repeated_passages.repeated_values(docs)
    assert repeated_passages.surroundings(docs, bits, frequent).count() < 100
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(60, 4_059)} <= {(r.first_word, r.last_word) for r in found if r.doc_id == 1}


def test_passages_with_a_changed_word_share_a_window():
    """Passages of fifty words with one changed, each within other text."""
    rng, found = np.random.default_rng(1), 0
    for i in range(500):
        texts = rng.integers(1, 1 << 40, (2, 150))
        texts[1, 50:100] = texts[0, 50:100]
        texts[1, 50 + i % 50] = 7
        texts = pa.array([" ".join(map(str, words)) for words in texts.tolist()])
        [(_, block)] = repeated_passages.blocks(texts)
        first, second = (set(block.values[block.doc[block.at] == n].tolist()) for n in range(2))
        found += bool(first & second)
    assert found >= 490
