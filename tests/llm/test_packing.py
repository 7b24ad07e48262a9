import functools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import packing

END = 1


def plain_first_fit(lengths, size):
    fill, places = [], []
    for n in lengths:
        at = next((i for i, f in enumerate(fill) if f + n <= size), len(fill))
        if at == len(fill):
            fill.append(0)
        places.append((at, fill[at]))
        fill[at] += n
    return places


@pytest.mark.parametrize("count", [0, 1, 2, 7, 300])
def test_first_fit_takes_the_first_sequence_with_room(count):
    rng = random.Random(count)
    lengths = sorted((rng.randint(1, 64) for _ in range(count)), reverse=True)
    assert packing.first_fit(lengths, 64) == plain_first_fit(lengths, 64)


def test_power_cuts():
    assert packing.power_cuts(1500) == [1024, 1280, 1408, 1472, 1488, 1496, 1500]
    assert packing.power_cuts(512) == [512]
    assert packing.power_cuts(0) == []


@functools.cache
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return path, Tokenizer.from_file(path)


def check_layout(rows, texts, size, slack):
    """Every document's ids come back, and sequences have neither gaps nor more free room than allowed."""
    _, model = tokenizer()
    sequences = {}
    for doc_id, text in texts:
        want = [*model.encode(text or "", add_special_tokens=False).ids, END]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        got = [i for r in pieces for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert got == want
        assert [r.start for r in pieces] == np.cumsum([0, *(len(r.ids) // 4 for r in pieces)]).tolist()[:-1]
        assert {r.doc_tokens for r in pieces} == {len(want)}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= size
        assert size - end <= slack or end & (end - 1) == 0


def test_packed_documents_come_back_whole(spark):
    words = ["Ein", "tree,", "don't", "l'été", "12.5", "ΟΔΟΣ", "áb", "日本語", "<|endoftext|>", "x y", "\n\t", "fin."]
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, " \n "), (63, "long " * 5000), (64, "w" * 3000), (65, texts[3][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string")
    path, _ = tokenizer()
    rows = packing.pack(docs, path, END, size=64, slack=4).collect()
    check_layout(rows, texts, 64, 4)


def test_many_groups_share_no_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 10)
    texts = [(i, "one two three " * (i % 9)) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    path, _ = tokenizer()
    check_layout(packing.pack(docs, path, END, size=32, slack=2).collect(), texts, 32, 2)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    path, model = tokenizer()
    encoder = packing.WordIds(path)
    for i in range(5):
        texts = [f"alpha beta{i} gamma", "", f"delta{i} alpha"]
        want = [model.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder.of_texts(pa.array(texts))] == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aZ é\u0301\u00a0\u0085\x1c\n'stß.Σ日7<|"), st.characters(exclude_categories=["Cs"])))))
def test_words_by_themselves_give_the_ids_of_the_text(texts):
    path, model = tokenizer()
    want = [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in packing.word_ids(path).of_texts(pa.array(texts, pa.string()))] == want


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer()[0], END).count() == 0
