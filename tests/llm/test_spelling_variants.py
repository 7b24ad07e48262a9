import random
from itertools import combinations

import pytest

from marketlens.llm import spelling_variants


def near(a, b):
    """One letter replaced, put in or left out."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts, ratio):
    pairs = [p for p in combinations(counts, 2) if near(*p)]
    neighbours = {w: {b if a == w else a for a, b in pairs if w in (a, b)} for w in counts}
    form = {}
    for word, others in neighbours.items():
        top = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = top if top and counts[top] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(neighbours[word]), counts.get(form[word])))
    return rows


def some_words(rng, letters, least, count):
    """Random words and random edits of them."""
    words = {"".join(rng.choices(letters, k=rng.randint(least, least + 4))) for _ in range(count)}
    for word in sorted(words):
        i = rng.randrange(len(word) + 1)
        words |= {word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]}
    return words - {""}


@pytest.mark.parametrize("letters, least, frequent", [("ab", 1, 1000), ("abc", 1, 4), ("aeioué\U0001f600", 3, 10), ("abcdefgh", 7, 50)])
def test_variants_equal_all_pairs(spark, monkeypatch, letters, least, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    rng = random.Random(letters)
    counts = {w: rng.choice([2, 3, 20, 30, 200, 2000, 20000]) for w in some_words(rng, letters, least, 60)}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling_variants.group_variants(words).collect()} == plain_variants(counts, 10)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaaaaa": 1, "baaaaaaa": 10, "bbaaaaaa": 100, "bbbaaaaa": 1000, "bbbbaaaa": 10000, "bbbbbaaa": 100000}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.root for r in spelling_variants.group_variants(words).collect()} == {"bbbbbaaa"}


def test_nulls_are_left_out_and_no_words_give_no_rows(spark):
    words = spark.createDataFrame([(None, 3), ("abc", None)], "word string, n long")
    assert spelling_variants.group_variants(words).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame(
        [(1, "ÉCOLE École xłab Straße-Straße"), (2, None), (3, ""), (4, "abc4defghi")], "doc_id long, text string"
    )
    got = sorted((r.doc_id, r.word) for r in spelling_variants.letter_runs(docs, 5).collect())
    # Only A-Z are lowered.
    assert got == [(1, "straße"), (1, "straße"), (1, "École"), (1, "École"), (4, "defghi")]
