"""Text operators against brute force, on small made-up rows with odd cases among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import (
    components,
    decontamination,
    exact_duplicates,
    html_text,
    language_id,
    mixing,
    personal_data,
    repeated_passages,
    simhash_duplicates,
    subword_lattice,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, component_id long, size int, key long, rank int"


def words(n, seed, stems=("ta", "ri", "mo", "len", "su", "ka", "vi", "dor")):
    rng = random.Random(seed)
    return [rng.choice(stems) + rng.choice(stems) + rng.choice(stems) for _ in range(n)]


#: Made-up texts: copies, near copies, a shared passage, empty, null, signs only and very long ones.
PASSAGE = words(60, 99)
TEXTS = [
    None,
    "",
    " \t\n",
    "?! 123",
    "one",
    " ".join(words(300, 1)),
    "  " + "\n".join(words(300, 1)),
    " ".join([*words(300, 1), "end"]),
    " ".join([*words(80, 2), *PASSAGE, *words(50, 3)]),
    " ".join([*words(70, 4), *PASSAGE, *words(90, 5)]).upper(),
    "long " * 30_000,
    "x" * 50_000,
    "naïve Straße 😀 école",
    *(" ".join(words(40 + i, 10 + i)) for i in range(30)),
    *(" ".join(words(40 + i, 10 + i)) for i in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("big", "big", None, "b")[i % 4], "x", 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_duplicates(docs, key_bits):
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs, key_bits, capacity=3).collect()}
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    assert len(got) == len(TEXTS)
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in ids:
            digest = hashlib.sha256(body.encode()).hexdigest()
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (keep, len(ids), i == keep, digest)


def test_directory_splits_overfull_buckets():
    places = exact_duplicates.directory({0: 5, 1: 5, 7: 1}, capacity=6, max_depth=3)
    assert places == [0, 1, 2, 2, 4, 4, 4, 4]
    assert exact_duplicates.directory({}, 5, 2) == [0] * 4
    assert exact_duplicates.directory({1: 99}, 5, 2) == [0, 1, 2, 2]


def brute_fingerprint(text):
    found = split(text)
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_simhash_duplicates(docs):
    got = {r.doc_id: r for r in simhash_duplicates.near_duplicates(docs).collect()}
    prints = [brute_fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(TEXTS))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_links_join_all_values_within_two_bits(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for c in centres for _ in range(20)}
    values = sorted((v & (2**64 - 1)) - (v >> 63 << 64) for v in values)
    found = simhash_duplicates.links(spark.createDataFrame([(v,) for v in values], "bits long"))
    got = {r.node: r.component for r in components.connected_components(found).collect()}
    want = {v: v for v in values}
    for _ in values:
        after = {v: min(want[w] for w in values if ((v ^ w) & (2**64 - 1)).bit_count() <= 2) for v in values}
        if after == want:
            break
        want = after
    assert {v: got.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert got == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_leaks(docs, spark):
    items = [(0, " ".join(PASSAGE)), (1, " ".join([*PASSAGE[:55], *words(5, 77)])), (2, None), (3, "one"), (4, " ".join(words(40, 78)))]
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(8, 0, 80), (9, 0, 70), (8, 1, 80), (9, 1, 70)}
    assert all(r.similarity == 1 for r in found if r.item_id == 0)
    assert all(math.isclose(r.similarity, 51 / 61) for r in found if r.item_id == 1)


def test_leaks_of_long_items(docs, spark, monkeypatch):
    book = words(31_000, 60)
    texts = [(0, " ".join([*words(70, 61), *book, *words(50, 62)])), (1, " ".join(book[:20_000])), (2, " ".join(words(500, 63)))]
    items = spark.createDataFrame([(7, " ".join(book))], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [tuple(r) for r in found] == [(0, 7, 70, 31_000, 1.0)]
    # Both ways give the same, also with repeated shingles.
    items = [(0, " ".join(PASSAGE)), (1, " ".join([*PASSAGE[:55], *words(5, 77)])), (2, "long " * 40), (3, " ".join(words(300, 1)[:90]))]
    items = spark.createDataFrame(items, "item_id long, text string")
    some = docs.where("doc_id != 10").unionAll(docs.where("doc_id = 10").withColumn("text", F.lit("a " + "long " * 50 + "b")))
    want = sorted(map(tuple, decontamination.leaks(some, items).collect()))
    monkeypatch.setattr(decontamination, "MOST_SHINGLES", 0)
    assert len(want) > 7 and sorted(map(tuple, decontamination.leaks(some, items).collect())) == want


def test_compact_windows_are_the_nodes_of_the_cartesian_tree():
    def nodes(values, start, end):
        if end - start < 6:
            return set()
        at = start + int(values[start:end].argmin())
        return {at} | nodes(values, start, at) | nodes(values, at + 1, end)

    rng, last = np.random.default_rng(5), repeated_passages.SHINGLE_WORDS - 1
    sizes = [0, 3, 9, 10, 200, 1, 57]
    doc = np.repeat(np.arange(len(sizes)), sizes)
    values = rng.integers(0, 40, len(doc)).astype(np.uint64) << np.uint64(40)  # with ties
    ends = np.cumsum(sizes)
    want = set().union(*(nodes(values, e - n, e - last) for n, e in zip(sizes, ends)))
    assert repeated_passages.compact_windows(values, doc, 6).tolist() == sorted(want)


def test_repeated_passages(docs):
    found = repeated_passages.repeated_passages(docs).collect()
    pairs = {frozenset((r.doc_id, r.other_id)) for r in found if r.doc_id != r.other_id}
    assert {frozenset((8, 9)), frozenset((5, 6))} <= pairs
    seen = {i for p in pairs for i in p}
    copies = {13 + i for i in range(12) if 40 + i >= 50} | {43 + i for i in range(12) if 40 + i >= 50}
    assert seen == {5, 6, 7, 8, 9} | copies
    row = next(r for r in found if r.doc_id == 9)
    assert 70 <= row.first_word and row.last_word < 130 and row.last_word - row.first_word >= 49


def test_passages_with_a_word_put_in_or_left_out(spark):
    texts, pairs = [], 20
    for i in range(pairs):
        passage = words(51, 200 + i)
        changed = [*passage[:25], "new", *passage[25:]] if i % 2 else passage[:25] + passage[26:]
        texts += [" ".join([*words(30, 300 + i), *passage, *words(30, 400 + i)]), " ".join([*words(9, 500 + i), *changed])]
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {frozenset((r.doc_id, r.other_id)) for r in found.collect()}
    assert got <= {frozenset((2 * i, 2 * i + 1)) for i in range(pairs)}
    assert len(got) >= pairs - 3  # each is missed with a chance of 0.04


@pytest.mark.parametrize("group", [5_000, 2])
def test_exact_repeats_are_complete(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    texts = []
    for i in range(0, 200, 5):
        # The first and the last text share too little, but each has a passage of the middle one.
        x, o, y = words(25, 1000 + i), words(30, 1001 + i), words(20, 1002 + i)
        texts += [" ".join([*x, *o]), " ".join([*x, *o, *y]), " ".join([*words(9, 1003 + i), *o, *y])]
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        own, other = texts[r.doc_id].split(), texts[r.other_id].split()
        assert own[r.first_word : r.first_word + 9] == other[r.other_first_word : r.other_first_word + 9]


def test_personal_data(spark):
    texts = {  # invented addresses and numbers
        1: None,
        2: "mail a.b@c.example.org. or x@y, 1.2.3.4.5 256.1.1.1 😀 4111 1111-1111 1111",
        3: "+1 (487) 555-7209 12 4111111111111112",
        4: "1 " * 20_000,
        5: "a@b" + ".c" * 20_000,
    }
    found = personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: [(x.kind, texts[r.doc_id][x.start : x.end]) for x in r.strict] for r in found.collect()}
    assert got[1] == got[4] == []
    assert got[2] == [("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111")]
    assert got[3] == [("phone", "+1 (487) 555-7209 12 4111111111111112")] or got[3] == []
    assert got[5] == [("email", texts[5])]


def test_national_phone_numbers(spark):
    # Invented numbers, as written in each language.
    rng, rows, want = random.Random(8), [], {}
    for i in range(200):
        lang = ("en", "fr", "de", "es")[i % 4]
        two = lambda: str(rng.randrange(12, 99))
        number = {
            "en": f"({rng.randrange(201, 989)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}",
            "fr": f"0{rng.randrange(1, 7)} {two()} {two()} {two()} {two()}",
            "de": f"0{rng.choice((30, 40, 89))} {rng.randrange(1000000, 9999999)}",
            "es": f"6{two()} {rng.randrange(100, 999)} {rng.randrange(100, 999)}",
        }[lang]
        cue = {"en": "Please call", "fr": "Téléphone :", "de": "Telefon:", "es": "Teléfono:"}[lang]
        rows.append((i, f"{' '.join(words(9, i))} {cue} {number}, {' '.join(words(9, i))}"))
        want[i] = [number]
    for i in range(200, 300):
        date = f"20{rng.randrange(10, 25)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
        rows.append((i, f"{' '.join(words(9, i))} id={date} {' '.join(words(9, i))} <{rng.randrange(1000, 9999)}/{rng.randrange(10000, 99999)}>"))
        want[i] = []
    for i in range(300, 400):
        rows.append((i, f"phone +1 {rng.randrange(201, 989)} 555 {rng.randrange(1000, 9999)}"))
        want[i] = []
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [rows[r.doc_id][1][x.start : x.end] for x in r.added] for r in found} == want


def test_reliabilities_follow_the_majority():
    chance = personal_data.reliabilities({(1, 1, 0): 80, (-1, -1, -1): 80, (1, -1, 0): 3})
    assert chance[1, 1, 0] > 0.9 and chance[-1, -1, -1] < 0.1


def test_languages(spark):
    stems = {"aa": ("the", "ing", "and"), "bb": ("ß", "ung", "sch")}
    rows = [(i, " ".join(words(30, i, stems[k])), k) for i, k in enumerate(["aa", "bb"] * 20)]
    learned = language_id.Languages.learn(spark.createDataFrame([*rows, (98, None, "aa"), (99, "x", None)], "doc_id long, text string, lang string"))
    tests = [(i, " ".join(words(9, i, stems[k])), k) for i, k in enumerate(["aa", "bb"] * 5, 100)]
    tests += [(200, None, "und"), (201, "12 ?!", "und"), (202, "", "und")]
    found = language_id.identify(spark.createDataFrame(tests, "doc_id long, text string, lang_pred string"), learned)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: k for i, _, k in tests}


def test_code_lengths_are_a_distribution():
    import numpy as np

    counts = np.random.default_rng(0).integers(0, 2, language_id.N**3) * (np.arange(language_id.N**3) % 7 == 0)
    total = np.exp2(-language_id.code_lengths(counts).astype(float)).reshape(-1, language_id.N).sum(1)
    assert np.allclose(total, 1, atol=1e-3)


def test_lattice_probability_adds_up_all_segmentations():
    import numpy as np

    lattice = subword_lattice.Lattice({b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.2, b"ab": 0.2})
    weights = lattice.normalised(lattice.weights)
    with np.errstate(divide="ignore"):
        p = np.exp(lattice.forward(np.frombuffer(b" ab", np.uint8)[None], np.log(weights))[-1][0])
    opening, inner = 0.6, 1.4  # each piece both goes on and ends
    assert math.isclose(p, 0.2 / opening * 0.2 / inner + 0.1 / opening * (0.2 / inner + 0.3 / inner * 0.2 / inner))


def test_text_scores(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], subword_lattice.MODEL_FILE)
    got = {r.doc_id: r for r in subword_lattice.score_texts(docs, path).collect()}
    counts, out = Counter(), {i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 5 == 1}
    for i, t in enumerate(TEXTS):
        if i not in out:
            counts.update([*split(t), " end"])
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        tokens, r = [*split(t), " end"], got[i]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in out, len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0


@pytest.mark.parametrize("common", [5, 200_000])
def test_long_new_words_cost_by_their_length(spark, monkeypatch, common):
    monkeypatch.setattr(subword_lattice, "COMMON_WORDS", common)
    path = os.path.join(os.environ["TOKENIZER_DIR"], subword_lattice.MODEL_FILE)
    new = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1][:3]
    rng = random.Random(3)
    long = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(4000))
    texts = {i: " ".join(words(50, i)) for i in range(100)} | {new[0]: long[:1000], new[1]: long[:2000], new[2]: long}
    rows = [(i, t, "en") for i, t in texts.items()]
    found = subword_lattice.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), path)
    a, b, c = (r.score for r in found.where(found.doc_id.isin(new)).orderBy("doc_id").collect())
    assert a < -1000 and math.isclose(b, 2 * a, rel_tol=0.1) and math.isclose(c, 4 * a, rel_tol=0.1)


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><!-- no --><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>First   text<br>second <b>bold</b> <a href=y>link</a><p>Third &lt;x&gt;<form><input>no</form>"
        "<script>var a='</p>'</script></article><div id=comments><p>Reader says</div><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Head & line\nFirst text\nsecond bold link\nThird <x>"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("just words") == "just words"
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_has_all_parts_of_an_article():
    texts = [" ".join(words(30 + i, i)) for i in range(12)]
    p = [f"<p>{t}</p>" for t in texts]
    nested = f"<h1>Head</h1>{p[0]}<div>{''.join(p[1:6])}</div>"
    sections = f"<section><h2>One</h2>{''.join(p[:4])}</section><section><h2>Two</h2>{''.join(p[4:12])}</section>"
    for page in (f"<article>{nested}</article>", f"<main>{nested}</main>", f"<div>{nested}</div>"):
        page = f"<div><a href=x>Home</a></div>{page}<div><p>Short note</p></div>"
        assert html_text.main_text(page) == "\n".join(["Head", *texts[:6]])
    for page in (f"<article>{sections}</article>", f"<div>{sections}</div>"):
        assert html_text.main_text(page) == "\n".join(["One", *texts[:4], "Two", *texts[4:]])


def test_main_text_leaves_out_all_that_surroundings_contain():
    # Made-up comments, longer than the article.
    thread = "".join(f"<div><div><article class=comment><p>{' '.join(words(60, i))}</p></article></div></div>" for i in range(9))
    text = " ".join(words(20, 50))
    for around in ("<div id=comments>{}</div>", "<aside><div>{}</div></aside>", "<footer><div>{}</div></footer>"):
        for post in ("<article><header><h1>Head</h1></header><p>{}</p></article>", "<div><h1>Head</h1><p>{}</p></div>"):
            page = post.format(text) + around.format(thread)
            for wrapper in ("{}", "<form id=page>{}</form>", "<div class=with-sidebar>{}</div>"):
                assert html_text.main_text(wrapper.format(page)) == f"Head\n{text}"


def test_main_text_keeps_headings_and_paragraphs_of_any_name():
    long = " ".join(words(60, 3))
    names = ("id=menu-planning", 'class="related-work"', "class=ad", "id=comments", "class='social share'", "role=note")
    for name in names:
        for around in ("<article>{}</article>", "<div>{}</div>"):
            page = around.format(f"<h1 {name}>Head</h1><p>{long}</p><h2 {name}>Part</h2><p {name}>{long} end</p>")
            assert html_text.main_text(page) == f"Head\n{long}\nPart\n{long} end"
    section = f"<article><p>{long}</p><div class={{}}><p>{long}</p></div></article>"
    for name in ("related-work", "menu-planning", "social-history", "header-files"):
        assert html_text.main_text(section.format(name)) == f"{long}\n{long}"
    for name in ("related-posts", "site-footer", "ad-1", "comment_list", "newsletter"):
        assert html_text.main_text(section.format(name)) == long


def test_main_text_keeps_the_headline_and_lead_in_a_container_of_their_own():
    texts = [" ".join(words(60, i)) for i in range(5)]
    page = f"<body><div><h1>Head</h1><p>Short lead</p></div><div>{''.join(f'<p>{t}</p>' for t in texts)}</div><div><p>Short note</p></div>"
    assert html_text.main_text(page) == "\n".join(["Head", "Short lead", *texts])


def test_main_text_decodes_each_run_of_text_by_itself():
    assert html_text.main_text("<article><p>R&<b>copy</b> &amp;lt; &copy;</p></article>") == "R&copy &lt; \u00a9"


def test_main_text_at_any_depth():
    """A menu far down stays out, and unmatched tags take no longer there."""
    text = " ".join(words(60, 1))
    for depth in (10, 499, 501, 20_000):
        menu = "<nav><ul><li>Menu</ul></nav>"
        page = "<div>" * depth + f"{menu}<p>{text}</p>" + "<b>" * depth + "</i><p></p>" * depth
        assert html_text.main_text(page) == text


def test_url_verdicts(spark):
    urls = [f"https://{h}.example.{t}/{p}/{i}" for i in range(30) for h in ("a", "b") for t in ("org", "com", "net") for p in ("fr", "de", "es", "en")]
    rows = list(enumerate([*urls, None, "no address", "http://X.ORG?x", "http://EXAMPLE.org/en/17#a"]))
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    n = len(urls)
    assert (got[n].host, got[n].path, got[n].rule) == (got[n + 1].host, got[n + 1].path, got[n + 1].rule) == ("", "", None)
    assert (got[n + 2].host, got[n + 2].path, got[n + 2].rule) == ("x.org", "", None)
    assert (got[n + 3].host, got[n + 3].rule, got[n + 3].verdict) == ("example.org", "example.org/en/1", "block")
    unruled = [(u, got[i]) for i, u in enumerate(urls) if ".net/" in u]
    assert all(r.rule is None and r.verdict == ("allow" if "/fr/" in u else "block") for u, r in unruled if "/fr/" in u or "/es/" in u)


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1, "c": 1}, {"a": 5, "b": 3, "c": 2}, {i: i + 1 for i in range(12)}])
def test_schedule_stays_within_one_block(weights):
    slots = mixing.shares(weights, 500)
    order, done = mixing.schedule(slots), Counter()
    for t, k in enumerate(order, 1):
        done[k] += 1
        assert all(abs(done[x] - slots[x] * t / 500) < 1 for x in slots)
    assert done == slots


@pytest.mark.parametrize("block", [1, 4])
def test_mix_keeps_every_document(docs, block):
    rows = mixing.mix(docs, block=block, slots=40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert len({(r.slot, r.place) for r in rows}) == len(rows)
    assert {r.slot for r in rows} == set(range(len({r.slot for r in rows})))


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], subword_lattice.MODEL_FILE)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        exact_duplicates.exact_duplicates(none), simhash_duplicates.near_duplicates(none), mixing.mix(none),
        decontamination.leaks(none, items), decontamination.leaks(docs, items), repeated_passages.repeated_passages(none),
        personal_data.find_personal_data(none), language_id.identify(none, language_id.Languages.learn(none)),
        subword_lattice.score_texts(none, path), html_text.extract(pages), url_filter.judge(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)
