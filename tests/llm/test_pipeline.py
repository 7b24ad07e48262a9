"""The corpus pipeline on made-up documents: what goes, what stays, and odd input."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def write(spark, folder, documents, benchmark):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", len(t or ""), "x") for i, t in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_copies_leaks_and_texts_without_letters_go(spark, scratch_dir):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = [(i, text(200)) for i in range(1, 31)]
    item = text(40)
    planted = [
        (101, None), (102, ""), (103, "12 34 !?"),
        (104, clean[0][1].replace(" ", "\n")), (105, clean[0][1]),
        (106, f"{text(80)} {item} {text(80)}"),
    ]
    write(spark, scratch_dir, clean + planted, [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, scratch_dir)
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    # One of the three copies of the first document stays.
    assert len(kept & {1, 104, 105}) == 1
    assert kept - {1, 104, 105} == {i for i, _ in clean[1:]}


def test_no_documents(spark, scratch_dir):
    write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_documents_without_a_language_get_one(spark):
    # Made-up texts in two made-up languages.
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", "s", 1, None) for i in range(40)]
    odd = [(90, text("abcde"), None, "s", 1, "x"), (91, text("vwxyz"), None, None, None, None), (None, text("vwxyz"), None, "s", 1, "y")]
    docs = spark.createDataFrame([*rows, *odd, odd[0], (92, "12", None, "s", 1, "x"), (93, None, "aa", "s", 1, "x")], SCHEMA)
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.schema == docs.schema
    want = [*rows, (*odd[0][:2], "aa", *odd[0][3:]), (*odd[0][:2], "aa", *odd[0][3:]), (*odd[1][:2], "zz", *odd[1][3:]), (*odd[2][:2], "zz", *odd[2][3:])]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
