import hashlib
import math
import random

from marketlens.llm import centroids


def plain_lloyd(rows, k, rounds, scale, seed):
    """Clusters with Python integers, one vector at a time."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centres = [whole[i] for i in first]

    def nearest(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for v in whole.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [
            [sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else centre
            for n, centre in enumerate(centres)
        ]
    return {(i, nearest(v)[1], nearest(v)[0]) for i, v in whole.items()}, centres


def run(spark, rows, dimensions, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, v array<double>, cluster string")
    assigned, centres = centroids.cluster(table, "id", "v", dimensions, **options)
    return {tuple(r) for r in assigned.collect()}, [r.centroid for r in centres.orderBy("cluster").collect()]


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    # Several chunks, and blocks of unequal width.
    monkeypatch.setattr(centroids, "CHUNK", 16)
    monkeypatch.setattr(centroids, "WIDTH", 3)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 4, 0.7) for _ in range(7)]) for i in range(200)]
    # Repeated vectors give equal distances and clusters that stay empty.
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    options = {"k": 9, "rounds": 3, "scale": 64, "seed": "1"}
    assert run(spark, rows, 7, **options) == plain_lloyd(rows, **options)


def test_unusable_vectors_are_left_out_and_few_vectors_are_all_centroids(spark):
    good = [(1, [0.5, -0.5]), (2, [3.0, 4.0]), (3, [-1e-9, 0.0])]
    bad = [(4, None), (5, []), (6, [1.0]), (7, [1.0, None]), (8, [float("nan"), 0.0]), (9, [float("inf"), 0.0]), (10, [1.0, 2.0, 3.0])]
    options = {"k": 16, "rounds": 2, "scale": 64, "seed": "s"}
    assert run(spark, good + bad, 2, **options) == plain_lloyd(good, **options)
    assert run(spark, bad, 2, **options) == (set(), [])


def test_huge_components_count_as_the_limit(spark):
    assigned, _ = run(spark, [(1, [1e300, 0.0]), (2, [-1e300, 0.0])], 2, k=1, rounds=0, scale=1, seed="1")
    assert {d for _, _, d in assigned} == {0, (2 * centroids.LIMIT) ** 2}
