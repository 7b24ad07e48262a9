"""Categories bought together, nearest sellers and people shared by quarters, against brute force."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import baskets, sketches
from marketlens.plans.revenue import english_category
from marketlens.sources.tables import Marketplace


@pytest.mark.parametrize("folder, min_orders", [("sf0001", 2), ("odd", 3), ("sf001", 3)])
def test_categories_equal_all_subsets(spark, request, folder, min_orders):
    t = Marketplace.from_path(spark, request.getfixturevalue(folder))
    rows = t.clean.items.join(t.clean.orders.where("order_status = 'delivered'"), "order_id").join(english_category(t), "product_id")
    sets = defaultdict(set)
    for r in rows.select("order_id", "category").collect():
        sets[r.order_id].add(r.category)
    counts = Counter(c for s in sets.values() for n in range(1, len(s) + 1) for c in combinations(sorted(s), n))
    share = lambda c: counts[c] / len(sets)
    want = {
        " + ".join(c): (n, share(c), share(c) / math.prod(share((x,)) for x in c))
        for c, n in counts.items() if len(c) > 1 and n >= min_orders
    }
    got = {r.categories: tuple(r)[1:] for r in baskets.categories_bought_together(t, min_orders).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[c] == pytest.approx(want[c]) for c in want)


@pytest.mark.parametrize("folder, lg_k", [("odd", 20), ("sf001", 20), ("sf001", 10)])
def test_people_of_two_quarters(spark, request, scratch_dir, folder, lg_k):
    t = Marketplace.from_path(spark, request.getfixturevalue(folder))
    sketches.store_quarters(t, scratch_dir, lg_k)
    people = defaultdict(set)
    rows = t.clean.orders.where("order_status = 'delivered'").join(t.clean.customers, "customer_id")
    for q, p in rows.select(F.date_trunc("quarter", "order_purchase_timestamp").cast("date"), "customer_unique_id").collect():
        people[q].add(p)
    found = {(r[0], r[1]): r[2:] for r in quarter_rows(spark, scratch_dir, lg_k)}
    assert found.keys() == set(combinations(sorted(people), 2))
    # Half-filled summaries have errors of a few percent; full ones are exact.
    slack = 0 if lg_k == 20 else 0.12
    for (a, b), (either, both) in found.items():
        size = len(people[a] | people[b])
        assert either == pytest.approx(size, rel=slack, abs=1e-6)
        assert both == pytest.approx(len(people[a] & people[b]), abs=slack * size + 1e-6)


def quarter_rows(spark, folder, lg_k):
    return sketches.quarter_overlaps(spark, folder, lg_k).collect()
