"""Products bought together in orders of very different size, against counting every pair."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tillwright.operators.baskets import products_bought_together


def test_pairs_with_one_very_large_order(spark):
    r = random.Random(1)
    codes = [f"P{i:04}" for i in range(400)]
    orders = {f"o{i}": set(r.sample(codes, r.randrange(1, 6))) | {"BAG"} for i in range(30)}
    orders["large"] = {*codes, "BAG"}
    lines = [(o, c) for o, held in orders.items() for c in held for _ in range(r.randrange(1, 3))]
    lines += [(None, "BAG"), ("o1", None)]
    found = products_bought_together(
        spark.createDataFrame(lines, "invoice_no string, stock_code string"), min_support=2 / 31 - 1e-9).collect()
    pairs = Counter(p for held in orders.values() for p in itertools.combinations(sorted(held), 2))
    count = Counter(c for held in orders.values() for c in held)
    expected = {p: n for p, n in pairs.items() if n >= 2}
    assert {(f.product_a, f.product_b): f.orders_together for f in found} == expected and len(expected) > 100
    for f in found:
        a, b = count[f.product_a], count[f.product_b]
        assert abs(f.lift - f.orders_together * 31 / (a * b)) < 1e-9
        assert abs(f.confidence_a_to_b - f.orders_together / a) < 1e-9


def test_no_orders(spark):
    nothing = spark.createDataFrame([], "invoice_no string, stock_code string")
    assert products_bought_together(nothing).count() == 0
