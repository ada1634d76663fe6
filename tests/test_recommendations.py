"""Recommended products against a plain ranking, on invented sales."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tillwright.operators.recommendations import recommend_products

AS_OF = dt.date(2011, 9, 10)
SCHEMA = "customer_id string, stock_code string, invoice_date timestamp"


def expected(lines, n):
    before = [(c, p, t) for c, p, t in lines if t.date() < AS_OF]
    held = {c: {p for d, p, _ in before if d == c and p} for c, _, _ in before}
    recent = {(c, p) for c, p, t in before if t.date() >= AS_OF - dt.timedelta(days=90)}
    demand = Counter(p for products in held.values() for p in products) + Counter(p for _, p in recent if p)
    result = {}
    for customer, own in held.items():
        group = set(own)
        while more := {p for products in held.values() if products & group for p in products} - group:
            group |= more
        order = sorted(set(demand) - own, key=lambda p: (p not in group, -demand[p], p))
        result.update({(customer, i): p for i, p in enumerate(order[:n], 1)})
    return result


def test_matches_a_plain_ranking(spark):
    r = random.Random(2)
    day = dt.datetime(2011, 9, 9, 12)
    lines = []
    for group, (customers, products) in {"A": (25, 30), "B": (6, 7), "C": (1, 2)}.items():
        for c in range(customers):
            lines += [(f"{group}{c}", f"{group}{int(products * r.random() ** 2):02}", day - dt.timedelta(r.randrange(300)))
                      for _ in range(r.randrange(1, 12))]
    # A chain of customers who share one product each, one without a stock code, and one who buys later.
    lines += [(f"D{i}", f"D{i + k:02}", day) for i in range(12) for k in (0, 1)]
    lines += [("none", None, day), ("late", "A01", dt.datetime(2011, 9, 10)), ("A1", "late", dt.datetime(2011, 9, 11))]
    for n in (10, 3):
        found = recommend_products(spark.createDataFrame(lines, SCHEMA), AS_OF, n).collect()
        assert {(f.customer_id, f.rank): f.stock_code for f in found} == expected(lines, n)
        assert len(found) == len({(f.customer_id, f.rank) for f in found})


def test_no_sales(spark):
    assert recommend_products(spark.createDataFrame([], SCHEMA), AS_OF).count() == 0
