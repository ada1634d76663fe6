"""Approximate queries stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import math

from pyspark.sql import functions as F

from tillwright.operators import approx
from tillwright.plans import jobs


def test_distinct_customers_within_bounds(spark, data_root):
    sales = jobs.warehouse(spark, f"{data_root}/sf0.01").sales
    got = {(r.country, r.year_month): r.approx_customers
           for r in approx.approx_unique_customers_by_month(sales).collect()}
    exact = {(r.country, r.year_month): r.n for r in sales.groupBy(
        F.upper("country").alias("k"), F.date_format("invoice_date", "yyyy-MM").alias("year_month")).agg(
        F.min("country").alias("country"), F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_bounds(spark, data_root):
    sales = jobs.warehouse(spark, f"{data_root}/sf0.01").sales
    values = {}
    for r in approx.order_values(sales).collect():
        values.setdefault(r.year_month, []).append(float(r.order_value))
    for r in approx.approx_order_value_quantiles(sales).collect():
        v = sorted(values[r.year_month])
        n = len(v)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= est <= v[hi - 1]


def test_heavy_hitters(spark, data_root):
    sales = jobs.warehouse(spark, f"{data_root}/sf0.01").sales
    got = {r.stock_code: r.est_revenue for r in approx.approx_top_products(sales).collect()}
    exact = {r.stock_code: float(r.rev) for r in sales.groupBy("stock_code").agg(
        F.sum("line_total").alias("rev")).collect()}
    total = sum(exact.values())
    for code, rev in exact.items():
        if rev >= 0.01 * total:
            assert code in got
        if rev < 0.005 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total


def test_approximate_rfm_scores_follow_values(spark, data_root):
    df = jobs.rfm_scores_approx(spark, f"{data_root}/sf0.01")
    exact = {r.customer_key: r for r in jobs.rfm_scores(spark, f"{data_root}/sf0.01").collect()}
    rows = df.collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r.customer_key]
        assert (r.recency_days, r.frequency, r.monetary) == (e.recency_days, e.frequency, e.monetary)
    # Equal values share a score.  It is the exact score of one of them, unless the value lies
    # within a hundredth of all customers of the next tile.
    n = len(rows)
    for value, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1), ("monetary", "m_score", 1)):
        order = sorted(sign * getattr(r, value) for r in rows)
        ends = [i * (n // 5) + min(i, n % 5) for i in range(6)]
        for v, s in {(sign * getattr(r, value), getattr(r, score)) for r in rows}:
            a, b = bisect_left(order, v), bisect_right(order, v)
            held = [max(0, min(b, hi + 0.01 * n) - max(a, lo - 0.01 * n)) for lo, hi in zip(ends, ends[1:])]
            most = max(max(0, min(b, hi) - max(a, lo)) for lo, hi in zip(ends, ends[1:]))
            assert held[s - 1] >= most
    by_value = {}
    for r in rows:
        by_value.setdefault(r.frequency, set()).add(r.f_score)
    assert all(len(s) == 1 for s in by_value.values())
    mono = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(mono, mono[1:]))


def test_segment_transitions_add_up(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    migration = jobs.rfm_segment_migration(spark, data_dir).collect()
    matrix = jobs.segment_transition_matrix(spark, data_dir).collect()
    assert sum(r.customers for r in matrix) == len(migration)
    pairs = {}
    for r in migration:
        pairs[(r.segment_before, r.segment_after)] = pairs.get((r.segment_before, r.segment_after), 0) + 1
    assert {(r.segment_before, r.segment_after): r.customers for r in matrix} == pairs
    starts = {}
    for r in matrix:
        starts[r.segment_before] = starts.get(r.segment_before, 0.0) + r.share_of_starting_segment
    assert all(abs(v - 1.0) < 1e-9 for v in starts.values())
