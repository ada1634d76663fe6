"""Order statistics found by counting, and the scores made from them, against sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillwright.operators.ordering import values_at_ranks
from tillwright.operators.views import score_rfm


def test_values_at_ranks(spark):
    r = random.Random(3)
    rows = [(r.choice([5, 5, 7, -2**61, 2**61]), r.randrange(10**9), None if i % 3 else i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    ordered = [sorted(x for x in column if x is not None) for column in zip(*rows)]
    wanted = [(s, rank) for s, values in enumerate(ordered) for rank in (1, 2, len(values) // 2, len(values))]
    found = values_at_ranks(df, [F.col(c) for c in "abc"], wanted)
    assert found == [(ordered[s][rank - 1], sum(x < ordered[s][rank - 1] for x in ordered[s])) for s, rank in wanted]


def test_scores_with_many_ties(spark):
    rules = spark.createDataFrame([(1, "All", 1, 5, 1, 5, 1, 5)], """rule_order long, segment string, r_min int, r_max int,
        f_min int, f_max int, m_min int, m_max int""")
    r = random.Random(4)
    for n in (0, 1, 3, 5, 7, 203):
        rows = [(i + 1, r.randrange(4), r.randrange(1, 3), r.choice([1.5, 2.25, -3.0])) for i in range(n)]
        r.shuffle(rows)
        df = spark.createDataFrame(rows, "customer_key long, recency_days int, frequency long, monetary double").withColumn(
            "monetary", F.col("monetary").cast("decimal(31,2)"))
        found = {c.customer_key: (c.r_score, c.f_score, c.m_score) for c in score_rfm(df, rules).collect()}

        def tiles(order):
            q, rest = divmod(n, 5)
            sizes = [q + (i < rest) for i in range(5)]
            return dict(zip((x[0] for x in sorted(rows, key=order)), (t + 1 for t, size in enumerate(sizes) for _ in range(size))))
        each = [tiles(lambda x: (-x[1], x[0])), tiles(lambda x: (x[2], x[0])), tiles(lambda x: (x[3], x[0]))]
        assert found == {row[0]: tuple(t[row[0]] for t in each) for row in rows}
