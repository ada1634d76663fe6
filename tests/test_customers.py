"""Customer groups and predictions against the best possible ones."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwright.operators.customers import best_centres, customer_clusters, repurchase_prediction
from tillwright.plans import jobs

SCHEMA = "customer_id string, recency_days int, frequency long, monetary double"


def spread(x, groups):
    return sum(((x[groups == g] - x[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def features(rows):
    x = np.log1p(np.maximum(np.array([r[1:4] for r in rows], dtype=float), 0))
    s = x.std(axis=0)
    return np.where(s > 1e-12, (x - x.mean(axis=0)) / np.where(s > 1e-12, s, 1), 0.0)


@pytest.mark.parametrize("seed", range(3))
def test_as_good_as_the_best_split(spark, seed):
    r = random.Random(seed)
    rows = [(str(i), r.randrange(400), r.randrange(1, 30), float(r.randrange(-5, 900))) for i in range(9)]
    found = {c.customer_id: c.cluster for c in customer_clusters(spark.createDataFrame(rows, SCHEMA), 3).collect()}
    x = features(rows)
    best = min(spread(x, np.array(g)) for g in itertools.product(range(3), repeat=9))
    assert spread(x, np.array([found[r[0]] for r in rows])) <= 1.05 * best + 1e-9
    assert set(found.values()) == {1, 2, 3}


def test_laws(spark, small_dir):
    found = jobs.customer_clusters(spark, small_dir).collect()
    assert len(found) == jobs.warehouse(spark, small_dir).dim_customer.count()
    x, own = features(found), np.array([r.cluster for r in found])
    assert sorted(set(own.tolist())) == [1, 2, 3, 4, 5]
    means = np.stack([x[own == g].mean(axis=0) for g in range(1, 6)])
    d = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), own - 1] <= d.min(axis=1) + 1e-9).mean() >= 0.99
    spend = [np.mean([float(r.monetary) for r in found if r.cluster == g]) for g in range(1, 6)]
    assert spend == sorted(spend, reverse=True)
    again = [best_centres(x, np.ones(len(x)), 5, starts=100, seed=s) for s in range(3)]
    least = min(((x[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1).sum() for c in again)
    assert spread(x, own) <= 1.05 * least


def test_few_different_customers(spark):
    rows = [(str(i), 5, 1 + i % 2, 10.0) for i in range(8)]
    found = customer_clusters(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert {(r.frequency, r.cluster) for r in found} in ({(1, 1), (2, 2)}, {(1, 2), (2, 1)})
    assert customer_clusters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_predictions_rank_buyers_first_and_ignore_later_sales(spark, data_root):
    as_of = dt.date(2011, 9, 10)
    sales = jobs.warehouse(spark, f"{data_root}/sf0.01").sales
    found = repurchase_prediction(sales, as_of).collect()
    later = F.col("invoice_date") >= F.lit("2011-09-10").cast("timestamp_ntz")
    bought = {r[0] for r in sales.where(later).where("invoice_date < timestamp_ntz'2011-12-09'").select(
        "customer_id").distinct().collect()}
    assert len(found) == sales.where(~later).select("customer_id").distinct().count() > 500
    label = np.array([r.customer_id in bought for r in found])

    def ranked_right(score):
        a, b = np.array(score)[label], np.array(score)[~label]
        return (a[:, None] > b[None]).mean() + (a[:, None] == b[None]).mean() / 2
    assert ranked_right([r.buy_probability for r in found]) >= ranked_right([r.orders_before for r in found]) - 0.03
    assert abs(np.mean([r.buy_probability for r in found]) - label.mean()) <= 0.15
    without = repurchase_prediction(sales.where(~later), as_of).collect()
    assert sorted(map(tuple, without)) == sorted(map(tuple, found))


def test_predictions_without_a_past(spark, small_dir):
    sales = jobs.warehouse(spark, small_dir).sales
    assert repurchase_prediction(sales.limit(0), dt.date(2011, 9, 10)).count() == 0
    first = repurchase_prediction(sales, dt.date(2010, 1, 5)).collect()
    assert first and all(0 < r.buy_probability < 1 for r in first)
