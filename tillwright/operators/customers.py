"""Grouping customers by their behaviour, and predicting who buys again."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze
from tillwright.operators.totals import attach_scalars

_FEATURES = ("_x0", "_x1", "_x2")
#: Points that the starting groups are looked for on, at most.
SUMMARY_POINTS = 20_000
STARTS = 40
MAX_STEPS = 50


def _summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Different points with their weights, up to ``SUMMARY_POINTS``; more are merged on a grid as coarse as needed."""
    width = 0.0
    while True:
        cell = [F.floor(F.col(x) / width) if width else F.col(x) for x in _FEATURES]
        cells = points.groupBy(*[c.alias(f"c{i}") for i, c in enumerate(cell)]).agg(
            *[F.avg(x).alias(x) for x in _FEATURES], F.count(F.lit(1)).alias("n"))
        found = cells.select(*_FEATURES, "n").limit(SUMMARY_POINTS + 1).toPandas().to_numpy(dtype=float)
        if len(found) <= SUMMARY_POINTS:
            found = found[np.lexsort(found.T)]
            return found[:, :3], found[:, 3]
        width = width * 2 or 0.02


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _improve(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Lloyd's steps until nothing changes; an empty group moves to the point farthest from its centre."""
    own = None
    for _ in range(200):
        d = _distances(points, centres)
        now = d.argmin(axis=1)
        if own is not None and (now == own).all():
            break
        own = now
        for j in range(len(centres)):
            mine = own == j
            if mine.any():
                centres[j] = np.average(points[mine], axis=0, weights=weights[mine])
            else:
                centres[j] = points[d.min(axis=1).argmax()]
    return float((weights * _distances(points, centres).min(axis=1)).sum()), centres


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, seed: int = 0) -> np.ndarray:
    """The best of many k-means runs, each started from points far apart."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    best = (np.inf, points[:k])
    for _ in range(starts):
        chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
        while len(chosen) < k:
            far = weights * _distances(points, points[chosen]).min(axis=1)
            chosen.append(int(rng.choice(len(points), p=far / far.sum())))
        best = min(best, _improve(points, weights, points[chosen].copy()), key=lambda run: run[0])
    return best[1]


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*(F.struct(
        sum((F.col(x) - F.lit(float(v))) ** 2 for x, v in zip(_FEATURES, centre)).alias("d"), F.lit(j).alias("j"))
        for j, centre in enumerate(centres))))["j"]


def customer_clusters(customers: DataFrame, k: int = 5) -> DataFrame:
    """Split customers into ``k`` groups by recency, frequency and spend, numbered from the highest mean spend.

    ``customers`` has ``customer_id``, ``recency_days``, ``frequency`` and
    ``monetary``.  The three are put on a log scale and standardised, then
    grouped by k-means.  Good starting groups are looked for on a summary of
    bounded size; from there all customers take part until the groups stay
    the same.  Customers with equal values share a group.
    """
    values = ("recency_days", "frequency", "monetary")
    logs = freeze(customers.select("customer_id", *values, *[
        F.log1p(F.greatest(F.col(v).cast("double"), F.lit(0.0))).alias(x) for v, x in zip(values, _FEATURES)]))
    spread = logs.agg(*[f(x).alias(x + name) for x in _FEATURES for f, name in ((F.avg, "m"), (F.stddev_pop, "s"))])
    scaled = attach_scalars(logs, spread).select("customer_id", *values, *[
        F.when(F.col(x + "s") > 1e-12, (F.col(x) - F.col(x + "m")) / F.col(x + "s")).otherwise(0.0).alias(x)
        for x in _FEATURES])
    points = freeze(scaled)
    summary, weights = _summary(points)
    if not len(summary):
        return points.select("customer_id", *values, F.lit(1).alias("cluster"))
    centres = best_centres(summary, weights, k)
    for step in range(MAX_STEPS):
        means = points.groupBy(_nearest(centres).alias("j")).agg(
            *[F.avg(x).alias(x) for x in _FEATURES], F.avg(F.col("monetary").cast("double")).alias("spend")).collect()
        moved = centres.copy()
        for r in means:
            moved[r.j] = [r[x] for x in _FEATURES]
        if np.abs(moved - centres).max() < 1e-9 or step == MAX_STEPS - 1:
            break
        centres = moved
    order = sorted(means, key=lambda r: (-r.spend, r.j))
    number = F.create_map(*[F.lit(v) for n, r in enumerate(order, 1) for v in (r.j, n)])
    return points.select("customer_id", *values, number[_nearest(centres)].alias("cluster"))


_HISTORY = ("orders", "recent_orders", "days_since_last", "days_known", "mean_gap")


def _history(sales: DataFrame, until: dt.date, days: int) -> DataFrame:
    """What is known of every customer from sales before ``until``."""
    day = F.to_date("invoice_date")
    past = sales.where(F.col("invoice_date") < F.lit(until.isoformat()).cast("timestamp_ntz"))
    known = past.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("orders_before"),
        F.count_distinct(F.when(F.date_diff(F.lit(until), day) <= days, F.col("invoice_no"))).alias("_recent"),
        F.date_diff(F.lit(until), F.max(day)).alias("_last"), F.date_diff(F.lit(until), F.min(day)).alias("_first"))
    gap = (F.col("_first") - F.col("_last")) / F.greatest(F.col("orders_before") - 1, F.lit(1))
    columns = (F.col("orders_before"), F.col("_recent"), F.col("_last"), F.col("_first"), gap)
    return known.select("customer_id", "orders_before",
                        *[F.log1p(c.cast("double")).alias(name) for name, c in zip(_HISTORY, columns)])


def repurchase_prediction(sales: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """The chance that a customer with a sale before ``as_of`` buys again within ``days`` days of it.

    A logistic regression learns from the ``days`` days before ``as_of``:
    what was known of every customer at their start, and who then bought.
    Sales from ``as_of`` on are never read.  Where all or none bought, or
    nobody was known yet, everybody gets the share that did (half, if
    unknown).
    """
    sales = sales.where(F.col("invoice_date") < F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    start = as_of - dt.timedelta(days=days)
    bought = sales.where(F.col("invoice_date") >= F.lit(start.isoformat()).cast("timestamp_ntz")).select(
        "customer_id").distinct().withColumn("label", F.lit(1.0))
    training = freeze(_history(sales, start, days).join(bought, "customer_id", "left").fillna(0.0, ["label"]))
    known, buyers = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = _history(sales, as_of, days)
    if not 0 < buyers < known:
        return now.select("customer_id", "orders_before", F.lit((buyers + 1) / (known + 2)).alias("buy_probability"))
    vectors = VectorAssembler(inputCols=list(_HISTORY), outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(training))
    return model.transform(vectors.transform(now)).select(
        "customer_id", "orders_before", vector_to_array("probability")[1].alias("buy_probability"))
