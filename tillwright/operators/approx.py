"""Approximate answers that stay cheap at any scale: sketch-based distinct
counts, quantile summaries and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import year_month
from tillwright.functions.numeric import round_ratio
from tillwright.operators.ordering import freeze
from tillwright.operators.totals import attach_scalars
from tillwright.operators.views import RFM_COLUMNS, segment_cells

# Theta sketches keep every hash until 2**LG_NOMINAL_ENTRIES distinct
# values, so smaller counts are exact; beyond it the relative error is
# about 1 / sqrt(2**LG_NOMINAL_ENTRIES), under 1%.
LG_NOMINAL_ENTRIES = 14
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_month(sales: DataFrame,
                                     lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct customers per (country ignoring case, month).

    Each task builds a fixed-size theta sketch per group and the sketches
    are merged, so memory per group stays bounded however many customers
    it has.
    """
    grouped = sales.groupBy(F.upper("country").alias("_country_key"),
                            year_month("invoice_date").alias("year_month"))
    return grouped.agg(
        F.min("country").alias("country"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nominal_entries))
        .cast("long").alias("approx_customers"),
    ).select("country", "year_month", "approx_customers")


def order_values(sales: DataFrame) -> DataFrame:
    """Per non-NULL invoice: summed line totals and the month of its earliest line."""
    return sales.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.sum("line_total").alias("order_value"),
        F.min("invoice_date").alias("_first"),
    ).withColumn("year_month", year_month("_first"))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: exact order count and estimated median, 90th and 99th percentile order value."""
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = order_values(sales).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("year_month", "orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _tile_of_group(before, size, ends: list[int]) -> F.Column:
    """The tile that holds most of ``size`` equal values that come after ``before`` smaller ones."""
    held = F.array(*[F.greatest(F.lit(0), F.least(before + size, F.lit(b)) - F.greatest(before, F.lit(a)))
                     for a, b in zip([0, *ends], ends)])
    return F.array_position(held, F.array_max(held)).cast("int")


def _score_by_cuts(value, cuts, tiles) -> F.Column:
    """The tile of a value that ends a tile, or 1 + the number of tiles that end below ``value``."""
    score = F.lit(1) + sum((value > cuts[i]).cast("int") for i in range(4))
    for i in range(4):
        score = F.when(value == cuts[i], tiles[i]).otherwise(score)
    return score.cast("int")


def rfm_scores_approx(per_customer: DataFrame, rules: DataFrame,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores from approximate quintile cut points instead of exact ranks.

    One global aggregate finds the values at which the quintiles of the
    three measures end, another counts the customers that share these
    values; each customer is then scored by comparing its values with
    them, with no ordering of the customers at all.  Customers with equal
    values get equal scores: the quintile that holds most of them.
    ``per_customer`` carries the exact ``customer_key``, ``customer_id``,
    ``country``, ``recency_days``, ``frequency`` and ``monetary``.
    """
    per_customer = freeze(per_customer)
    n = per_customer.count()
    ends = [i * (n // 5) + min(i, n % 5) for i in range(1, 6)]
    fractions = [max(0.0, (e - 0.5) / max(n, 1)) for e in ends[:4]]
    values = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary").cast("double")}
    cuts = per_customer.agg(*[F.percentile_approx(v, fractions, accuracy).alias(f"_{k}") for k, v in values.items()])
    with_cuts = attach_scalars(per_customer, cuts)
    shared = with_cuts.agg(*[
        F.array(*[_tile_of_group(F.count_if(v < F.col(f"_{k}")[i]), F.count_if(v == F.col(f"_{k}")[i]), ends)
                  for i in range(4)]).alias(f"_{k}_tiles") for k, v in values.items()])
    scored = attach_scalars(with_cuts, shared).withColumns({
        f"{k}_score": _score_by_cuts(v, F.col(f"_{k}"), F.col(f"_{k}_tiles")) for k, v in values.items()})
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    labelled = scored.join(F.broadcast(segment_cells(rules)), ["r_score", "f_score", "m_score"], "left")
    return labelled.withColumns({
        "rfm_combined": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                 F.col("m_score").cast("string")),
        "rfm_avg": round_ratio(total, F.lit(3), 1, precision=3),
    }).select(*RFM_COLUMNS)


def approx_top_products(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Stock codes with at least ``support`` of sales revenue, with their revenue.

    One scan with map-side combining: each task emits one partial sum per
    stock code it saw, so the shuffle is bounded by the number of codes,
    not lines.  The grand total is taken from those partial sums (the
    exchange is reused), and the returned revenue is exact, well inside
    any estimate's error budget.
    """
    per = sales.groupBy("stock_code").agg(F.sum("line_total").alias("_rev"))
    total = per.agg(F.sum("_rev").alias("_total"))
    return attach_scalars(per, total).where(
        F.col("_rev") >= F.col("_total") * F.lit(support)
    ).select("stock_code", F.col("_rev").cast("double").alias("est_revenue"))
