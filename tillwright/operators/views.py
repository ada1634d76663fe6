"""The five analytical views: monthly revenue, product performance, RFM
scores, cohort retention and geographic sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwright.functions.dates import label_of_month_index
from tillwright.functions.numeric import round_ratio, safe_divide
from tillwright.operators.ordering import freeze, number_rows, values_at_ranks
from tillwright.operators.star import Star
from tillwright.operators.totals import MONEY, attach_scalars, sales_totals

PCT = DecimalType(5, 2)


def fact_month_index(date_key_col: str = "date_key"):
    """Months since year 0 of a yyyyMMdd key."""
    k = F.col(date_key_col)
    return (F.floor(k / 10000) * 12 + F.floor(k / 100) % 100 - 1).cast("int")


def fact_day(date_key_col: str = "date_key"):
    """Calendar day of a yyyyMMdd key."""
    return F.to_date(F.col(date_key_col).cast("string"), "yyyyMMdd")


def dated_fact(star: Star, columns: tuple[str, ...] = ("year", "month_num", "year_month")) -> DataFrame:
    """Fact rows whose date_key is in the calendar, with calendar attributes."""
    dates = star.dim_date.select("date_key", *columns)
    return star.fact_sales.join(dates, "date_key")


def revenue_monthly(star: Star) -> DataFrame:
    """Per month with sales: orders, customers, revenue, units and growth.

    Growth compares with the previous month that has sales, in percent,
    and is NULL unless that month's revenue is above 0.  The window runs
    over the monthly rows, at most one per calendar month.
    """
    t = sales_totals(dated_fact(star), ["year", "month_num", "year_month"])
    prev = F.lag("revenue").over(Window.orderBy("year", "month_num"))
    return t.select(
        "year", "month_num", "year_month",
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        "revenue",
        F.col("units").alias("units_sold"),
        prev.alias("prev_month_revenue"),
    ).withColumn(
        "mom_growth_pct",
        F.when(F.col("prev_month_revenue") > 0,
               (F.col("revenue").cast("double") - F.col("prev_month_revenue").cast("double"))
               / F.col("prev_month_revenue").cast("double") * 100),
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Per product key: revenue, quantity, orders, customers and mean line price."""
    t = sales_totals(fact.where(F.col("product_key").isNotNull()), ["product_key"], with_prices=True)
    return t.select(
        "product_key",
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_quantity"),
        F.col("orders").alias("order_count"),
        F.col("customers").alias("customer_count"),
        (F.col("price_sum").cast("double") / F.col("lines")).alias("avg_price"),
    )


def rank_products(totals: DataFrame) -> DataFrame:
    """Revenue rank, running revenue and shares over per-product totals."""
    ranked = number_rows(
        totals, [F.col("total_revenue").desc(), F.col("product_key").asc()], "revenue_rank",
        running=[("total_revenue", "cumulative_revenue")])
    grand = ranked.agg(F.sum("total_revenue").cast(DecimalType(38, 2)).alias("grand_total_revenue"))
    out = attach_scalars(ranked, grand)
    return out.withColumns({
        "cumulative_revenue": F.col("cumulative_revenue").cast(DecimalType(38, 2)),
        "cumulative_revenue_pct": round_ratio(F.col("cumulative_revenue"), F.col("grand_total_revenue"),
                                              2, factor=100, num_scale=2, den_scale=2, precision=5),
        "revenue_share_pct": round_ratio(F.col("total_revenue"), F.col("grand_total_revenue"),
                                         2, factor=100, num_scale=2, den_scale=2, precision=5),
    })


PRODUCT_PERFORMANCE_COLUMNS = (
    "product_key", "stock_code", "description", "total_revenue", "total_quantity", "order_count",
    "customer_count", "avg_price", "revenue_rank", "cumulative_revenue", "grand_total_revenue",
    "cumulative_revenue_pct", "revenue_share_pct")


def product_performance(star: Star) -> DataFrame:
    """Per product with sales: revenue, volume, reach, rank and Pareto shares.

    The fact is reduced to one row per product before the dimension is
    joined, so the join runs on product-sized data.
    """
    totals = product_totals(star.fact_sales).join(
        star.dim_product.select("product_key", "stock_code", "description"), "product_key")
    return rank_products(totals).select(*PRODUCT_PERFORMANCE_COLUMNS)


def segment_cells(rules: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """(r_score, f_score, m_score) -> segment of the lowest matching rule order.

    Each rule is expanded to the score cells its inclusive ranges cover,
    so customers later meet the rules through an equi-join on their
    three scores; the table has at most 125 rows.
    """
    def span(lo: str, hi: str):
        return F.sequence(F.greatest(F.col(lo), F.lit(low)), F.least(F.col(hi), F.lit(high)))

    cells = (rules
             .where((F.greatest("r_min", F.lit(low)) <= F.least("r_max", F.lit(high)))
                    & (F.greatest("f_min", F.lit(low)) <= F.least("f_max", F.lit(high)))
                    & (F.greatest("m_min", F.lit(low)) <= F.least("m_max", F.lit(high))))
             .select("rule_order", "segment",
                     F.explode(span("r_min", "r_max")).alias("r_score"),
                     "f_min", "f_max", "m_min", "m_max")
             .select("rule_order", "segment", "r_score",
                     F.explode(span("f_min", "f_max")).alias("f_score"), "m_min", "m_max")
             .select("rule_order", "segment", "r_score", "f_score",
                     F.explode(span("m_min", "m_max")).alias("m_score")))
    first = F.min(F.struct("rule_order", "segment"))
    return cells.groupBy("r_score", "f_score", "m_score").agg(first["segment"].alias("rfm_segment"))


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Per customer key: last sale day, distinct invoices and summed line totals."""
    return fact.groupBy("customer_key").agg(
        F.max("date_key").alias("_last_key"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_total").cast(MONEY).alias("monetary"),
    )


def score_rfm(per_customer: DataFrame, rules: DataFrame, tie: str = "customer_key") -> DataFrame:
    """Quintile scores, combined code, mean and segment for per-customer measures.

    ``per_customer`` holds ``recency_days``, ``frequency``, ``monetary``
    and the whole number ``tie``, which breaks ties.  Each score orders all
    customers (recency descending, the others ascending, ties by ``tie``)
    and cuts the order into five tiles whose sizes differ by at most one,
    larger tiles first.  No customer is sorted: the last customer of each
    tile is found by counting, and all others are compared with it.
    """
    scored = freeze(per_customer)
    n = scored.count()
    measures = {"r_score": -F.col("recency_days").cast("long"), "f_score": F.col("frequency").cast("long"),
                "m_score": (F.col("monetary") * 100).cast("long")}
    series = list(measures.values())
    ends = [i * (n // 5) + min(i, n % 5) for i in range(1, 5)] if n else []
    wanted = [(s, end) for s in range(len(series)) for end in ends]
    lasts = values_at_ranks(scored, series, wanted)
    # Customers that share the last one's value: the tile ends within them, in the order of ``tie``.
    sharing = [F.when(series[s] == value, F.col(tie)) for (s, _), (value, _) in zip(wanted, lasts)]
    ties = values_at_ranks(scored, sharing, [
        (i, end - below) for i, ((_, end), (_, below)) in enumerate(zip(wanted, lasts))])
    for s, score in enumerate(measures):
        beyond = [((series[s] > value) | ((series[s] == value) & (F.col(tie) > last))).cast("int")
                  for (at, _), (value, _), (last, _) in zip(wanted, lasts, ties) if at == s]
        scored = scored.withColumn(score, sum(beyond, F.lit(1)))
    cells = F.broadcast(segment_cells(rules))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.join(cells, ["r_score", "f_score", "m_score"], "left").withColumns({
        "rfm_combined": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                 F.col("m_score").cast("string")),
        "rfm_avg": round_ratio(total, F.lit(3), 1, precision=3),
    })


RFM_COLUMNS = ("customer_key", "customer_id", "country", "recency_days", "frequency", "monetary",
               "r_score", "f_score", "m_score", "rfm_combined", "rfm_avg", "rfm_segment")


def with_recency(per_customer: DataFrame) -> DataFrame:
    """Days from each customer's last sale day to the last sale day of all sales."""
    last = per_customer.agg(F.max("_last_key").alias("_all_last"))
    return attach_scalars(per_customer, last).withColumn(
        "recency_days", F.datediff(fact_day("_all_last"), fact_day("_last_key")).cast("int")
    ).drop("_all_last", "_last_key")


def rfm_scores(star: Star, rules: DataFrame, as_of_key: int | None = None) -> DataFrame:
    """Per customer with sales: recency, frequency, monetary, quintile scores and segment.

    ``as_of_key`` (yyyyMMdd) limits the sales to those dated on or before it.
    """
    fact = star.fact_sales
    if as_of_key is not None:
        fact = fact.where(F.col("date_key") <= as_of_key)
    per_customer = with_recency(customer_rfm(fact)).join(
        star.dim_customer.select("customer_key", "customer_id", "country"), "customer_key")
    return score_rfm(per_customer, rules).select(*RFM_COLUMNS)


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_key, month index) pairs with a sale."""
    return fact.select("customer_key", fact_month_index().alias("month_idx")).distinct()


def cohort_retention(star: Star) -> DataFrame:
    """Per (first-purchase month, months since) with active customers: counts and rate.

    The cohort size is the active count at the cohort's smallest offset;
    the window is partitioned by cohort, so it spreads over many tasks.
    """
    first = star.dim_customer.select(
        "customer_key",
        (F.year("first_purchase_date") * 12 + F.month("first_purchase_date") - 1).alias("cohort_idx"))
    active = customer_months(star.fact_sales).join(first, "customer_key").withColumn(
        "months_since_signup", (F.col("month_idx") - F.col("cohort_idx")).cast("int")
    ).where(F.col("months_since_signup") >= 0)
    counts = active.groupBy("cohort_idx", "months_since_signup").agg(
        F.count(F.lit(1)).alias("active_customers"))
    by_cohort = Window.partitionBy("cohort_idx").orderBy("months_since_signup")
    return counts.select(
        label_of_month_index("cohort_idx").alias("cohort_month"),
        "months_since_signup",
        "active_customers",
        F.first("active_customers").over(by_cohort).alias("cohort_size"),
    ).withColumn("retention_rate", safe_divide("active_customers", "cohort_size"))


def geographic_sales(star: Star) -> DataFrame:
    """Per country of sale: orders, customers, revenue, units, mean line value and share."""
    t = sales_totals(star.fact_sales.where(F.col("geography_key").isNotNull()), ["geography_key"])
    grand = t.agg(F.sum("revenue").alias("_grand"))
    geo = star.dim_geography
    out = attach_scalars(t, grand).join(geo, "geography_key")
    return out.select(
        "geography_key", "country", "region",
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_units"),
        (F.col("revenue").cast("double") / F.col("lines")).alias("avg_line_value"),
        round_ratio(F.col("revenue"), F.col("_grand"), 2, factor=100, num_scale=2, den_scale=2,
                    precision=5).alias("revenue_share_pct"),
    )
