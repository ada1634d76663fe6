"""Summary reports over the clean lines, the star and its views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numeric import int_mean, round_ratio
from tillwright.operators.star import Star
from tillwright.operators.totals import MONEY, attach_scalars, sales_totals
from tillwright.operators.views import dated_fact, geographic_sales


def overall_stats(clean: DataFrame) -> DataFrame:
    """One row over all clean lines, cancellations included (revenue is net).

    The four distinct counts each expand the input once; they are taken
    over the clean lines' few narrow columns only.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.count_distinct(F.upper("country")).alias("unique_countries"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
        F.sum("line_total").cast(MONEY).alias("total_revenue"),
        F.avg(F.col("line_total").cast("double")).alias("avg_line_total"),
        F.count_if(F.col("is_cancellation") == 1).alias("cancellation_rows"),
        F.count_if(F.col("is_cancellation") == 0).alias("valid_sale_rows"),
    )


def cancellation_analysis(clean: DataFrame) -> DataFrame:
    """Per cancellation flag: lines, orders, total and mean line value."""
    return clean.groupBy("is_cancellation").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("invoice_no").alias("order_count"),
        F.sum("line_total").cast(MONEY).alias("total_value"),
        F.avg(F.col("line_total").cast("double")).alias("avg_value"),
    )


STAR_TABLE_LABELS = (("DimDate", "dim_date"), ("DimCustomer", "dim_customer"),
                     ("DimProduct", "dim_product"), ("DimGeography", "dim_geography"),
                     ("FactSales", "fact_sales"))


def table_sizes(star: Star) -> DataFrame:
    """(table_name, rows) for the five star tables."""
    parts = [getattr(star, attr).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(label).alias("table_name"), "rows") for label, attr in STAR_TABLE_LABELS]
    return reduce(DataFrame.unionByName, parts)


def fact_summary(star: Star) -> DataFrame:
    """One row of fact control totals; dates are yyyyMMdd keys."""
    return star.fact_sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("line_total").cast(MONEY).alias("total_revenue"),
        F.min("date_key").alias("min_date"),
        F.max("date_key").alias("max_date"),
    )


def geography_listing(star: Star) -> DataFrame:
    """The geography dimension ordered by region, then upper-cased country."""
    return star.dim_geography.orderBy("region", F.upper("country")).select(
        "geography_key", "country", "region")


def revenue_by_year(star: Star) -> DataFrame:
    """Orders, customers and revenue per calendar year with sales, in year order."""
    t = sales_totals(dated_fact(star, ("year",)), ["year"])
    return t.select("year", F.col("orders").alias("orders"), F.col("customers").alias("customers"),
                    "revenue").orderBy("year")


def top_countries(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` countries of sale with most revenue (ties by upper-cased country)."""
    return geographic_sales(star).orderBy(F.desc("total_revenue"), F.upper("country")).limit(n).select(
        "country", "revenue_share_pct", "total_revenue", "total_orders", "unique_customers")


def pareto_of(performance: DataFrame, threshold: int = 80, by: tuple[str, ...] = ()) -> DataFrame:
    """Products whose rounded cumulative share is within ``threshold``, out of all."""
    agg = performance.groupBy(*by).agg(
        F.count_if(F.col("cumulative_revenue_pct") <= threshold).alias("products_for_80pct"),
        F.count(F.lit(1)).alias("total_products"),
    )
    return agg.withColumn("pct_of_products", round_ratio(
        F.col("products_for_80pct"), F.col("total_products"), 1, factor=100, precision=5))


def pareto_summary(performance: DataFrame, threshold: int = 80) -> DataFrame:
    """How many products make up ``threshold`` percent of revenue, and their share of all products."""
    return pareto_of(performance, threshold)


def top_products(performance: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best products by revenue rank with shares."""
    return performance.where(F.col("revenue_rank") <= n).orderBy("revenue_rank").select(
        "revenue_rank", "stock_code", "description", "total_revenue", "revenue_share_pct",
        "cumulative_revenue_pct")


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: customers and summed recency, frequency and spend."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency_days").alias("_recency"),
        F.sum("frequency").alias("_frequency"),
        F.sum("monetary").alias("_monetary"),
    )


def rfm_segment_distribution(rfm: DataFrame) -> DataFrame:
    """Segment profile: customers, share, integer mean recency and frequency, mean spend.

    The share needs the count of all customers, a one-row aggregate
    attached to the few segment rows.
    """
    prof = segment_profile(rfm)
    everyone = prof.agg(F.sum("customer_count").alias("_all"))
    out = attach_scalars(prof, everyone).select(
        "rfm_segment", "customer_count",
        round_ratio(F.col("customer_count"), F.col("_all"), 1, factor=100, precision=5)
        .alias("pct_of_customers"),
        int_mean("_recency", "customer_count").alias("avg_recency_days"),
        int_mean("_frequency", "customer_count").alias("avg_frequency"),
        round_ratio(F.col("_monetary"), F.col("customer_count"), 2, num_scale=2, precision=12)
        .alias("avg_monetary"),
    )
    return out.orderBy(F.desc("avg_monetary"), "rfm_segment")


def cohort_snapshot(retention: DataFrame, n: int = 10) -> DataFrame:
    """Size and retention after 1, 3 and 6 months for the ``n`` earliest cohorts."""
    def at(k: int, col: str):
        return F.max(F.when(F.col("months_since_signup") == k, F.col(col)))

    return retention.groupBy("cohort_month").agg(
        at(0, "active_customers").alias("starting_size"),
        at(1, "retention_rate").alias("month_1_retention"),
        at(3, "retention_rate").alias("month_3_retention"),
        at(6, "retention_rate").alias("month_6_retention"),
    ).orderBy("cohort_month").limit(n)


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and growth in time order."""
    return monthly.orderBy("year_month").select(
        "year_month", "revenue", "total_orders", "unique_customers", "mom_growth_pct")
