"""The batch warehouse job and the jobs that publish or snapshot its results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.numeric import int_mean
from tillwright.operators import views
from tillwright.operators.star import CALENDAR_END, CALENDAR_START, Star, build_star
from tillwright.sources.sinks import overwrite_table, write_monthly

WAREHOUSE_TABLES = ("clean_transactions", "dim_date", "dim_customer", "dim_product",
                    "dim_geography", "fact_sales")


def build_warehouse(spark: SparkSession, staging: DataFrame, regions: DataFrame, path: str,
                    start: str = CALENDAR_START, end: str = CALENDAR_END) -> Star:
    """Clean the raw lines and write the clean table, four dimensions and the fact.

    Each table is written under ``path/<table name>`` with overwrite, so a
    rerun replaces every output.  The fact is laid out by month.  Every
    step after the cleaning reads the stored tables, which also cuts the
    lineage: a lost executor costs one stage, not the whole job.
    """
    def materialise(df: DataFrame, name: str) -> DataFrame:
        target = f"{path}/{name}"
        if name == "fact_sales":
            return write_monthly(df, target)
        return overwrite_table(df, target)

    return build_star(spark, staging, regions, start, end, materialise)


def open_warehouse(spark: SparkSession, path: str) -> Star:
    """The tables written by :func:`build_warehouse` at ``path``."""
    return Star(*(spark.read.parquet(f"{path}/{name}") for name in WAREHOUSE_TABLES))


def table_row_counts(star: Star) -> DataFrame:
    """(table_name, row_count) for the six warehouse tables."""
    tables = dict(zip(WAREHOUSE_TABLES, (star.clean, star.dim_date, star.dim_customer,
                                         star.dim_product, star.dim_geography, star.fact_sales)))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_rfm(rfm: DataFrame, path: str) -> DataFrame:
    """Store the RFM scores as the snapshot, laid out by segment, and profile it.

    The snapshot replaces any earlier one.  The profile is read back from
    the stored snapshot: per segment, customers, integer mean recency and
    frequency (remainder dropped) and mean spend, highest spend first.
    """
    rfm.write.mode("overwrite").partitionBy("rfm_segment").parquet(path)
    stored = rfm.sparkSession.read.parquet(path)
    profile = stored.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency_days").alias("_r"),
        F.sum("frequency").alias("_f"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )
    return profile.select(
        "rfm_segment", "customer_count",
        int_mean("_r", "customer_count").alias("avg_recency"),
        int_mean("_f", "customer_count").alias("avg_frequency"),
        "avg_monetary",
    ).orderBy(F.desc("avg_monetary"), "rfm_segment")


VIEW_NAMES = ("revenue_monthly", "product_performance", "rfm_scores", "cohort_retention",
              "geographic_sales")


def register_views(star: Star, rules: DataFrame) -> DataFrame:
    """Publish the five analytical views as session views and count their rows through SQL."""
    spark = star.fact_sales.sparkSession
    builders = {
        "revenue_monthly": lambda: views.revenue_monthly(star),
        "product_performance": lambda: views.product_performance(star),
        "rfm_scores": lambda: views.rfm_scores(star, rules),
        "cohort_retention": lambda: views.cohort_retention(star),
        "geographic_sales": lambda: views.geographic_sales(star),
    }
    for name in VIEW_NAMES:
        builders[name]().createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}")
              for name in VIEW_NAMES]
    return reduce(DataFrame.unionByName, counts)
