"""The sales matrix: places against periods, with true totals at every level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import month_index
from tillwright.operators.measures import growth
from tillwright.operators.ordering import freeze
from tillwright.operators.star import Star
from tillwright.operators.totals import MONEY, sales_totals
from tillwright.operators.views import fact_month_index

_PLACE = ("region", "country")
_PERIOD = ("year", "quarter", "month_num")


def _blanked(columns: tuple[str, ...], kind: str, kept: int) -> Column:
    """The columns as a struct, all but the first ``kept`` of them NULL."""
    return F.struct(*[(F.col(c) if i < kept else F.lit(None).cast(kind)).alias(c) for i, c in enumerate(columns)])


def sales_matrix(star: Star) -> DataFrame:
    """Sales of every country, region and all places in every month, quarter, year and all years.

    A total has NULL in the columns it sums over.  There is a row for each
    place and period, with NULL values where there were no sales.  Orders
    and customers of a total are counted once, not added up.  Sales without
    a country count in all places only; sales outside the calendar nowhere.

    The fact is read once and summed per order; levels come after that, and
    places times periods is a small table whatever the number of sales.
    """
    months = star.dim_date.select(month_index("full_date").alias("month_idx"), *_PERIOD).distinct()
    of_month = freeze(months.select(
        "month_idx", F.explode(F.array(*[_blanked(_PERIOD, "int", n) for n in range(4)])).alias("period")))
    ranges = of_month.groupBy("period").agg(F.min("month_idx").alias("first"), F.max("month_idx").alias("month_idx"))

    orders = (star.fact_sales.withColumn("month_idx", fact_month_index())
              .join(F.broadcast(months.select("month_idx")), "month_idx")
              .groupBy("geography_key", "month_idx", "customer_key", "invoice_no")
              .agg(F.sum("line_total").alias("line_total"), F.sum("quantity").alias("quantity")))
    own, everywhere = F.array(*[_blanked(_PLACE, "string", n) for n in (2, 1, 0)]), _blanked(_PLACE, "string", 0)
    placed = freeze(orders.join(star.dim_geography.select("geography_key", *_PLACE), "geography_key", "left").select(
        F.explode(F.when(F.col("region").isNotNull(), own).otherwise(F.array(everywhere))).alias("place"),
        "month_idx", "customer_key", "invoice_no", "line_total", "quantity"))

    totals = sales_totals(placed.join(F.broadcast(of_month), "month_idx"), ["place", "period"], null_invoice_is_order=True)
    monthly = placed.groupBy("place", (F.col("month_idx") + 12).alias("month_idx")).agg(F.sum("line_total").alias("_r"))
    previous = monthly.join(F.broadcast(of_month), "month_idx").groupBy("place", "period").agg(
        F.sum("_r").cast(MONEY).alias("revenue_previous_year"))
    active = placed.groupBy("place", "customer_key").agg(F.collect_set("month_idx").alias("_months"))
    before = F.exists("_months", lambda m: (m < F.col("first")) & (m >= F.col("first") - 12))
    new = (active.select("place", "_months", F.explode("_months").alias("month_idx"))
           .join(F.broadcast(ranges), "month_idx").where(~before)
           .groupBy("place", "period").agg(F.count(F.lit(1)).alias("new_customers")))

    places = star.dim_geography.select(F.explode(own).alias("place")).union(
        star.dim_date.limit(1).select(everywhere)).distinct()
    grid = places.join(F.broadcast(ranges.select("period")), how="cross")
    found = reduce(lambda left, right: left.join(right, ["place", "period"], "left"), (totals, previous, new), grid)
    named = found.select("place.*", "period.*", F.col("revenue").alias("total_revenue"), F.col("orders").alias(
        "total_orders"), F.col("customers").alias("unique_customers"), "revenue_previous_year", "new_customers")
    return named.select(*_PLACE, *_PERIOD, "total_revenue", "total_orders", "unique_customers", "revenue_previous_year",
                        growth("total_revenue", "revenue_previous_year").alias("revenue_yoy_growth"), "new_customers")
