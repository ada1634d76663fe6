"""Tables behind the dashboard pages: KPIs, trends, cohorts, segments,
markets and per-month product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwright.functions.dates import label_of_month_index, year_month
from tillwright.functions.numeric import divide_or_zero, round_ratio, safe_divide
from tillwright.operators.measures import evaluate_measures
from tillwright.operators.reports import pareto_of, rfm_segment_distribution
from tillwright.operators.star import Star
from tillwright.operators.totals import MONEY, attach_scalars, sales_totals
from tillwright.operators.views import (
    cohort_retention, dated_fact, fact_day, fact_month_index, rfm_scores,
)


def _fact_year_month(date_key: str = "date_key"):
    return label_of_month_index(fact_month_index(date_key))


def executive_kpis(star: Star) -> DataFrame:
    """One row of headline tiles over all sales: revenue, orders, customers, order value.

    A NULL invoice counts as one more order; with no sales every tile is
    NULL except the order value, which is 0.
    """
    t = star.fact_sales.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("line_total").cast(MONEY).alias("total_revenue"),
        (F.count_distinct("invoice_no") + F.max(F.col("invoice_no").isNull().cast("int")))
        .alias("_orders"),
        F.count_distinct("customer_key").alias("_customers"),
    )
    some = F.col("_rows") > 0
    return t.select(
        "total_revenue",
        F.when(some, F.col("_orders")).cast("long").alias("total_orders"),
        F.when(some, F.col("_customers")).cast("long").alias("unique_customers"),
        F.coalesce(divide_or_zero("total_revenue", "_orders"), F.lit(0.0)).alias("average_order_value"),
    )


def revenue_yoy_trend(star: Star) -> DataFrame:
    """Months with sales: revenue beside the same month a year earlier, with growth."""
    m = evaluate_measures(star, ["total_revenue", "revenue_previous_year", "revenue_yoy_growth"],
                          by=["year_month"])
    return m.where(F.col("total_revenue").isNotNull()).select(
        "year_month", F.col("total_revenue").alias("revenue"), "revenue_previous_year",
        "revenue_yoy_growth")


def revenue_by_quarter(star: Star) -> DataFrame:
    """Revenue per calendar quarter with sales."""
    return dated_fact(star, ("year_quarter",)).groupBy("year_quarter").agg(
        F.sum("line_total").cast(MONEY).alias("revenue"))


def segment_actions(rfm: DataFrame, actions: DataFrame) -> DataFrame:
    """Segment profiles with the recommended action for each segment (NULL if none)."""
    texts = actions.select(F.col("segment").alias("rfm_segment"), "action")
    return rfm_segment_distribution(rfm).join(texts, "rfm_segment", "left").select(
        "rfm_segment", "customer_count", "pct_of_customers", "avg_recency_days", "avg_frequency",
        "avg_monetary", "action")


def revenue_concentration(star: Star, home: str = "United Kingdom") -> DataFrame:
    """Home market against all other countries: revenue, customers and revenue share.

    Sales without a country count as other countries; a customer buying
    in both markets counts in both.
    """
    geo = star.dim_geography.select("geography_key", "country")
    market = F.when(F.upper(F.col("country")) == home.upper(), F.lit(home)).otherwise(
        F.lit("Other countries"))
    per_market = star.fact_sales.join(geo, "geography_key", "left").groupBy(
        market.alias("market")).agg(
        F.sum("line_total").cast(MONEY).alias("total_revenue"),
        F.count_distinct("customer_key").alias("unique_customers"),
    )
    total = per_market.agg(F.sum("total_revenue").alias("_all"))
    return attach_scalars(per_market, total).select(
        "market", "total_revenue", "unique_customers",
        safe_divide("total_revenue", "_all").alias("revenue_share"))


def retention_matrix(star: Star, max_offset: int = 12) -> DataFrame:
    """Cohort-by-offset retention grid for offsets 0..max_offset.

    An offset without active customers is 0 while its month is within
    the data, NULL once it lies after the month of the last sale.
    """
    ret = cohort_retention(star)
    offsets = list(range(max_offset + 1))
    grid = ret.groupBy("cohort_month", "cohort_size").pivot("months_since_signup", offsets).agg(
        F.first("retention_rate"))
    last = star.fact_sales.agg(F.max(fact_month_index()).alias("_last_idx"))
    grid = attach_scalars(grid, last)
    cohort_idx = (F.substring("cohort_month", 1, 4).cast("int") * 12
                  + F.substring("cohort_month", 6, 2).cast("int") - 1)
    cols = []
    for k in offsets:
        within = cohort_idx + k <= F.col("_last_idx")
        cols.append(F.when(F.col(str(k)).isNotNull(), F.col(str(k)))
                    .when(within, F.lit(0.0)).cast("double").alias(f"m{k}"))
    return grid.select("cohort_month", "cohort_size", *cols)


def _cohorts(star: Star) -> DataFrame:
    return star.dim_customer.select("customer_key", year_month("first_purchase_date").alias("cohort_month"))


def cohort_size_trend(star: Star) -> DataFrame:
    """First-time customers per month; every customer counts once ever."""
    return _cohorts(star).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("first_time_customers"))


def cohort_lifetime_value(star: Star) -> DataFrame:
    """Per first-purchase month: customers, their revenue to date and revenue per customer.

    The fact is reduced to one row per customer before meeting the
    customer dimension.
    """
    spend = star.fact_sales.groupBy("customer_key").agg(F.sum("line_total").alias("_rev"))
    per = _cohorts(star).join(spend, "customer_key", "left").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
    )
    return per.withColumn("revenue_per_customer", safe_divide("revenue", "cohort_size"))


def country_monthly_revenue(star: Star) -> DataFrame:
    """Per (country of sale, month) with sales: revenue, orders, customers and units.

    Sales without a country form their own rows under a NULL country.
    """
    geo = star.dim_geography.select("geography_key", "country")
    f = star.fact_sales.join(geo, "geography_key", "left").withColumn(
        "year_month", _fact_year_month())
    t = sales_totals(f, ["country", "year_month"])
    return t.select("country", "year_month", "revenue", F.col("orders").alias("total_orders"),
                    F.col("customers").alias("unique_customers"), F.col("units").alias("units"))


def product_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Per (clean stock code, month) with sales: revenue, units and orders."""
    return sales.groupBy("stock_code", year_month("invoice_date").alias("year_month")).agg(
        F.sum("line_total").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_no").alias("orders"),
    )


def customer_monthly_activity(sales: DataFrame) -> DataFrame:
    """Per (customer, month of activity): orders, spend and whether it is the first month.

    The first-month window is partitioned by customer over monthly rows,
    so each partition holds at most one row per calendar month.
    """
    per = sales.groupBy("customer_id", year_month("invoice_date").alias("year_month")).agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("line_total").cast(MONEY).alias("revenue"),
    )
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    return per.withColumn("first_month", F.col("year_month") == first)


def rfm_segment_migration(star: Star, rules: DataFrame, as_of_1: str = "2010-12-09",
                          as_of_2: str = "2011-12-09") -> DataFrame:
    """Each customer's RFM segment at two dates (each including its whole day)."""
    def key(d: str) -> int:
        return int(d.replace("-", ""))

    before = rfm_scores(star, rules, key(as_of_1)).select(
        "customer_id", F.col("rfm_segment").alias("segment_before"))
    after = rfm_scores(star, rules, key(as_of_2)).select(
        "customer_id", F.col("rfm_segment").alias("segment_after"))
    return after.join(before, "customer_id", "left").select(
        "customer_id", "segment_before", "segment_after")


def segment_transition_matrix(migration: DataFrame) -> DataFrame:
    """Customers per (segment at the first date, segment at the second date).

    ``segment_before`` is NULL for customers who had not bought yet; the
    share is of the customers in the same starting segment.
    """
    cells = migration.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"))
    starting = cells.groupBy(F.col("segment_before").alias("_start")).agg(
        F.sum("customers").alias("_from"))
    joined = cells.join(F.broadcast(starting), F.col("segment_before").eqNullSafe(F.col("_start")))
    return joined.select("segment_before", "segment_after", "customers",
                         (F.col("customers") / F.col("_from")).alias("share_of_starting_segment"))


def top_products_by_month(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` best products by revenue in every month (ties by product key).

    The ranking window is partitioned by month over per-product monthly
    totals, and Spark keeps only the top ``n`` per month as it goes.
    """
    f = star.fact_sales.where(F.col("product_key").isNotNull())
    per = f.groupBy(fact_month_index().alias("_m"), "product_key").agg(
        F.sum("line_total").cast(MONEY).alias("revenue"))
    w = Window.partitionBy("_m").orderBy(F.desc("revenue"), "product_key")
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    prod = star.dim_product.select("product_key", "stock_code", "description")
    return top.join(prod, "product_key", "left").select(
        label_of_month_index("_m").alias("year_month"), F.col("rank").cast("int"), "product_key",
        "stock_code", "description", "revenue")


def segment_country_mix(rfm: DataFrame) -> DataFrame:
    """Customers and spend of each RFM segment per customer country."""
    return rfm.groupBy("rfm_segment", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(DecimalType(38, 2)).alias("monetary"))


def new_vs_returning_revenue(star: Star) -> DataFrame:
    """Each month's revenue split between first-month customers and returning ones.

    The fact is first reduced to (customer, month) revenue; a customer is
    wholly new or wholly returning in a month, so plain counts of those
    rows are distinct-customer counts.
    """
    per = star.fact_sales.groupBy("customer_key", fact_month_index().alias("_m")).agg(
        F.sum("line_total").alias("_rev"))
    cohort = star.dim_customer.select(
        "customer_key",
        (F.year("first_purchase_date") * 12 + F.month("first_purchase_date") - 1).alias("_c"))
    tagged = per.join(cohort, "customer_key", "left").withColumn("_new", F.col("_m") == F.col("_c"))
    new = F.coalesce(F.col("_new"), F.lit(False))
    return tagged.groupBy("_m").agg(
        F.coalesce(F.sum(F.when(new, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~new, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("returning_revenue"),
        F.count_if(new).alias("new_customers_count"),
        F.count_if(~new).alias("returning_customers_count"),
    ).select(label_of_month_index("_m").alias("year_month"), "new_revenue", "returning_revenue",
             "new_customers_count", "returning_customers_count")


MONTHLY_KPIS = ("total_revenue", "total_orders", "unique_customers", "total_units_sold",
                "average_order_value", "average_unit_price", "repeat_purchase_rate",
                "customer_lifetime_value")


def monthly_kpis(star: Star) -> DataFrame:
    """The monthly KPI grid for every calendar month, each column as its own measure."""
    return evaluate_measures(star, list(MONTHLY_KPIS), by=["year_month"])


def product_pareto_by_country(star: Star, threshold: int = 80) -> DataFrame:
    """Per country of sale: products making up ``threshold`` percent of its revenue.

    Products are ranked inside each country by a window partitioned by
    country over per-(country, product) totals, so a partition holds at
    most one row per product.
    """
    f = star.fact_sales.where(F.col("geography_key").isNotNull())
    per = f.where(F.col("product_key").isNotNull()).groupBy("geography_key", "product_key").agg(
        F.sum("line_total").alias("_rev"))
    w = Window.partitionBy("geography_key").orderBy(F.desc("_rev"), "product_key")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per.withColumns({
        "_cum": F.sum("_rev").over(running),
        "_grand": F.sum("_rev").over(Window.partitionBy("geography_key")),
    })
    shares = ranked.withColumn("cumulative_revenue_pct", round_ratio(
        F.col("_cum"), F.col("_grand"), 2, factor=100, num_scale=2, den_scale=2))
    counts = pareto_of(shares, threshold, by=("geography_key",))
    countries = f.select("geography_key").distinct()
    geo = star.dim_geography.select("geography_key", "country")
    out = countries.join(counts, "geography_key", "left").join(geo, "geography_key")
    return out.select(
        "country",
        F.coalesce("products_for_80pct", F.lit(0)).cast("long").alias("products_for_80pct"),
        F.coalesce("total_products", F.lit(0)).cast("long").alias("total_products"),
        "pct_of_products")


def lapsed_customers(star: Star, factor: float = 3.0, min_purchase_days: int = 3) -> DataFrame:
    """Customers overdue against their own buying rhythm, for win-back lists.

    A customer's rhythm is the median number of days between consecutive
    days on which they bought (exact, the mean of the two middle gaps for
    an even count).  Days since the last purchase are counted to the
    latest sale day in the data, as recency is.  A customer is listed
    when that exceeds ``factor`` times the median gap; only customers
    with at least ``min_purchase_days`` purchase days (so at least two
    gaps) are assessed.

    Lines are first reduced to distinct (customer, day) pairs, combined
    map-side, so the per-customer gap window holds at most one row per
    calendar day however many lines a customer has.
    """
    days = star.fact_sales.select("customer_key", "date_key").distinct()
    latest = days.agg(F.max("date_key").alias("_latest_key"))
    w = Window.partitionBy("customer_key").orderBy("date_key")
    gaps = days.withColumn("_day", fact_day()).withColumn(
        "_gap", F.datediff("_day", F.lag("_day").over(w)))
    rhythm = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.max("_day").alias("last_purchase_day"),
        F.median("_gap").cast("double").alias("median_gap_days"),
    ).where(F.col("purchase_days") >= min_purchase_days)
    assessed = attach_scalars(rhythm, latest).withColumn(
        "days_since_last", F.datediff(fact_day("_latest_key"), "last_purchase_day"))
    lapsed = assessed.where(F.col("days_since_last") > F.lit(factor) * F.col("median_gap_days"))
    customers = star.dim_customer.select("customer_key", "customer_id", "country")
    return lapsed.join(customers, "customer_key").select(
        "customer_key", "customer_id", "country",
        F.col("purchase_days").cast("long").alias("purchase_days"),
        "last_purchase_day", "median_gap_days",
        F.col("days_since_last").cast("int").alias("days_since_last"),
        (F.col("days_since_last") / F.col("median_gap_days")).alias("overdue_ratio"),
    )


def revenue_growth_drivers(sales: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Each product's part in the revenue change between two periods, split into price and volume.

    Periods are (first, last) months as 'yyyy-MM'.  ``price_effect`` is what
    the later units brought beyond their price in the earlier period;
    everything else, and the whole change of new and dropped products, is
    ``volume_effect``.
    """
    month = year_month("invoice_date")
    periods = {"before": month.between(*before), "after": month.between(*after)}
    lines = sales.where(periods["before"] | periods["after"])
    sums = [F.coalesce(F.sum(F.when(during, F.col(column))), F.lit(0)).cast(kind).alias(f"{name}_{period}")
            for name, column, kind in (("revenue", "line_total", MONEY), ("units", "quantity", "long"))
            for period, during in periods.items()]
    products = lines.groupBy("stock_code").agg(*sums)
    rb, ra, ub, ua = (F.col(c) for c in ("revenue_before", "revenue_after", "units_before", "units_after"))
    price = F.when((ub > 0) & (ua > 0), round_ratio(
        ra.cast("decimal(25,2)") * ub - rb.cast("decimal(25,2)") * ua, ub, 2, num_scale=2)).otherwise(F.lit(0))
    total = lines.agg(F.sum(F.when(periods["before"], F.col("line_total"))).cast("double").alias("_total"))
    return attach_scalars(products, total).withColumns(
        {"revenue_change": (ra - rb).cast(MONEY), "price_effect": price.cast(MONEY)}).select(
        "stock_code", "revenue_before", "revenue_after", "units_before", "units_after", "revenue_change", "price_effect",
        (F.col("revenue_change") - F.col("price_effect")).cast(MONEY).alias("volume_effect"),
        safe_divide("revenue_change", "_total").alias("growth_contribution"))
