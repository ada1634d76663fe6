"""Runnable jobs: each takes a session and the folder holding the input
tables (``retail_lines``, ``country_regions``, ``segment_rules``,
``segment_actions`` as Parquet) and returns a DataFrame.

The warehouse (clean table, dimensions, fact) is built once per session
and input folder, below the session's shared folder, and every job that
needs it reads the stored tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import (
    approx, baskets, cleaning, customers, dashboard, matrix, measures, quality, recommendations, reports, returns,
    timeseries, views,
)
from tillwright.operators import star as star_ops
from tillwright.operators.star import Star
from tillwright.plans import deliveries, refresh
from tillwright.plans import warehouse as warehouse_jobs
from tillwright.sources import sinks
from tillwright.sources.sinks import new_folder, overwrite_table
from tillwright.sources.staging import read_staging_table

_BUILT: dict[tuple[str, str], str] = {}
_LOCK = threading.RLock()


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines of ``data_dir``."""
    return read_staging_table(spark, f"{data_dir}/retail_lines.parquet")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-to-region table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/country_regions.parquet")


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment rules of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/segment_rules.parquet")


def segment_action_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended action per segment of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/segment_actions.parquet")


def _key(spark: SparkSession, data_dir: str, kind: str = "") -> tuple[str, str]:
    return spark.sparkContext.applicationId, kind + str(data_dir).rstrip("/")


def _rebuild(spark: SparkSession, data_dir: str) -> Star:
    """Build the warehouse anew and let all later jobs read it; frames made before keep theirs."""
    path = new_folder(spark, "warehouse")
    star = warehouse_jobs.build_warehouse(spark, staging(spark, data_dir), regions(spark, data_dir), path)
    with _LOCK:
        _BUILT[_key(spark, data_dir)] = path
        _BUILT.pop(_key(spark, data_dir, "rfm:"), None)
    return star


def warehouse_path(spark: SparkSession, data_dir: str) -> str:
    """Where this session's warehouse for ``data_dir`` lives, building it on first use."""
    with _LOCK:
        if _key(spark, data_dir) not in _BUILT:
            _rebuild(spark, data_dir)
        return _BUILT[_key(spark, data_dir)]


def warehouse(spark: SparkSession, data_dir: str) -> Star:
    """The stored star for ``data_dir``."""
    return warehouse_jobs.open_warehouse(spark, warehouse_path(spark, data_dir))


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every customer with sales, before any scoring."""
    star = warehouse(spark, data_dir)
    return views.with_recency(views.customer_rfm(star.fact_sales)).join(
        star.dim_customer.select("customer_key", "customer_id", "country"), "customer_key")


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored RFM snapshot for ``data_dir``, written on first use in this session."""
    key = _key(spark, data_dir, "rfm:")
    with _LOCK:
        if key not in _BUILT:
            refresh_rfm(spark, data_dir)
        return spark.read.parquet(_BUILT[key]).select(*views.RFM_COLUMNS)


# ------------------------------------------------------------ batch warehouse

def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job, replacing the tables other jobs read; one row per written table."""
    return warehouse_jobs.table_row_counts(_rebuild(spark, data_dir))


def load_warehouse_increment(spark: SparkSession, data_dir: str, second_from: str = "retail_20110601") -> DataFrame:
    """Load the export files in two deliveries and return the sales with the keys they then have."""
    lines, countries = staging(spark, data_dir), regions(spark, data_dir)
    path = new_folder(spark, "deliveries")
    deliveries.load_delivery(spark, lines.where(F.col("source_file") < second_from), countries, path)
    loaded = deliveries.load_delivery(spark, lines, countries, path)
    return loaded.star().fact_sales.drop("sales_key", "is_cancellation")


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact partitioned by month and day, so that date filters open only matching files."""
    fact = warehouse(spark, data_dir).fact_sales.select(*star_ops.FACT_COLUMNS)
    return sinks.write_fact_layout(fact, sinks.new_folder(spark, "fact_by_day"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five views in this session; row count of each through SQL."""
    return warehouse_jobs.register_views(warehouse(spark, data_dir), segment_rules(spark, data_dir))


def refresh_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the RFM snapshot other jobs read and return the segment profile."""
    path = new_folder(spark, "rfm_scores")
    scores = views.rfm_scores(warehouse(spark, data_dir), segment_rules(spark, data_dir))
    profile = warehouse_jobs.refresh_rfm(scores, path)
    with _LOCK:
        _BUILT[_key(spark, data_dir, "rfm:")] = path
    return profile


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean lines."""
    return warehouse(spark, data_dir).clean


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored calendar dimension."""
    return warehouse(spark, data_dir).dim_date


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer dimension."""
    return warehouse(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product dimension."""
    return warehouse(spark, data_dir).dim_product


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored geography dimension."""
    return warehouse(spark, data_dir).dim_geography


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales fact."""
    return warehouse(spark, data_dir).fact_sales.select(*star_ops.FACT_COLUMNS)


# ------------------------------------------------------------ raw-feed checks

def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging_preview(staging(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging_profile(staging(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_reconciliation(staging(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(staging(spark, data_dir))


def removal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.removal_reasons(staging(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines cleaning drops to a quarantine table and return it."""
    path = f"{warehouse_path(spark, data_dir)}/rejected_lines"
    return overwrite_table(cleaning.rejected_lines(staging(spark, data_dir)), path)


def landing_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_file_profile(staging(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(staging(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_country_conflicts(warehouse(spark, data_dir).sales)


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_variants(warehouse(spark, data_dir).sales)


def cancellation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cancellation_totals(warehouse(spark, data_dir).clean)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_range(warehouse(spark, data_dir).clean)


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_keys(warehouse(spark, data_dir))


# ------------------------------------------------------------ views

def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.revenue_monthly(warehouse(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.product_performance(warehouse(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rfm_scores(warehouse(spark, data_dir), segment_rules(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.cohort_retention(warehouse(spark, data_dir))


def geographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.geographic_sales(warehouse(spark, data_dir))


# ------------------------------------------------------------ reports

def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_stats(warehouse(spark, data_dir).clean)


def cancellation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_analysis(warehouse(spark, data_dir).clean)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_sizes(warehouse(spark, data_dir))


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_summary(warehouse(spark, data_dir))


def geography_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geography_listing(warehouse(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_year(warehouse(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(warehouse(spark, data_dir), n=10)


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pareto_summary(product_performance(spark, data_dir), threshold=80)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(product_performance(spark, data_dir), n=5)


def rfm_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rfm_segment_distribution(rfm_snapshot(spark, data_dir))


def cohort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_snapshot(cohort_retention(spark, data_dir), n=10)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(revenue_monthly(spark, data_dir))


# ------------------------------------------------------------ measures

def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example report cell grid: revenue, orders, growth and repeat rate by year and
    region, for European sales of customers outside the 'Lost' segment."""
    return measures.evaluate_measures(
        warehouse(spark, data_dir),
        ["total_revenue", "total_orders", "average_order_value", "revenue_yoy_growth",
         "repeat_purchase_rate", "segment_revenue_share"],
        by=["year", "region"],
        where={"dim_geography": F.col("region") == "Europe",
               "rfm_scores": F.col("rfm_segment") != "Lost"},
        rfm=rfm_snapshot(spark, data_dir))


def _monthly(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return measures.measure_by_month(warehouse(spark, data_dir), name)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} measure for every calendar month."
    return job


total_revenue = _monthly("total_revenue")
total_orders = _monthly("total_orders")
unique_customers = _monthly("unique_customers")
total_units_sold = _monthly("total_units_sold")
average_order_value = _monthly("average_order_value")
average_unit_price = _monthly("average_unit_price")
revenue_previous_month = _monthly("revenue_previous_month")
revenue_mom_growth = _monthly("revenue_mom_growth")
revenue_previous_year = _monthly("revenue_previous_year")
revenue_yoy_growth = _monthly("revenue_yoy_growth")
revenue_running_total = _monthly("revenue_running_total")
new_customers = _monthly("new_customers")
repeat_purchase_rate = _monthly("repeat_purchase_rate")


def revenue_pct_of_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measure_by_country(warehouse(spark, data_dir), "revenue_pct_of_grand_total")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measure_by_country(warehouse(spark, data_dir), "customer_lifetime_value")


def customers_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measure_by_segment(warehouse(spark, data_dir), rfm_snapshot(spark, data_dir),
                                       "customers_in_segment")


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measure_by_segment(warehouse(spark, data_dir), rfm_snapshot(spark, data_dir),
                                       "segment_revenue_share")


# ------------------------------------------------------------ dashboard

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.executive_kpis(warehouse(spark, data_dir))


def revenue_yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_yoy_trend(warehouse(spark, data_dir))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_quarter(warehouse(spark, data_dir))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_actions(rfm_snapshot(spark, data_dir), segment_action_texts(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_concentration(warehouse(spark, data_dir), home="United Kingdom")


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.retention_matrix(warehouse(spark, data_dir), max_offset=12)


def cohort_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.cohort_size_trend(warehouse(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.cohort_lifetime_value(warehouse(spark, data_dir))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.country_monthly_revenue(warehouse(spark, data_dir))


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_monthly_revenue(warehouse(spark, data_dir).sales)


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.customer_monthly_activity(warehouse(spark, data_dir).sales)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rfm_segment_migration(warehouse(spark, data_dir), segment_rules(spark, data_dir))


def country_period_comparison(spark: SparkSession, data_dir: str, first_month: str = "2011-07",
                              last_month: str = "2011-09") -> DataFrame:
    """Each country's sales of a period beside the month and the year before, and its new customers."""
    names = ["total_revenue", "revenue_previous_month", "revenue_mom_growth", "revenue_previous_year",
             "revenue_yoy_growth", "new_customers"]
    return measures.evaluate_measures(
        warehouse(spark, data_dir), names, by=["dim_geography.country"],
        where={"dim_date": F.col("year_month").between(first_month, last_month)})


def new_customers_by_quarter_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers of every calendar quarter and year, which need not add up."""
    star = warehouse(spark, data_dir)
    quarters, years = (measures.evaluate_measures(star, ["new_customers"], by=[p]) for p in ("year_quarter", "year"))
    return quarters.toDF("period", "new_customers").union(
        years.select(F.col("year").cast("string"), "new_customers"))


def sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, customers and growth of every place and period, with totals at every level."""
    return matrix.sales_matrix(warehouse(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """What the dashboard's pages show, each built from the same stored warehouse."""
    star = warehouse(spark, data_dir)
    special = {"top_countries": lambda: reports.top_countries(star, n=5),
               "top_products": lambda: reports.top_products(product_performance(spark, data_dir), n=10)}
    plain = (executive_kpis, revenue_yoy_trend, revenue_by_quarter, product_performance, rfm_scores, segment_actions,
             geographic_sales, revenue_concentration, retention_matrix, cohort_size_trend, cohort_lifetime_value,
             revenue_forecast, seasonal_decomposition, revenue_mom_growth)
    return special | {job.__name__: functools.partial(job, spark, data_dir) for job in plain}


def refresh_dashboard(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every table of the dashboard, visible together, below ``path`` (a new folder if not given)."""
    with _LOCK:  # The warehouse is not rebuilt between two tables.
        return refresh.publish(spark, dashboard_tables(spark, data_dir), path or new_folder(spark, "dashboard"))


def segment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved from each RFM segment to each other between the two dates."""
    return dashboard.segment_transition_matrix(rfm_segment_migration(spark, data_dir))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose silence exceeds three times their median gap between purchase days."""
    return dashboard.lapsed_customers(warehouse(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers in groups found in their recency, frequency and spend."""
    return customers.customer_clusters(customer_values(spark, data_dir), k)


def repurchase_prediction(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2011, 9, 10)) -> DataFrame:
    """The chance of every customer to buy again within 90 days."""
    return customers.repurchase_prediction(warehouse(spark, data_dir).sales, as_of)


def product_recommendations(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2011, 9, 10)) -> DataFrame:
    """Ten products for every customer that they haven't bought yet and are likely to buy next."""
    return recommendations.recommend_products(warehouse(spark, data_dir).sales, as_of)


def net_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled units with the sales they reverse."""
    return returns.net_cancellations(warehouse(spark, data_dir).clean)


def remove_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines without those that a later file sent again."""
    return quality.remove_resent_lines(cleaning.clean_transactions(staging(spark, data_dir), keep=("source_file",)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least one order in a hundred holds."""
    return baskets.products_bought_together(warehouse(spark, data_dir).sales, min_support=0.01)


def product_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What orders with a product are worth beside others of the same size."""
    return baskets.product_basket_value(warehouse(spark, data_dir).sales)


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products behind the revenue change from the first to the second year, by price and by volume."""
    return dashboard.revenue_growth_drivers(
        warehouse(spark, data_dir).sales, before=("2009-12", "2010-11"), after=("2010-12", "2011-11"))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_products_by_month(warehouse(spark, data_dir), n=10)


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_country_mix(rfm_snapshot(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.new_vs_returning_revenue(warehouse(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_kpis(warehouse(spark, data_dir))


def product_pareto_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_pareto_by_country(warehouse(spark, data_dir), threshold=80)


# ------------------------------------------------------------ time series

def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.seasonal_decomposition(warehouse(spark, data_dir))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal pattern and residual of every product's monthly revenue."""
    return timeseries.product_seasonality(warehouse(spark, data_dir).sales)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.revenue_forecast(warehouse(spark, data_dir), horizon=6)


def revenue_forecast_fixed_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.revenue_forecast_fixed_smoothing(warehouse(spark, data_dir), horizon=6)


def product_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.product_revenue_forecast(warehouse(spark, data_dir).sales, horizon=6)


# ------------------------------------------------------------ approximate

def approx_unique_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(warehouse(spark, data_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(warehouse(spark, data_dir).sales)


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.rfm_scores_approx(customer_values(spark, data_dir), segment_rules(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(warehouse(spark, data_dir).sales, support=0.01)
