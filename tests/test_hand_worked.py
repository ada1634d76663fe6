"""Thirteen invented export lines whose results were worked out by hand.

All rows below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwright.operators import cleaning, measures, reports, views
from tillwright.operators.star import build_star
from tillwright.sources.staging import STAGING_SCHEMA
from tests_support_rules import RULE_SCHEMA, RULES

LINES = [
    ("1001", "A1", "MUG", "10", "2010-01-31 09:00:00", "2.00", "1", "United Kingdom"),
    ("1001", "B2", "LAMP", "1", "2010-01-31 09:00:00", "50.00", "1", "United Kingdom"),
    ("1002", "A1", "MUG", "5", "2010-02-01 10:00:00", "3.00", "1", "France"),
    ("1003", "A1", "MUG, RED", "2", "2010-01-15 11:00:00", "5.00", "2", "Australia"),
    ("1004", "B2", "LAMP", "2", "2010-04-10 12:00:00", "50.00", "2", "Australia"),
    ("1005", "Z9", None, "1", "2010-04-11 13:00:00", "5.00", "3", "USA"),
    ("C1006", "A1", "MUG", "-1", "2010-04-12 09:00:00", "2.00", "4", "Japan"),
    ("1007", "A1", "MUG", "1", "2010-04-12 09:00:00", "2.00", None, "United Kingdom"),
    ("1008", "A1", "MUG", "1", "2010-04-12 09:00:00", "0.001", None, "United Kingdom"),
    ("1009", "A1", "MUG", "1", "2010-04-12 09:00:00", "-1.00", None, "United Kingdom"),
    ("1010", "A1", "MUG", "n/a", "2010-04-12 09:00:00", "2.00", "1", "United Kingdom"),
    ("1011", "A1", "MUG", "1", "not a date", "2.00", "1", "United Kingdom"),
    ("1012", "A1", "MUG", "1", "2010-04-12 09:00:00", "free", "1", "United Kingdom"),
]
REGIONS = [("United Kingdom", "United Kingdom"), ("France", "Europe"), ("USA", "Americas"),
           ("Japan", "Rest of World")]


@pytest.fixture(scope="module")
def staging(spark):
    return spark.createDataFrame([r + ("retail_20100131_000.csv",) for r in LINES], STAGING_SCHEMA)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


@pytest.fixture(scope="module")
def star(spark, staging):
    regions = spark.createDataFrame(REGIONS, "country string, region string")
    return build_star(spark, staging, regions)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_profile_and_reconciliation(staging):
    assert one(cleaning.staging_profile(staging)) == {
        "total_rows": 13, "missing_customer_id": 3, "cancellations": 1,
        "zero_or_negative_price": 2, "negative_quantity": 1}
    assert one(cleaning.cleaning_reconciliation(staging)) == {
        "original_rows": 13, "clean_rows": 7, "removed_rows": 6}
    reasons = {r[0]: r[1] for r in cleaning.removal_reasons(staging).collect()}
    assert reasons == {"Missing Customer ID": 3, "Zero or negative price": 2,
                       "Unparseable quantity": 1, "Unparseable date": 1}


def test_rejected_plus_clean_is_everything(staging):
    rejected = cleaning.rejected_lines(staging)
    assert rejected.count() + cleaning.clean_transactions(staging).count() == staging.count()
    assert rejected.where(~(F.col("missing_customer") | F.col("bad_price") | F.col("bad_quantity")
                            | F.col("bad_date"))).count() == 0


def test_dimensions(star):
    customers = {r.customer_id: r.country for r in star.dim_customer.collect()}
    assert customers == {"1": "France", "2": "Australia", "3": "USA"}
    products = {r.stock_code: (r.description, r.avg_unit_price) for r in star.dim_product.collect()}
    assert products == {"A1": ("MUG", Decimal("2.50")), "B2": ("LAMP", Decimal("50.00"))}
    geo = [(r.geography_key, r.country, r.region)
           for r in star.dim_geography.orderBy("geography_key").collect()]
    assert geo == [(1, "Australia", "Other"), (2, "France", "Europe"), (3, "Japan", "Rest of World"),
                   (4, "United Kingdom", "United Kingdom"), (5, "USA", "Americas")]


def test_overall_and_fact_totals(star):
    stats = one(reports.overall_stats(star.clean))
    assert (stats["total_rows"], stats["total_orders"], stats["unique_customers"],
            stats["unique_products"], stats["unique_countries"], stats["total_revenue"]) == (
        7, 6, 4, 3, 5, Decimal("198.00"))
    summary = one(reports.fact_summary(star))
    assert summary == {"total_rows": 6, "total_orders": 5, "total_customers": 3,
                       "total_revenue": Decimal("200.00"), "min_date": 20100115, "max_date": 20100411}


def test_monthly_view(star):
    rows = [(r.year_month, r.revenue, r.mom_growth_pct)
            for r in views.revenue_monthly(star).orderBy("year_month").collect()]
    assert rows == [("2010-01", Decimal("80.00"), None), ("2010-02", Decimal("15.00"), -81.25),
                    ("2010-04", Decimal("105.00"), 600.0)]


def test_product_view_and_pareto(star):
    perf = views.product_performance(star)
    rows = {r.stock_code: (r.total_revenue, r.revenue_share_pct, r.revenue_rank)
            for r in perf.collect()}
    assert rows == {"B2": (Decimal("150.00"), Decimal("76.92"), 1),
                    "A1": (Decimal("45.00"), Decimal("23.08"), 2)}
    assert one(perf.agg(F.max("grand_total_revenue").alias("g")))["g"] == Decimal("195.00")
    assert one(reports.pareto_summary(perf)) == {
        "products_for_80pct": 1, "total_products": 2, "pct_of_products": Decimal("50.0")}


def test_rfm(star, rules):
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.rfm_combined, r.rfm_segment)
           for r in views.rfm_scores(star, rules).collect()}
    assert got == {"1": (69, 2, Decimal("85.00"), "122", "Lost"),
                   "2": (1, 2, Decimal("110.00"), "233", "Needs Attention"),
                   "3": (0, 1, Decimal("5.00"), "311", "Other")}


def test_cohorts_and_geography(star):
    ret = {(r.cohort_month, r.months_since_signup): (r.cohort_size, r.retention_rate)
           for r in views.cohort_retention(star).collect()}
    assert ret == {("2010-01", 0): (2, 1.0), ("2010-01", 1): (2, 0.5), ("2010-01", 3): (2, 0.5),
                   ("2010-04", 0): (1, 1.0)}
    shares = {r.country: r.revenue_share_pct for r in views.geographic_sales(star).collect()}
    assert shares == {"Australia": Decimal("55.00"), "United Kingdom": Decimal("35.00"),
                      "France": Decimal("7.50"), "USA": Decimal("2.50")}


def test_whole_context_measures(star):
    m = one(measures.evaluate_measures(
        star, ["total_units_sold", "average_order_value", "average_unit_price",
               "repeat_purchase_rate", "customer_lifetime_value"]))
    assert m["total_units_sold"] == 21
    assert m["average_order_value"] == pytest.approx(40.0)
    assert m["average_unit_price"] == pytest.approx(200 / 21)
    assert m["repeat_purchase_rate"] == pytest.approx(2 / 3)
    assert m["customer_lifetime_value"] == pytest.approx(200 / 3)


def test_time_measures(star):
    grid = measures.evaluate_measures(
        star, ["revenue_mom_growth", "revenue_running_total", "new_customers"], by=["year_month"])
    rows = {r.year_month: (r.revenue_mom_growth, r.revenue_running_total, r.new_customers)
            for r in grid.where(F.col("year_month").between("2010-01", "2010-04")).collect()}
    assert rows == {"2010-01": (0.0, Decimal("80.00"), 2), "2010-02": (-0.8125, Decimal("95.00"), None),
                    "2010-03": (-1.0, Decimal("95.00"), None), "2010-04": (0.0, Decimal("200.00"), 1)}
    assert grid.count() == 48


def test_filters(star, rules):
    rfm = views.rfm_scores(star, rules)
    only_uk = {"dim_geography": F.col("country") == "United Kingdom"}
    share = measures.evaluate_measures(star, ["revenue_pct_of_grand_total"], by=["region"],
                                       where=only_uk)
    assert one(share)["revenue_pct_of_grand_total"] == pytest.approx(70 / 200)
    seg = measures.evaluate_measures(star, ["segment_revenue_share"], by=["rfm_segment"],
                                     where=only_uk, rfm=rfm)
    assert sum(r.segment_revenue_share or 0.0 for r in seg.collect()) == pytest.approx(1.0)
    quarter = measures.evaluate_measures(star, ["revenue_previous_month"], by=["year_quarter"])
    q2 = one(quarter.where(F.col("year_quarter") == "2010-Q2"))
    assert q2["revenue_previous_month"] == Decimal("105.00")
