"""Measures over a few invented sales whose results were worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwright.operators import cleaning, dashboard, measures, quality
from tillwright.operators.star import build_star
from tillwright.sources.staging import STAGING_SCHEMA

SALES = [("2009-12-05", 1, "France", 10), ("2010-11-05", 2, "France", 20), ("2011-05-05", 1, "Spain", 30),
         ("2011-12-05", 1, "France", 40), ("2011-12-06", 2, "Spain", 50), ("2011-12-07", 3, "Spain", 60),
         ("2013-02-01", 3, "Spain", 90)]


def lines(spark, rows, source="retail_20091205_000.csv"):
    return spark.createDataFrame([(str(i), "A1", "MUG", "1", f"{day} 10:00:00", f"{price}.00", str(customer), country,
                                   source) for i, (day, customer, country, price) in enumerate(rows)], STAGING_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    return build_star(spark, lines(spark, SALES), regions)


def values(star, measure, by, where=None):
    return {tuple(r)[:-1]: r[measure] for r in measures.evaluate_measures(star, [measure], by=by, where=where).collect()
            if r[measure] is not None}


def test_new_customers_look_back_from_the_start_of_the_period(star):
    assert values(star, "new_customers", ["year"]) == {(2009,): 1, (2011,): 2}
    assert values(star, "new_customers", ["year_quarter"])[("2011-Q4",)] == 1
    assert values(star, "new_customers", ["year_month"])[("2011-12",)] == 2


def test_running_total_carries_through_idle_months(star):
    found = values(star, "revenue_running_total", ["year_month", "country"])
    assert found["2010-03", "France"] == 10
    assert found["2011-08", "France"] == 30
    assert found["2012-12", "Spain"] == 140
    assert ("2011-04", "Spain") not in found


def test_time_measures_of_a_chosen_period(star):
    december = {"dim_date": F.col("year_month") == "2011-12"}
    assert values(star, "revenue_previous_year", ["country"], december) == {}
    year = {"dim_date": F.col("year") == 2011}
    assert values(star, "revenue_previous_year", ["country"], year) == {("France",): Decimal(20)}
    assert values(star, "revenue_running_total", [], year) == {(): Decimal(180)}
    assert values(star, "new_customers", ["country"], year) == {("Spain",): 2, ("France",): 1}


def test_any_calendar_attributes_make_a_period(star):
    for measure in ("revenue_previous_month", "revenue_previous_year", "revenue_yoy_growth", "revenue_running_total",
                    "new_customers"):
        by_label = values(star, measure, ["year_month"])
        assert by_label and values(star, measure, ["year", "month_num"]) == {
            (int(m[:4]), int(m[5:])): v for (m,), v in by_label.items()}
        assert values(star, measure, ["year", "quarter"]) == {
            (int(q[:4]), int(q[6:])): v for (q,), v in values(star, measure, ["year_quarter"]).items()}
    assert values(star, "revenue_previous_month", ["month_name"]) == {("December",): 20, ("January",): 160, ("June",): 30}
    assert values(star, "revenue_previous_year", ["date_key"]) == {(20101205,): 10, (20111105,): 20, (20120505,): 30,
                                                                   (20121205,): 40, (20121206,): 50, (20121207,): 60}
    assert values(star, "revenue_running_total", ["full_date"])[datetime.date(2011, 12, 6),] == 150


def test_several_measures_read_the_fact_once_and_agree_with_single_ones(star):
    names = ["total_revenue", "total_orders", "revenue_mom_growth", "new_customers", "repeat_purchase_rate"]
    together = measures.evaluate_measures(star, names, by=["year_month", "country"])
    assert "line_total" in str(star.fact_sales.columns) and star.fact_sales.inputFiles()[0] not in together.inputFiles()
    for i, name in enumerate(names):
        alone = measures.evaluate_measures(star, [name], by=["year_month", "country"]).where(F.col(name).isNotNull())
        assert sorted(map(tuple, alone.collect())) == sorted(
            (*r[:2], r[2 + i]) for r in together.collect() if r[2 + i] is not None)


def test_segment_counts_repeat_over_other_attributes(star, spark):
    rfm = spark.createDataFrame([(1, "Best"), (2, "Lost"), (3, "Lost")], "customer_key long, rfm_segment string")

    def found(by):
        return sorted(map(tuple, measures.evaluate_measures(star, ["customers_in_segment"], by=by, rfm=rfm).collect()))
    assert found(["region"]) == [("Europe", 3), ("Other", 3)]
    assert found(["rfm_segment", "region"]) == [("Best", "Europe", 1), ("Best", "Other", 1), ("Lost", "Europe", 2),
                                                ("Lost", "Other", 2)]


def test_pareto_with_revenue_that_nearly_cancels(spark):
    rows = [(str(i), code, "X", quantity, "2010-01-05 10:00:00", price, "1", "France", "retail_20100105_000.csv")
            for i, (code, quantity, price) in enumerate([("A1", "1000", "50.00"), ("B2", "-1", "49999.00")])]
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    star = build_star(spark, spark.createDataFrame(rows, STAGING_SCHEMA), regions)
    assert [r.country for r in dashboard.product_pareto_by_country(star).collect()] == ["France"]


def test_odd_file_names_and_values(spark):
    staged = lines(spark, SALES[:1], "export.csv").union(lines(spark, SALES[:1]))
    assert quality.landing_file_profile(staged).count() == 2
    broken = lines(spark, SALES[:1]).withColumn("quantity", F.lit("5\n"))
    assert cleaning.clean_transactions(broken).count() == 0
    cheap = lines(spark, SALES[:1]).withColumn("price", F.lit("-100000000.00"))
    assert cleaning.staging_profile(cheap).first().zero_or_negative_price == 1
    assert dict(map(tuple, cleaning.removal_reasons(cheap).collect()))["Zero or negative price"] == 1
    assert cleaning.staging_preview(staged, 1).count() == 1
