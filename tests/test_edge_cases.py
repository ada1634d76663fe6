"""Single rules on small invented rows (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwright.functions.numeric import ntile_of_rank, round_ratio
from tillwright.operators import cleaning, reports, views
from tillwright.operators.ordering import number_rows
from tillwright.operators.star import build_star, dim_date
from tillwright.sources.staging import STAGING_SCHEMA
from tests_support_rules import RULE_SCHEMA, RULES


def staging_of(spark, rows):
    return spark.createDataFrame([r + ("retail_20101201_000.csv",) for r in rows], STAGING_SCHEMA)


def test_identifier_cleanup_and_parsing(spark):
    rows = [
        ("c1", "a1", "Mug", "1", "2010-12-01 08:26:00", "1.00", "12345", "France"),
        ("2", "A1 ", "Mug", "1", "2010-12-01 08:26:00", "1.00", "123456789012", "France "),
        ("3", "A1", "Mug", "1", "2010-12-01 08:26:00", "1.00", "   ", "France"),
        ("4", "A1", "Mug", "2.5", "2010-12-01 08:26:00", "1.00", "12345", "France"),
        ("5", "A1", "Mug", "2", "12/1/2010 8:26", "0.005", "12345", "France"),
        ("6", "A1", "Mug", "1", "2010-02-30 08:26:00", "1.00", "12345", "France"),
        ("7", "A1", "Mug", "1", "2010-12-01 08:26:00", "1e3", "12345", "France"),
        ("8", "A1", "Mug", "1", "2010-12-01 08:26:00", "2,50", "12345", "France"),
        ("9", "A1", "Mug", "1", "2010-12-01 08:26:00", "1.655", "12345", "France"),
    ]
    clean = {r.invoice_no: r for r in cleaning.clean_transactions(staging_of(spark, rows)).collect()}
    assert set(clean) == {"C1", "2", "5", "9"}
    assert clean["C1"].is_cancellation == 1 and clean["C1"].stock_code == "A1"
    assert clean["2"].stock_code == "A1" and clean["2"].customer_id == "1234567890"
    assert clean["2"].country == "France"
    assert clean["5"].unit_price == Decimal("0.01")
    assert clean["5"].invoice_date == dt.datetime(2010, 12, 1, 8, 26)
    assert clean["9"].unit_price == Decimal("1.66") and clean["9"].line_total == Decimal("1.66")


def test_repeats_and_null_invoice(spark):
    rows = [
        ("1", "A1", "Mug", "1", "2010-12-01 08:26:00", "1.00", "12345", "France"),
        ("1", "A1", "Mug", "1", "2010-12-01 08:26:00", "1.00", "12345", "France"),
        ("2", "A1", "Mug", "-3", "2010-12-02 08:26:00", "1.00", "12345", "France"),
        (None, "A1", "Mug", "1", "2010-12-03 08:26:00", "1.00", "12345", "France"),
    ]
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    star = build_star(spark, staging_of(spark, rows), regions)
    assert star.fact_sales.count() == 4
    assert star.fact_sales.where(F.col("invoice_no").isNull()).count() == 1
    month = views.revenue_monthly(star).collect()
    assert month[0].total_orders == 2
    keys = sorted(r.sales_key for r in star.fact_sales.collect())
    assert keys == [1, 2, 3, 4]


def test_calendar(spark):
    cal = dim_date(spark, "2009-01-01", "2012-12-31")
    assert cal.count() == 1461
    day = cal.where(F.col("full_date") == dt.date(2011, 1, 2)).collect()[0]
    assert (day.day_of_week, day.day_of_week_num, day.week_of_year, day.is_weekend) == (
        "Sunday", 1, 2, True)
    assert day.year_quarter == "2011-Q1" and day.month_name == "January"


def test_description_tie_takes_smallest(spark):
    rows = [("1", "A1", "ZEBRA MUG", "1", "2010-12-01 08:26:00", "1.00", "1", "France"),
            ("2", "A1", "apple mug", "1", "2010-12-01 08:26:00", "3.00", "1", "France")]
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    star = build_star(spark, staging_of(spark, rows), regions)
    prod = star.dim_product.collect()[0]
    assert prod.description == "apple mug" and prod.avg_unit_price == Decimal("3.00")


def test_ntile_formula_equals_spark(spark):
    for n in range(1, 61):
        df = spark.range(n).withColumn("i", F.col("id") + 1)
        got = df.select(ntile_of_rank("i", F.lit(n)).alias("a"),
                        F.ntile(5).over(Window.orderBy("id")).alias("b")).collect()
        assert all(r.a == r.b for r in got), n


def test_seven_equal_customers_score_by_key(spark):
    df = spark.createDataFrame([(k, 3) for k in range(1, 8)], "customer_key long, v int")
    scored = number_rows(df, [F.col("v").asc(), F.col("customer_key").asc()], "_r", total="_n")
    tiles = [r.t for r in scored.select("customer_key", ntile_of_rank("_r", "_n").alias("t"))
             .orderBy("customer_key").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_number_rows_matches_window(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 50), rng.choice(["a", "b", None]), rng.randint(1, 10) / 4) for _ in range(3000)]
    df = spark.createDataFrame(data, "k int, s string, v double").repartition(7)
    order = [F.col("k").asc(), F.col("s").asc_nulls_first(), F.col("v").desc()]
    ours = number_rows(df, order, "rn", running=[("v", "run")], partitions=5)
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    got = ours.collect()
    assert sorted(r.rn for r in got) == list(range(1, 3001))
    def key(r):
        return (r.k, "" if r.s is None else "~" + r.s, -r.v)

    by_rank = sorted(ours.collect(), key=lambda r: r.rn)
    assert [key(r) for r in by_rank] == sorted(key(r) for r in by_rank)
    total = 0.0
    for r in by_rank:
        total += r.v
        assert r.run == pytest.approx(total)
    expected = [key(r) for r in sorted(ref.collect(), key=lambda r: r.rn)]
    assert [key(r) for r in by_rank] == expected


def test_exact_share_rounding(spark):
    df = spark.createDataFrame([(Decimal("123449.96"), Decimal("1000000.00")),
                                (Decimal("-2.50"), Decimal("4.00")), (Decimal("1.00"), Decimal("0.00"))],
                               "a decimal(31,2), b decimal(31,2)")
    got = [r.p for r in df.select(round_ratio(F.col("a"), F.col("b"), 2, factor=100, num_scale=2,
                                              den_scale=2, precision=5).alias("p")).collect()]
    assert got == [Decimal("12.34"), Decimal("-62.50"), None]


def test_segment_cells_cover_every_triple(spark):
    cells = views.segment_cells(spark.createDataFrame(RULES, RULE_SCHEMA))
    counts = {r.rfm_segment: r.n for r in cells.groupBy("rfm_segment").agg(F.count("*").alias("n")).collect()}
    assert counts == {"Champions": 8, "Loyal": 19, "New Customers": 20, "Potential Loyalists": 17,
                      "Needs Attention": 16, "At Risk": 9, "Lost": 16, "Other": 20}


def test_integer_mean_truncates(spark):
    rfm = spark.createDataFrame([("S", 3, 1, Decimal("1.00")), ("S", 4, 2, Decimal("2.00"))],
                                "rfm_segment string, recency_days int, frequency long, monetary decimal(31,2)")
    row = reports.rfm_segment_distribution(rfm).collect()[0]
    assert (row.avg_frequency, row.avg_recency_days, row.avg_monetary) == (1, 3, Decimal("1.50"))


def test_empty_staging_gives_empty_tables(spark):
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    regions = spark.createDataFrame([("France", "Europe")], "country string, region string")
    star = build_star(spark, empty, regions, "2010-01-01", "2010-12-31")
    assert star.fact_sales.count() == 0 and star.dim_date.count() == 365
    assert views.revenue_monthly(star).count() == 0
    assert views.product_performance(star).count() == 0
