"""Win-back list on invented purchase histories worked out by hand.

All rows below are made up for the test.
"""

from __future__ import annotations

import pytest

from tillwright.operators.dashboard import lapsed_customers
from tillwright.operators.star import build_star
from tillwright.sources.staging import STAGING_SCHEMA


def line(invoice, day, customer, quantity="1"):
    return (invoice, "A1", "MUG", quantity, f"{day} 10:00:00", "2.00", customer, "United Kingdom")


LINES = [
    # Customer 7: every ten days, then silent for 39 days (3.9 gaps): lapsed.
    line("1", "2011-01-01", "7"), line("2", "2011-01-11", "7"),
    line("3", "2011-01-21", "7"), line("4", "2011-01-21", "7"), line("4", "2011-01-21", "7"),
    # Customer 8: gaps 10, 8, 10 and bought on the latest sale day: not lapsed.
    line("5", "2011-02-01", "8"), line("6", "2011-02-11", "8"), line("7", "2011-02-19", "8"),
    line("8", "2011-03-01", "8"),
    # A cancellation after the latest sale does not move the reference day.
    line("C9", "2011-03-05", "8", quantity="-1"),
    # Customer 9: only two purchase days, too few to assess.
    line("10", "2010-01-01", "9"), line("11", "2010-01-02", "9"),
    # Customer 10: gaps 2 and 7 (median 4.5), 50 days silent: lapsed.
    line("12", "2011-01-01", "10"), line("13", "2011-01-03", "10"), line("14", "2011-01-10", "10"),
    # Customer 11: gaps 5 and 5, silent exactly 15 days: on the line, not lapsed.
    line("15", "2011-02-04", "11"), line("16", "2011-02-09", "11"), line("17", "2011-02-14", "11"),
    # Lines without a customer are not part of anyone's history.
    line("18", "2011-01-30", None),
]


@pytest.fixture(scope="module")
def star(spark):
    staging = spark.createDataFrame([r + ("retail_20110301_000.csv",) for r in LINES],
                                    STAGING_SCHEMA)
    regions = spark.createDataFrame([("United Kingdom", "United Kingdom")],
                                    "country string, region string")
    return build_star(spark, staging, regions)


def test_lapsed_customers_by_hand(star):
    rows = {r["customer_id"]: r.asDict() for r in lapsed_customers(star).collect()}
    assert sorted(rows) == ["10", "7"]
    seven, ten = rows["7"], rows["10"]
    assert (seven["purchase_days"], seven["median_gap_days"], seven["days_since_last"]) == (3, 10.0, 39)
    assert seven["overdue_ratio"] == pytest.approx(3.9)
    assert str(seven["last_purchase_day"]) == "2011-01-21"
    assert (ten["purchase_days"], ten["median_gap_days"], ten["days_since_last"]) == (3, 4.5, 50)
    assert ten["overdue_ratio"] == pytest.approx(50 / 4.5)


def test_factor_and_minimum_days_are_parameters(star):
    looser = {r["customer_id"] for r in lapsed_customers(star, factor=2.0).collect()}
    assert looser == {"7", "10", "11"}
    two_days = {r["customer_id"] for r in lapsed_customers(star, min_purchase_days=2).collect()}
    assert "9" in two_days
