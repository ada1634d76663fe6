"""Cleaning and data-quality operators over raw staging rows.

All of them are narrow projections, filters and one-pass aggregates: a
scan of the staging rows, no shuffle beyond a global aggregate's single
final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwright.functions.parsing import (
    clean_code, clean_text, is_blank, parse_invoice_time, parse_price, parse_price_value,
    parse_quantity, starts_with_c,
)
from tillwright.sources.staging import STAGING_COLUMNS

CLEAN_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country", "line_total", "is_cancellation")


def rule_columns() -> dict[str, Column]:
    """Parsed values and the four failure flags of the cleaning rules."""
    qty = parse_quantity("quantity")
    price = parse_price("price")
    when = parse_invoice_time("invoice_date")
    return {
        "_qty": qty,
        "_price": price,
        "_when": when,
        "missing_customer": is_blank("customer_id"),
        "bad_price": F.coalesce(price <= 0, F.lit(True)),
        "bad_quantity": qty.isNull(),
        "bad_date": when.isNull(),
    }


def passes_rules() -> Column:
    """Keep-condition over columns added by :func:`rule_columns`."""
    return ~(F.col("missing_customer") | F.col("bad_price") | F.col("bad_quantity") | F.col("bad_date"))


def _rules_hold(rules: dict[str, Column]) -> Column:
    return ~(rules["missing_customer"] | rules["bad_price"] | rules["bad_quantity"] | rules["bad_date"])


def line_total() -> Column:
    """Value of a clean line."""
    return (F.col("quantity") * F.col("unit_price")).cast(DecimalType(21, 2))


def clean_transactions(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed invoice lines: drop lines that fail a rule, derive total and cancellation flag.

    A line is kept when its quantity is a plain in-range integer, its price
    a plain decimal above 0 once rounded to cents, its time a real calendar
    time in one of the export layouts, and its customer is not blank.
    Identifiers are trimmed of trailing spaces, upper-cased and cut to
    width; description and country keep their case.  Repeated lines stay.
    ``keep`` names staging columns to carry through (e.g. ``source_file``).

    Each line is typed once into a struct together with its keep flag,
    and ``inline`` emits the struct only when the flag holds.  A plain
    filter would be pushed below the typing projection and parse every
    value twice.
    """
    rules = rule_columns()
    line = F.struct(
        clean_code("invoice", 10).alias("invoice_no"),
        clean_code("stock_code", 20).alias("stock_code"),
        clean_text("description", 255).alias("description"),
        rules["_qty"].alias("quantity"),
        rules["_when"].alias("invoice_date"),
        rules["_price"].alias("unit_price"),
        clean_code("customer_id", 10).alias("customer_id"),
        clean_text("country", 50).alias("country"),
        *[F.col(k) for k in keep],
        _rules_hold(rules).alias("_keep"),
    )
    typed = staging.select(line.alias("_line")).select(
        F.inline(F.when(F.col("_line._keep"), F.array("_line"))))
    return typed.select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
        "customer_id", "country",
        line_total().alias("line_total"),
        starts_with_c("invoice_no").cast("int").alias("is_cancellation"),
        *keep,
    )


def rejected_lines(staging: DataFrame) -> DataFrame:
    """Raw lines the cleaning drops, unchanged, with every rule they fail.

    Rejected rows and clean rows together are exactly the staging rows.
    """
    flagged = staging.withColumns(rule_columns())
    return flagged.where(~passes_rules()).select(
        *STAGING_COLUMNS, "missing_customer", "bad_price", "bad_quantity", "bad_date")


def staging_profile(staging: DataFrame) -> DataFrame:
    """One row of raw-feed defect counts: rows, missing customers, cancellations,
    non-positive prices and negative quantities (unparseable values count in neither)."""
    price = parse_price_value("price")
    qty = parse_quantity("quantity")
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_blank("customer_id")).alias("missing_customer_id"),
        F.count_if(starts_with_c("invoice")).alias("cancellations"),
        F.count_if(price <= 0).alias("zero_or_negative_price"),
        F.count_if(qty < 0).alias("negative_quantity"),
    )


def staging_preview(staging: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` raw staging rows for eyeballing the load; which rows is open.

    ``limit`` without an order lets Spark stop after the first rows it
    reads instead of sorting the whole feed.
    """
    return staging.select(*STAGING_COLUMNS).limit(n)


def cleaning_reconciliation(staging: DataFrame) -> DataFrame:
    """One row: raw rows, rows kept by cleaning and rows removed, from one scan."""
    flagged = staging.withColumns(rule_columns())
    return flagged.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(passes_rules()).alias("clean_rows"),
    ).withColumn("removed_rows", F.col("original_rows") - F.col("clean_rows"))


def cleaning_summary(staging: DataFrame) -> DataFrame:
    """The reconciliation as labelled (metric, value) rows."""
    rec = cleaning_reconciliation(staging).select(
        F.col("original_rows").alias("Raw staging rows"),
        F.col("clean_rows").alias("Clean rows kept"),
        F.col("removed_rows").alias("Rows removed"),
    )
    return rec.unpivot([], ["Raw staging rows", "Clean rows kept", "Rows removed"],
                       "metric", "value").select("metric", F.col("value").cast("long"))


def removal_reasons(staging: DataFrame) -> DataFrame:
    """Rows failing each cleaning rule, from one scan; reasons overlap.

    An unparseable price counts under none of the four reasons.
    """
    price = parse_price_value("price")
    counts = staging.agg(
        F.count_if(is_blank("customer_id")).alias("Missing Customer ID"),
        F.count_if(price <= 0).alias("Zero or negative price"),
        F.count_if(parse_quantity("quantity").isNull()).alias("Unparseable quantity"),
        F.count_if(parse_invoice_time("invoice_date").isNull()).alias("Unparseable date"),
    )
    names = ["Missing Customer ID", "Zero or negative price", "Unparseable quantity", "Unparseable date"]
    return counts.unpivot([], names, "removal_reason", "row_count").select(
        "removal_reason", F.col("row_count").cast("long"))


def cancellation_totals(clean: DataFrame) -> DataFrame:
    """Per cancellation flag: lines and their summed value."""
    return clean.groupBy("is_cancellation").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("line_total").cast(DecimalType(31, 2)).alias("total_value"),
    )


def date_range(clean: DataFrame) -> DataFrame:
    """Earliest and latest invoice time among clean lines, cancellations included."""
    return clean.agg(F.min("invoice_date").alias("earliest_date"),
                     F.max("invoice_date").alias("latest_date"))
