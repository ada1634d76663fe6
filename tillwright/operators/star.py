"""Star-schema builders: calendar, customer, product and geography
dimensions and the sales fact.

Surrogate keys are dense 1..n numbers in a stated order.  They are
assigned with :func:`tillwright.operators.ordering.number_rows`, which
range-partitions instead of funnelling every row through one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwright.functions.dates import date_key, week_of_year
from tillwright.functions.numeric import round_ratio
from tillwright.operators.cleaning import clean_transactions, line_total
from tillwright.operators.ordering import freeze, number_rows

# Calendar bounds of the reporting model: four whole years.
CALENDAR_START = "2009-01-01"
CALENDAR_END = "2012-12-31"

FACT_ORDER = ("invoice_date", "invoice_no", "stock_code", "description", "quantity",
              "unit_price", "customer_id", "country")

FACT_COLUMNS = ("sales_key", "date_key", "customer_key", "product_key", "geography_key",
                "invoice_no", "quantity", "unit_price", "line_total", "is_cancellation")


@dataclass(frozen=True)
class Star:
    """The clean lines plus the four dimensions and the fact built from them."""

    clean: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    fact_sales: DataFrame

    @property
    def sales(self) -> DataFrame:
        """Clean lines that are not cancellations."""
        return self.clean.where(F.col("is_cancellation") == 0)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Day numbers run Sunday = 1 to Saturday = 7; weeks start on Sunday
    and week 1 holds 1 January.  The table has one row per day of the
    requested range, so its size is fixed by the arguments.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).alias("day_of_week_num"),
        week_of_year(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_num"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("%d-Q%d", F.year(d), F.quarter(d)).alias("year_quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def customer_country(country: str = "country"):
    """Aggregate picking a customer's country: smallest ignoring case, then by code point."""
    c = F.col(country)
    return F.min(F.when(c.isNotNull(), F.struct(F.upper(c).alias("u"), c.alias("c"))))["c"]


def dim_customer(sales: DataFrame) -> DataFrame:
    """One row per customer with sales: first and last purchase and a country.

    ``customer_key`` follows ``customer_id`` in code-point order.  The
    aggregate combines map-side, so a customer with a large share of the
    lines does not overload one task.  Lines are first combined per
    customer and country: Spark would sort them all to find the smallest
    text directly.
    """
    per_country = sales.groupBy("customer_id", "country").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
    per_customer = per_country.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase_date"),
        F.max("last").alias("last_purchase_date"),
        customer_country().alias("country"),
    )
    keyed = number_rows(per_customer, [F.col("customer_id").asc()], "customer_key")
    return keyed.select("customer_key", "customer_id", "first_purchase_date",
                        "last_purchase_date", "country")


def product_description_groups(sales: DataFrame) -> DataFrame:
    """Described sales lines per (stock code, description ignoring case).

    Lines are first combined per spelling, which needs no sort.
    """
    described = sales.where(F.col("description").isNotNull() & (F.col("description") != ""))
    spellings = described.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n"), F.sum("unit_price").alias("prices"))
    return spellings.groupBy("stock_code", F.upper("description").alias("description_key")).agg(
        F.sum("n").alias("lines"),
        F.min("description").alias("spelling"),
        F.sum("prices").cast(DecimalType(20, 2)).alias("price_sum"),
    )


def chosen_descriptions(groups: DataFrame) -> DataFrame:
    """Per stock code the description group with most lines; ties to the smallest text."""
    best = F.min(F.struct(
        (-F.col("lines")).alias("neg_lines"), F.col("description_key").alias("k"),
        F.col("spelling").alias("s"), F.col("price_sum").alias("p"), F.col("lines").alias("n")))
    return groups.groupBy("stock_code").agg(
        best.alias("b"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("lines").alias("described_lines"),
    ).select(
        "stock_code",
        F.col("b.s").alias("description"),
        F.col("b.k").alias("description_key"),
        F.col("b.n").alias("chosen_lines"),
        F.col("b.p").alias("price_sum"),
        "variant_count", "described_lines",
    )


def priced_products(groups: DataFrame) -> DataFrame:
    """``stock_code``, ``description`` and ``avg_unit_price`` from the lines per description."""
    return chosen_descriptions(groups).select(
        "stock_code", "description",
        round_ratio(F.col("price_sum"), F.col("chosen_lines"), 2, num_scale=2)
        .cast(DecimalType(10, 2)).alias("avg_unit_price"),
    )


def dim_product(sales: DataFrame) -> DataFrame:
    """One row per stock code sold with a description.

    The description is the most frequent one ignoring case (ties to the
    smallest upper-cased text), shown by its smallest spelling;
    ``avg_unit_price`` is the exact mean price of that description's
    lines, rounded half away from zero to cents.  ``product_key`` follows
    ``stock_code``; lines without one are one product, numbered first.
    """
    priced = priced_products(product_description_groups(sales))
    keyed = number_rows(priced, [F.col("stock_code").asc_nulls_first()], "product_key")
    return keyed.select("product_key", "stock_code", "description", "avg_unit_price")


def countries_with_region(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """The different countries of ``lines``, whatever their case, with their ``region``."""
    countries = lines.where(F.col("country").isNotNull() & (F.col("country") != "")).groupBy(
        F.upper("country").alias("country_key")).agg(F.min("country").alias("country"))
    region_of = regions.groupBy(F.upper("country").alias("country_key")).agg(
        F.min("region").alias("region"))
    return countries.join(region_of, "country_key", "left").select(
        "country", F.coalesce("region", F.lit("Other")).alias("region"))


def dim_geography(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per country on clean lines (cancellations included) with its region.

    Countries equal apart from case are one row, shown by the smallest
    spelling.  The region comes from ``regions`` (country, region),
    matched ignoring case; unlisted countries get 'Other'.  Keys follow
    the upper-cased country.
    """
    labelled = countries_with_region(clean, regions)
    keyed = number_rows(labelled, [F.upper("country").asc()], "geography_key")
    return keyed.select("geography_key", "country", "region")


def fact_sales(clean: DataFrame, customers: DataFrame, products: DataFrame,
               geography: DataFrame) -> DataFrame:
    """Every sale line with date, customer, product and geography keys.

    Product and geography keys are NULL when the dimension has no row.
    ``sales_key`` is that of :func:`numbered_sales`.
    """
    return with_dimension_keys(numbered_sales(clean), customers, products, geography).select(*FACT_COLUMNS)


def numbered_sales(clean: DataFrame) -> DataFrame:
    """The sale lines with ``sales_key``, and of their columns those that the fact is made from.

    ``sales_key`` numbers the lines by time, then every other clean
    column, NULLs first.  Numbering comes before any dimension is joined:
    it samples its input, which would run the joins twice, and it is the
    only step that needs the descriptions.  The total and the cancellation
    flag follow from the rest, so they are neither shuffled nor stored here.
    """
    sales = clean.where(F.col("is_cancellation") == 0).select(*FACT_ORDER)
    return number_rows(sales, [F.col(c).asc_nulls_first() for c in FACT_ORDER], "sales_key",
                       keep=[c for c in FACT_ORDER if c != "description"])


def with_dimension_keys(sales: DataFrame, customers: DataFrame, products: DataFrame,
                        geography: DataFrame) -> DataFrame:
    """The sale lines of :func:`numbered_sales` with their total, flag and keys of the four dimensions.

    No dimension is marked for broadcast: Spark does so where the measured
    size allows, and adaptive execution splits a dominant customer.
    Customers, the largest dimension, come last: if lines must be shuffled
    for them, the texts that the other keys stand for are gone.
    """
    cust = customers.select("customer_id", "customer_key")
    prod = products.select("stock_code", "product_key")
    geo = geography.select(
        F.upper("country").alias("_country_key"), "geography_key")
    return (sales
            .withColumn("date_key", date_key("invoice_date"))
            .join(geo, F.upper(sales["country"]) == geo["_country_key"], "left")
            .join(prod, "stock_code", "left")
            .join(cust, "customer_id", "left")
            .withColumns({"line_total": line_total(), "is_cancellation": F.lit(0)}))


Materialise = Callable[[DataFrame, str], DataFrame]


def _checkpointed(df: DataFrame, _name: str) -> DataFrame:
    return freeze(df)


def build_star(spark: SparkSession, staging: DataFrame, regions: DataFrame,
               start: str = CALENDAR_START, end: str = CALENDAR_END,
               materialise: Materialise = _checkpointed) -> Star:
    """Clean the staging rows and derive the star from them.

    ``materialise(df, table_name)`` stores each table and returns it read
    back, so every later step starts from stored data rather than
    replaying the cleaning; by default it checkpoints.
    """
    clean = materialise(clean_transactions(staging), "clean_transactions")
    sales = clean.where(F.col("is_cancellation") == 0)
    dates = materialise(dim_date(spark, start, end), "dim_date")
    customers = materialise(dim_customer(sales), "dim_customer")
    products = materialise(dim_product(sales), "dim_product")
    geography = materialise(dim_geography(clean, regions), "dim_geography")
    fact = materialise(fact_sales(clean, customers, products, geography), "fact_sales")
    return Star(clean, dates, customers, products, geography, fact)
