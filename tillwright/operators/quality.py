"""Feed monitoring and consistency checks: key validation, repeated and resent lines,
per-file landing profile, customers with several countries and products
with several descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.cleaning import CLEAN_COLUMNS, passes_rules, rule_columns
from tillwright.operators.ordering import freeze
from tillwright.operators.star import (
    Star, chosen_descriptions, customer_country, product_description_groups,
)
from tillwright.sources.staging import EXPORT_COLUMNS

KEY_CHECKS = (("dim_date", "date_key"), ("dim_customer", "customer_key"),
              ("dim_product", "product_key"), ("dim_geography", "geography_key"),
              ("fact_sales", "sales_key"))


def validate_keys(star: Star) -> DataFrame:
    """Per star table: rows with a NULL key and key values held by more than one row.

    Each check groups its table by the key, a shuffle of one column.
    """
    parts = []
    for table, key in KEY_CHECKS:
        per_key = getattr(star, table).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long")
            .alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        ).select(F.lit(table).alias("table_name"), "null_keys", "duplicate_keys"))
    return reduce(DataFrame.unionByName, parts)


#: Words of 64 bits in the table of :func:`mark_repeated`, a power of two: at most about 40 MB to broadcast.
_WORDS = 1 << 20


def mark_repeated(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``lines`` with ``repeated``, which is False only if no other line has the same ``columns``.

    All that is shuffled of a line is its hash.  Hashes that occur again set
    a bit each in a table of fixed size, which can be broadcast however many
    they are.  A line that meets a set bit by chance is marked as well, so
    marked lines still have to be compared.
    """
    line, word, bit = F.xxhash64(*columns).alias("_line"), F.expr(f"shiftright(_line, 6) & {_WORDS - 1}"), "int(_line & 63)"
    # Dealt by hash first: hashes hardly ever repeat within a task, so combining them there would only fill its memory.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    again = lines.select(line).repartition(tasks, "_line").groupBy("_line").count().where("count > 1")
    table = again.groupBy(word.alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    return (lines.select("*", line).withColumn("_word", word).join(F.broadcast(table), "_word", "left")
            .withColumn("repeated", F.expr(f"coalesce(getbit(_bits, {bit}) = 1, false)"))
            .drop("_line", "_word", "_bits"))


def duplicate_lines(staging: DataFrame) -> DataFrame:
    """Raw lines exported more than once (all eight export fields equal, NULLs equal).

    Nearly all lines occur once.  So only lines that :func:`mark_repeated`
    marks are compared in full: the text of the others is never shuffled.
    """
    candidates = mark_repeated(staging.select(*EXPORT_COLUMNS, "source_file"), EXPORT_COLUMNS).where("repeated")
    return candidates.groupBy(*EXPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("source_file").alias("files"),
    ).where(F.col("occurrences") > 1)


def file_day(source_file: str = "source_file"):
    """Date written in an export file name (``retail_yyyyMMdd_NNN.csv``); NULL where there is none."""
    return F.try_to_date(F.regexp_extract(F.col(source_file), r"(\d{8})", 1), "yyyyMMdd")


def landing_file_profile(staging: DataFrame) -> DataFrame:
    """Per arrived export file: lines, invoices, kept lines, invoice time range, late lines.

    A line is late when its invoice day is more than one day before the
    file's day.
    """
    flagged = staging.withColumns(rule_columns()).withColumn("_day", file_day())
    when = F.col("_when")
    return flagged.groupBy("source_file").agg(
        F.first("_day").alias("file_day"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.upper(F.rtrim("invoice"))).alias("invoices"),
        F.count_if(passes_rules()).alias("clean_lines"),
        F.min(when).alias("earliest_invoice_date"),
        F.max(when).alias("latest_invoice_date"),
        F.count_if(F.to_date(when) < F.date_sub(F.col("_day"), 1)).alias("late_lines"),
    )


def customer_country_conflicts(sales: DataFrame) -> DataFrame:
    """Customers whose sales carry more than one country (ignoring case).

    Countries are listed once each by their smallest spelling, in
    upper-cased order; ``chosen_country`` is the customer dimension's pick.
    Per customer this gathers at most one entry per country.
    """
    spelled = sales.where(F.col("country").isNotNull()).groupBy(
        "customer_id", F.upper("country").alias("_u")).agg(F.min("country").alias("_c"))
    per = spelled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sort_array(F.collect_list(F.struct("_u", "_c"))).alias("_list"),
        customer_country("_c").alias("chosen_country"),
    )
    return per.where(F.col("country_count") >= 2).select(
        "customer_id", "country_count",
        F.transform("_list", lambda s: s["_c"]).alias("countries"),
        "chosen_country")


def description_variants(sales: DataFrame) -> DataFrame:
    """Stock codes sold under several descriptions (ignoring case), with the chosen one."""
    chosen = chosen_descriptions(product_description_groups(sales))
    return chosen.where(F.col("variant_count") >= 2).select(
        "stock_code",
        F.col("variant_count").cast("long"),
        F.col("description").alias("chosen_description"),
        F.col("described_lines").cast("long"),
        F.col("chosen_lines").cast("long"))



def remove_resent_lines(clean: DataFrame) -> DataFrame:
    """Clean lines (with ``source_file``) without those that another file sent again.

    A line that stands in several files is one export sent again; it is
    kept as often as in the file that holds it most often.  All clean
    columns have to be equal, NULL to NULL.

    Nearly all lines occur once.  So only lines that :func:`mark_repeated`
    marks are brought together by their whole content.
    """
    lines = mark_repeated(freeze(clean.select(*CLEAN_COLUMNS, "source_file")), CLEAN_COLUMNS)
    once = lines.where("not repeated").select(*CLEAN_COLUMNS)
    most = (lines.where("repeated")
            .groupBy(*CLEAN_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*CLEAN_COLUMNS).agg(F.max("_n").alias("_n")))
    repeated = most.select(*CLEAN_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    return once.unionByName(repeated.drop("_copy"))
