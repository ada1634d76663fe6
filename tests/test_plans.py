"""Physical plans have the shape the library promises: pruning, pushdown,
single evaluation of the parsers and no Python in the relational queries."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillwright.operators import cleaning, dashboard, measures, quality, reports, views
from tillwright.operators import star as star_ops
from tillwright.operators.totals import sales_totals
from tillwright.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_fact_files(spark, small_dir):
    fact = jobs.write_fact_layout(spark, small_dir)
    text = plan(fact.where(F.col("month_key") == 201012))
    assert "PartitionFilters: [isnotnull(month_key" in text and "201012" in text
    days = fact.where(F.col("date_key").between(20101201, 20101205))
    filters = re.search(r"PartitionFilters: \[([^]]*)\]", plan(days))[1]
    assert "date_key" in filters and "20101201" in filters and "20101205" in filters
    opened = days.select(F.input_file_name()).distinct().collect()
    assert opened and all("/month_key=201012/date_key=2010120" in f[0] for f in opened)


def test_views_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.revenue_monthly(spark, small_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("unit_price" not in s and "sales_key" not in s for s in schemas)


def test_filters_reach_the_scan(spark, small_dir):
    staged = jobs.staging(spark, small_dir).where(F.col("source_file") == "retail_20101201_000.csv")
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file" in plan(staged)


def test_cleaning_parses_each_value_once(spark, small_dir):
    text = plan(cleaning.clean_transactions(jobs.staging(spark, small_dir)))
    parsing = [line for line in text.splitlines() if "try_make_timestamp_ntz" in line]
    assert len(parsing) == 1 and "Project" in parsing[0]
    operators = [re.sub(r"^[\s+\-:]*(\*\(\d+\) )?", "", line) for line in text.splitlines()]
    assert not any(op.startswith("Filter") for op in operators)
    assert "Generate inline" in text


def test_month_first_times_are_cut_without_a_pattern(spark, small_dir):
    text = plan(cleaning.clean_transactions(jobs.staging(spark, small_dir)))
    assert "split(" not in text


def test_descriptions_are_counted_without_sorting_the_lines(spark, small_dir):
    text = plan(star_ops.product_description_groups(jobs.warehouse(spark, small_dir).sales))
    by_line = [line for line in text.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in by_line


def test_distinct_counts_do_not_multiply_the_sales(spark, small_dir):
    assert "Expand" not in plan(views.product_totals(jobs.warehouse(spark, small_dir).fact_sales))


def test_orders_and_customers_are_counted_once_per_group(spark):
    sales = spark.createDataFrame(
        [("a", "1", 7), ("a", "1", 8), ("a", "2", 7), ("a", None, 7), (None, "1", 7), (None, "1", 7), ("b", None, None)],
        "place string, invoice_no string, customer_key long").selectExpr("*", "2.50 line_total", "3 quantity")
    columns = ("place", "revenue", "units", "lines", "orders", "customers")
    for null_is_order, orders in ((False, (2, 1, 0)), (True, (3, 1, 1))):
        found = sales_totals(sales, ["place"], null_invoice_is_order=null_is_order).select(*columns).collect()
        assert {r.place: tuple(r)[1:] for r in found} == {
            "a": (10, 12, 4, orders[0], 2), None: (5, 6, 2, orders[1], 1), "b": (2.5, 3, 1, orders[2], 0)}


def test_relational_queries_stay_in_the_jvm(spark, small_dir):
    star = jobs.warehouse(spark, small_dir)
    rules = jobs.segment_rules(spark, small_dir)
    for df in (views.revenue_monthly(star), views.product_performance(star),
               views.rfm_scores(star, rules), views.cohort_retention(star),
               reports.overall_stats(star.clean)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_customers_are_never_marked_for_broadcast(spark, small_dir):
    star = jobs.warehouse(spark, small_dir)
    by_city = measures.evaluate_measures(star, ["total_revenue"], by=["customer_id"])
    logical = by_city._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in logical and "strategy=broadcast" not in logical


def test_lapsed_customers_shuffle_once_by_customer(spark, small_dir):
    lines = plan(dashboard.lapsed_customers(jobs.warehouse(spark, small_dir))).splitlines()
    window = next(i for i, line in enumerate(lines) if re.search(r"\bWindow \[", line))
    median = next(i for i, line in enumerate(lines) if "percentile" in line or "median" in line)
    # The gap window and the per-customer median share one partitioning.
    assert median < window and not any("Exchange" in line for line in lines[median:window])
    # Distinct customer days are combined before their first shuffle.
    below = lines[window:]
    first_exchange = next(i for i, line in enumerate(below) if "Exchange hashpartitioning(customer_key" in line
                          and "date_key" in line)
    assert any("HashAggregate" in line for line in below[first_exchange + 1:])


def test_sales_are_numbered_before_dimensions_are_joined(spark, small_dir, monkeypatch):
    star = jobs.warehouse(spark, small_dir)
    inputs, number_rows = [], star_ops.number_rows

    def watched(df, *args, **kwargs):
        inputs.append(plan(df))
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(star_ops, "number_rows", watched)
    fact = star_ops.fact_sales(star.clean, star.dim_customer, star.dim_product, star.dim_geography)
    # Numbering samples its input, so a join in it would run twice.
    assert len(inputs) == 1 and "Join" not in inputs[0]
    # Lines that are shuffled for a large dimension leave their descriptions behind.
    assert "description" not in plan(fact)
    stored = star.fact_sales.select(*fact.columns)
    assert fact.count() == stored.count() and fact.exceptAll(stored).isEmpty()


def test_lines_that_occur_once_are_not_shuffled_to_find_repeated_ones(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "SortMergeJoin" not in plan(quality.duplicate_lines(jobs.staging(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lines_that_share_a_mark_by_chance_are_told_apart(spark, small_dir, monkeypatch):
    lines = jobs.staging(spark, small_dir)
    expected = quality.duplicate_lines(lines).collect()
    monkeypatch.setattr(quality, "_WORDS", 1)
    assert expected and sorted(map(str, quality.duplicate_lines(lines).collect())) == sorted(map(str, expected))


def test_lines_of_one_file_are_not_shuffled_to_find_resent_ones(spark, small_dir):
    clean = cleaning.clean_transactions(jobs.staging(spark, small_dir), keep=("source_file",))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "SortMergeJoin" not in plan(quality.remove_resent_lines(clean))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_sales_are_numbered_without_columns_that_follow_from_others(spark, small_dir, monkeypatch):
    inputs, number_rows = [], star_ops.number_rows

    def watched(df, *args, **kwargs):
        inputs.append(df.columns)
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(star_ops, "number_rows", watched)
    star_ops.numbered_sales(jobs.warehouse(spark, small_dir).clean)
    assert len(inputs) == 1 and not {"line_total", "is_cancellation"} & set(inputs[0])
