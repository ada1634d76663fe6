"""Rebuilding the warehouse and refreshing the snapshot change what later jobs read."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillwright.plans import jobs


def test_rebuild_and_refresh_take_in_new_lines(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("country_regions", "segment_rules"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    raw = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    raw.write.parquet(f"{folder}/retail_lines.parquet")
    before = jobs.fact_sales(spark, folder).count()
    customers = sum(r.customers_in_segment for r in jobs.customers_in_segment(spark, folder).collect())

    # One more sale by a customer made up for the test.
    one = raw.where("customer_id is not null and quantity = '1' and price > '1'").limit(1)
    one.withColumn("customer_id", F.lit("999999")).withColumn("price", F.lit("3.00")).write.mode("append").parquet(
        f"{folder}/retail_lines.parquet")
    spark.catalog.refreshByPath(f"{folder}/retail_lines.parquet")
    counts = dict(map(tuple, jobs.build_warehouse(spark, folder).collect()))
    assert counts["fact_sales"] == jobs.fact_sales(spark, folder).count() >= before
    profile = jobs.refresh_rfm(spark, folder).agg(F.sum("customer_count")).first()[0]
    shown = sum(r.customers_in_segment for r in jobs.customers_in_segment(spark, folder).collect())
    assert shown == profile == customers + 1
