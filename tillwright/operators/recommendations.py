"""Products that customers haven't bought yet and are likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze, number_rows


def product_groups(bought: DataFrame) -> DataFrame:
    """Groups of products that customers connect: ``stock_code`` and ``group``, the group's first stock code.

    Two products are in one group if somebody bought both, or if a chain of
    such products lies between them.  In each round a product takes the
    smallest group of its customers' products, and then that group's own
    group, so long chains need few rounds too.
    """
    groups = freeze(bought.select("stock_code", F.col("stock_code").alias("group")).distinct())
    while True:
        smallest = bought.join(groups, "stock_code").groupBy("customer_id").agg(F.min("group").alias("near"))
        near = bought.join(smallest, "customer_id").groupBy("stock_code").agg(F.min("near").alias("near"))
        further = groups.select(F.col("stock_code").alias("near"), F.col("group").alias("further"))
        found = freeze(groups.join(near, "stock_code").join(further, "near").select(
            "stock_code", F.least("near", "further").alias("group"), (F.col("near") < F.col("group")).alias("changed")))
        groups = found.select("stock_code", "group")
        if found.where("changed").isEmpty():
            return groups


def recommend_products(sales: DataFrame, as_of: dt.date, n: int = 10, recent_days: int = 90) -> DataFrame:
    """The ``n`` products each customer is likeliest to buy next: ``customer_id``, ``rank``, ``stock_code``.

    Only sales before ``as_of`` count.  Products are ranked by the customers
    who bought them, those of the last ``recent_days`` counting twice, so
    that what is in season comes first.  Products connected to what the
    customer bought come before all others (see :func:`product_groups`).
    A customer gets fewer rows only where fewer unbought products exist.

    A customer who bought k products has n unbought ones among the first
    n + k, so no more are looked at than that, and the work grows with the
    purchases and not with customers times products.
    """
    recent = F.col("invoice_date") >= F.lit(as_of - dt.timedelta(days=recent_days))
    bought = freeze(sales.where(F.col("invoice_date") < F.lit(as_of)).groupBy("customer_id", "stock_code")
                    .agg(F.max(recent.cast("int")).alias("recent")))
    known = bought.where("stock_code is not null")
    demand = known.groupBy("stock_code").agg((F.count(F.lit(1)) + F.sum("recent")).alias("demand"))
    ranked = number_rows(demand.join(product_groups(known), "stock_code"), [F.desc("demand"), F.asc("stock_code")], "place")
    in_group = Window.partitionBy("group")
    products = freeze(ranked.select("stock_code", "group", "place", F.count(F.lit(1)).over(in_group).alias("size"),
                                    F.row_number().over(in_group.orderBy("place")).alias("group_place")))

    groups = products.select(F.col("stock_code").alias("first_code"), "group", "size")
    customers = freeze(bought.groupBy("customer_id")
                       .agg(F.count("stock_code").alias("held"), F.min("stock_code").alias("first_code"))
                       .join(groups, "first_code", "left")
                       .select("customer_id", "held", "group", F.coalesce("size", F.lit(0)).alias("size")))
    own = (customers.where("size > held")
           .select("customer_id", "group", F.explode(
               F.sequence(F.lit(1).cast("long"), F.least("size", F.col("held") + n))).alias("group_place"))
           .join(products, ["group", "group_place"]).select("customer_id", "stock_code", "place", F.lit(0).alias("other")))
    others = (customers.where(F.col("size") - F.col("held") < n)
              .select("customer_id", F.col("group").alias("own_group"),
                      F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") + n)).alias("place"))
              .join(products, "place").where(~F.col("group").eqNullSafe(F.col("own_group")))
              .select("customer_id", "stock_code", "place", F.lit(1).alias("other")))
    likeliest = Window.partitionBy("customer_id").orderBy("other", "place")
    return (own.unionByName(others).join(known, ["customer_id", "stock_code"], "left_anti")
            .withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= n)
            .select("customer_id", "rank", "stock_code"))
