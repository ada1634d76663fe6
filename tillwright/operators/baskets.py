"""Orders as baskets of products: what is bought together, and what a product does to an order's value."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numeric import safe_divide
from tillwright.operators.ordering import freeze
from tillwright.operators.totals import attach_scalars

#: Products of an order that are paired with the others in one go.
PART = 100


def products_bought_together(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all orders.

    Returns ``product_a`` < ``product_b``, ``orders_together``,
    ``support``, the confidence either way and the ``lift``.  Repeated lines
    and quantities don't matter; lines without an order number or a stock
    code are left out.

    A pair can't be frequent unless both products are, so rare products go
    before any pair is made.  Each product of an order is paired with the
    later ones; large orders are cut into parts that are spread over tasks.
    """
    bought = freeze(sales.where("invoice_no is not null and stock_code is not null")
                    .select("invoice_no", "stock_code").distinct())
    n_orders = bought.select(F.count_distinct("invoice_no").alias("n"))
    enough = F.col("n") * F.lit(Decimal(str(min_support)))
    frequent = freeze(attach_scalars(bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders")), n_orders)
                      .where(F.col("orders") >= enough))
    # Whatever the data, no order holds more frequent products than there are.
    baskets = (bought.join(frequent.select("stock_code"), "stock_code").groupBy("invoice_no")
               .agg(F.sort_array(F.collect_list("stock_code")).alias("items")).where(F.size("items") > 1))
    parts = baskets.select("items", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(PART))).alias("start"))
    small = F.size("items") <= PART
    spread = parts.where(small).unionByName(parts.where(~small).repartition("items", "start"))
    heads = spread.select("items", "start", F.posexplode(F.slice("items", F.col("start"), PART)).alias("at", "product_a"))
    pairs = heads.select("product_a", F.explode(
        F.slice("items", F.col("start") + F.col("at") + 1, F.size("items"))).alias("product_b"))
    together = attach_scalars(pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")), n_orders).where(F.col("orders_together") >= enough)
    a = frequent.select(F.col("stock_code").alias("product_a"), F.col("orders").alias("_a"))
    b = frequent.select(F.col("stock_code").alias("product_b"), F.col("orders").alias("_b"))
    both = F.col("orders_together").cast("double")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", (both / F.col("n")).alias("support"),
        (both / F.col("_a")).alias("confidence_a_to_b"), (both / F.col("_b")).alias("confidence_b_to_a"),
        (both * F.col("n") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


def product_basket_value(sales: DataFrame) -> DataFrame:
    """What orders with a product are worth, beside those without it and others of the same size.

    An order's size is its number of different products.  ``expected_value``
    is the mean, over the orders with the product, of what orders of their
    size are worth on average; ``value_ratio`` above 1 means the product
    goes with richer orders than their size explains.
    """
    per_product = freeze(sales.where("invoice_no is not null").groupBy("invoice_no", "stock_code").agg(
        F.sum("line_total").alias("value")))
    orders = per_product.groupBy("invoice_no").agg(
        F.sum("value").cast("double").alias("value"), F.count("stock_code").alias("size"))
    sizes = orders.groupBy("size").agg(F.avg("value").alias("usual"))
    orders = freeze(orders.join(sizes, "size"))
    everything = orders.agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("all_value"))
    found = (per_product.where("stock_code is not null").select("invoice_no", "stock_code").join(orders, "invoice_no")
             .groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders_with"), F.sum("value").alias("value_with"),
                                        F.avg("usual").alias("expected_value")))
    without = F.col("n") - F.col("orders_with")
    mean = F.col("value_with") / F.col("orders_with")
    return attach_scalars(found, everything).select(
        "stock_code", "orders_with", mean.alias("avg_value_with"),
        safe_divide(F.col("all_value") - F.col("value_with"), without).alias("avg_value_without"), "expected_value",
        safe_divide(mean, "expected_value").alias("value_ratio"))
