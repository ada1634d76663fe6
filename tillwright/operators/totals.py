"""Grouped sales totals shared by views, reports and measures.

Distinct counts of invoices and customers next to sums make Spark expand
every input row once per distinct column and hold nearly all of them in
memory.  So sums, invoices and customers are grouped apart, each from the
columns it needs and with map-side combining, and only their results meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(31, 2)


def sales_totals(fact: DataFrame, by: Sequence[str | Column], *,
                 null_invoice_is_order: bool = False,
                 customer: str = "customer_key",
                 with_prices: bool = False) -> DataFrame:
    """Per group: revenue, units, lines, orders and customers.

    ``orders`` counts distinct non-NULL invoices, or, with
    ``null_invoice_is_order``, lets a NULL invoice count as one more
    value.  ``with_prices`` adds ``price_sum`` (sum of unit prices) for
    unweighted price means.
    """
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    sums = [F.sum("line_total").alias("_rev"), F.sum("quantity").alias("_units"),
            F.count(F.lit(1)).alias("_lines"), F.max(F.col("invoice_no").isNull().cast("int")).alias("_unnumbered")]
    if with_prices:
        sums.append(F.sum("unit_price").alias("_price"))
    summed = fact.groupBy(*keys).agg(*sums)
    names = summed.columns[:len(keys)]
    orders = F.count("invoice_no")
    if null_invoice_is_order:
        orders = orders + F.max("_unnumbered")
    out = [
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_lines").cast("long").alias("lines"),
        orders.cast("long").alias("orders"),
        F.count(customer).cast("long").alias("customers"),
    ]
    if with_prices:
        out.append(F.sum("_price").alias("price_sum"))
    for counted in ("invoice_no", customer):
        summed = summed.unionByName(fact.select(*keys, counted).distinct(), allowMissingColumns=True)
    return summed.groupBy(*names).agg(*out)


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so the
    broadcast is one row whatever the data size.
    """
    return df.join(F.broadcast(scalars), how="cross")
