"""Netting cancellations against the sales they reverse."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR = ("customer_id", "stock_code")
_MATCHED = """customer_id string, stock_code string, cancellation_invoice_no string, sale_invoice_no string, units long,
    sold long, sale_total decimal(38,2)"""


class _OpenSales:
    """The sales of one customer and product that have units left, latest last.

    Sales that the cancellations still to come can't reach are forgotten,
    so no more are held than units are cancelled.
    """

    def __init__(self, cancelled: int):
        self.to_cancel = cancelled
        self.sales: deque[list] = deque()
        self.units = 0

    def sell(self, invoice: str, units: int, total: object) -> None:
        self.sales.append([invoice, units, units, total])
        self.units += units
        while self.sales and self.units - self.sales[0][1] >= self.to_cancel:
            self.units -= self.sales.popleft()[1]

    def cancel(self, units: int) -> Iterator[tuple]:
        """Yield ``(sale, units taken, units sold, total)``; the sale is None for units that find none."""
        self.to_cancel -= units
        while units:
            if not self.sales:
                yield None, units, None, None
                return
            sale = self.sales[-1]
            taken = min(units, sale[1])
            yield sale[0], taken, sale[2], sale[3]
            units -= taken
            sale[1] -= taken
            self.units -= taken
            if not sale[1]:
                self.sales.pop()


def _allocate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pair, opened = None, None
    for batch in batches:
        made = []
        for row in batch.itertuples(index=False):
            if (row.customer_id, row.stock_code) != pair:
                pair, opened = (row.customer_id, row.stock_code), _OpenSales(row.cancelled)
            if row.units > 0:
                opened.sell(row.invoice_no, row.units, row.total)
            else:
                made += [(*pair, row.invoice_no, *taken) for taken in opened.cancel(-row.units)]
        yield pd.DataFrame(made, columns=["customer_id", "stock_code", "cancellation_invoice_no", "sale_invoice_no",
                                          "units", "sold", "sale_total"]).astype({"units": "int64", "sold": "Int64"})


def net_cancellations(clean: DataFrame) -> DataFrame:
    """Which sale every cancelled unit was sold in, per customer and product.

    Lines are summed per order first.  Cancellations go by time (ties by
    order number); each takes its units from the latest earlier sales that
    have some left (ties to the larger order number).  Returns one row per
    cancellation and sale with the ``units`` taken and ``reversed_revenue``,
    their part of the sale's total.  Units that find no sale are one more
    row without a sale; those without a stock code never find one.

    Only customers and products with a cancellation are compared.  Their
    orders pass in time order, and the sales in memory are at most as many
    as the units that are still to be cancelled.
    """
    orders = (clean.where(F.col("invoice_no").isNotNull())
              .groupBy(*_PAIR, "invoice_no", "is_cancellation")
              .agg(F.min("invoice_date").alias("time"), F.sum("quantity").alias("units"),
                   F.sum("line_total").cast("decimal(38,2)").alias("total"))
              .where(F.when(F.col("is_cancellation") == 0, F.col("units") > 0).otherwise(F.col("units") < 0)))
    cancelled = orders.where("is_cancellation = 1")
    known = cancelled.where(F.col("stock_code").isNotNull())
    per_pair = known.groupBy(*_PAIR).agg((-F.sum("units")).alias("cancelled"))
    events = (orders.join(per_pair, list(_PAIR))
              .repartition(*_PAIR)
              .sortWithinPartitions(*_PAIR, "time", "is_cancellation", "invoice_no")
              .select(*_PAIR, "invoice_no", "units", "total", "cancelled"))
    matched = events.mapInPandas(_allocate, _MATCHED)
    revenue = F.col("units") * F.col("sale_total").cast("double") / F.col("sold")
    nothing = cancelled.where(F.col("stock_code").isNull()).select(
        *_PAIR, F.col("invoice_no").alias("cancellation_invoice_no"), F.lit(None).cast("string").alias("sale_invoice_no"),
        (-F.col("units")).alias("units"), F.lit(None).cast("double").alias("reversed_revenue"))
    return matched.select(*_PAIR, "cancellation_invoice_no", "sale_invoice_no", "units",
                          revenue.alias("reversed_revenue")).unionByName(nothing)
