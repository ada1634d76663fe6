"""Business measures evaluated under a report's filters and grouping.

A measure is named, grouped by any dimension attributes (``by``) and
evaluated under filters (``where``: table name -> predicate on that
table's columns), the way a dashboard visual evaluates it per cell.

Filters are applied to the small dimension tables first and reach the
fact through key joins.  Time measures shift or accumulate calendar
months, and days where ``by`` has an attribute finer than a month.  The
calendar attributes in ``by`` together make a period, for example a year
and a month number; without any, all selected months are one period.

The fact is joined with its dimensions once per set of filters and summed
per group, month, customer and order; measures that share filters are
derived from that stored reduction.

Rows: when every ``by`` attribute comes from one table (or ``by`` is
empty), there is one row per distinct value of that table after its
filter, so months or countries without sales are present with NULLs.
Otherwise there is one row per combination that has sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwright.functions.dates import date_key
from tillwright.functions.numeric import divide_or_zero
from tillwright.operators.ordering import freeze
from tillwright.operators.star import Star
from tillwright.operators.totals import MONEY, sales_totals
from tillwright.operators.views import fact_month_index

TABLE_KEYS = {
    "dim_date": "date_key",
    "dim_geography": "geography_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "rfm_scores": "customer_key",
}
# Lookup order for unqualified attribute names.
RESOLUTION_ORDER = ("dim_date", "dim_geography", "dim_product", "dim_customer", "rfm_scores")
# Calendar attributes that have one value per month.
MONTHLY = ("month_name", "month_num", "quarter", "year", "year_month", "year_quarter")

BASE = ("total_revenue", "total_orders", "unique_customers", "total_units_sold",
        "average_order_value", "average_unit_price", "customer_lifetime_value")
SHIFTED = {"revenue_previous_month": 1, "revenue_previous_year": 12}
GROWTH = {"revenue_mom_growth": "revenue_previous_month", "revenue_yoy_growth": "revenue_previous_year"}
MEASURES = BASE + tuple(SHIFTED) + tuple(GROWTH) + (
    "revenue_running_total", "revenue_pct_of_grand_total", "new_customers",
    "repeat_purchase_rate", "customers_in_segment", "segment_revenue_share")


@dataclass(frozen=True)
class Attribute:
    table: str
    column: str
    name: str


def _month_idx(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


class MeasureContext:
    """Resolved grouping and filters over a star (and optional RFM snapshot)."""

    def __init__(self, star: Star, by: Sequence[str], where: dict[str, Column] | None,
                 rfm: DataFrame | None):
        self.star = star
        self.rfm = rfm
        self.where = dict(where or {})
        unknown = set(self.where) - set(TABLE_KEYS) - {"fact_sales"}
        if unknown:
            raise ValueError(f"filters on unknown tables: {sorted(unknown)}")
        self.by = [self._resolve(b) for b in by]
        self._stored: dict[tuple[str, ...], DataFrame] = {}
        #: Whether several measures are asked for, which makes storing the reduced fact worthwhile.
        self.store = False
        names = [a.name for a in self.by]
        if len(set(names)) != len(names):
            raise ValueError(f"grouping attributes collide: {names}")

    def table(self, name: str) -> DataFrame:
        if name == "rfm_scores":
            if self.rfm is None:
                raise ValueError("this measure or grouping needs the RFM snapshot")
            return self.rfm
        if name == "dim_date":
            return self.star.dim_date.withColumns({"month_idx": _month_idx(F.col("full_date")), "day": F.col("date_key")})
        return getattr(self.star, name)

    def _resolve(self, spec: str) -> Attribute:
        if "." in spec:
            table, column = spec.split(".", 1)
            return Attribute(table, column, column)
        for table in RESOLUTION_ORDER:
            if table == "rfm_scores" and self.rfm is None:
                continue
            if spec in self.table(table).columns:
                return Attribute(table, spec, spec)
        raise ValueError(f"no dimension has an attribute named {spec!r}")

    @property
    def names(self) -> list[str]:
        return [a.name for a in self.by]

    @property
    def periods(self) -> list[Attribute]:
        return [a for a in self.by if a.table == "dim_date"]

    @property
    def time(self) -> str:
        """The column in which time measures move: months, or days for attributes finer than a month."""
        return "month_idx" if all(a.column in MONTHLY for a in self.periods) else "day"

    def split_names(self) -> tuple[list[str], list[str]]:
        """Names of the grouping attributes outside the calendar, and of those in it."""
        return [a.name for a in self.by if a.table != "dim_date"], [a.name for a in self.periods]

    def calendar(self, *times: Column) -> DataFrame:
        """Distinct periods and times of the filtered calendar, at most one row per day."""
        return self.filtered("dim_date").select(
            *[F.col(a.column).alias(a.name) for a in self.periods], *times).distinct()

    def filtered(self, table: str, ignore: Sequence[str] = ()) -> DataFrame:
        df = self.table(table)
        if table in self.where and table not in ignore:
            df = df.where(self.where[table])
        return df

    def fact(self, ignore: Sequence[str] = ()) -> DataFrame:
        """Fact rows in context, with the grouping attributes attached.

        The calendar is joined only for its attributes or filter, so
        without them sales outside it count too.  Filters of tables in
        ``ignore`` are dropped.
        """
        f = self.star.fact_sales.select("date_key", "customer_key", "product_key", "geography_key",
                                        "invoice_no", "quantity", "line_total")
        if self.periods or ("dim_date" in self.where and "dim_date" not in ignore):
            cols = [F.col(a.column).alias(a.name) for a in self.periods if a.column != "date_key"]
            f = f.join(self.filtered("dim_date", ignore).select("date_key", *cols), "date_key")
        f = f.withColumns({"month_idx": fact_month_index(), "day": F.col("date_key")})
        tables = {a.table for a in self.by} | {t for t in self.where if t in TABLE_KEYS}
        for table in RESOLUTION_ORDER[1:]:
            if table not in tables:
                continue
            cols = [F.col(a.column).alias(a.name) for a in self.by if a.table == table and a.column != TABLE_KEYS[table]]
            has_filter = table in self.where and table not in ignore
            if not has_filter and not any(a.table == table for a in self.by):
                continue
            key = TABLE_KEYS[table]
            f = f.join(self.filtered(table, ignore).select(key, *cols), key)
        if "fact_sales" in self.where and "fact_sales" not in ignore:
            f = f.where(self.where["fact_sales"])
        return f

    def reduced(self, ignore: Sequence[str] = ()) -> DataFrame:
        """:meth:`fact`; where several measures need it, summed per group, month (or day), customer and order."""
        if not self.store:
            return self.fact(ignore)
        ignore = tuple(t for t in ignore if t in self.where)
        if ignore not in self._stored:
            keys = dict.fromkeys([*self.names, "month_idx", self.time, "customer_key", "invoice_no"])
            self._stored[ignore] = freeze(self.fact(ignore).groupBy(*keys).agg(
                F.sum("line_total").alias("line_total"), F.sum("quantity").alias("quantity")))
        return self._stored[ignore]

    def spine(self) -> DataFrame | None:
        """Rows of the result when all grouping attributes come from one table."""
        tables = {a.table for a in self.by}
        if len(tables) > 1:
            return None
        if not tables:
            return self.star.dim_date.limit(1).select()
        table = tables.pop()
        return self.filtered(table).select(*[F.col(a.column).alias(a.name) for a in self.by]).distinct()


def _merge(frames: list[DataFrame], names: list[str]) -> DataFrame:
    """Left-join measure frames onto the first one by the grouping columns, NULL-safe.

    The right side's keys are renamed first, so frames derived from the
    same tables never make a column reference ambiguous.
    """
    out = frames[0]
    for i, part in enumerate(frames[1:]):
        if not names:
            out = out.join(part, how="cross")
            continue
        keys = {n: f"_k{i}_{n}" for n in names}
        renamed = part.select(*[F.col(n).alias(k) for n, k in keys.items()],
                              *[c for c in part.columns if c not in keys])
        cond = reduce(lambda x, y: x & y, [F.col(n).eqNullSafe(F.col(k)) for n, k in keys.items()])
        out = out.join(renamed, cond, "left").drop(*keys.values())
    return out


def _base(ctx: MeasureContext) -> DataFrame:
    t = sales_totals(ctx.reduced(), ctx.names, null_invoice_is_order=True)
    return t.select(
        *ctx.names,
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        F.col("units").alias("total_units_sold"),
        divide_or_zero("revenue", "orders").alias("average_order_value"),
        divide_or_zero("revenue", "units").alias("average_unit_price"),
        divide_or_zero("revenue", "customers").alias("customer_lifetime_value"),
    )


def _shifted(ctx: MeasureContext, months: int, name: str) -> DataFrame:
    """Revenue over the context's months (or days) moved back ``months``, summed per period.

    The date filter is replaced by the shifted dates; other filters stay.
    A day that the earlier month lacks moves to that month's last day.
    """
    keys, periods = ctx.split_names()
    earlier = F.col("month_idx") - months if ctx.time == "month_idx" else date_key(F.add_months("full_date", -months))
    wanted = F.broadcast(ctx.calendar(earlier.alias(ctx.time)))
    moved = (ctx.reduced(ignore=("dim_date",)).groupBy(*keys, ctx.time).agg(F.sum("line_total").alias("_rev"))
             .join(wanted, ctx.time))
    return moved.groupBy(*keys, *periods).agg(F.sum("_rev").cast(MONEY).alias(name))


def _running(ctx: MeasureContext) -> DataFrame:
    """Revenue from the first selected month (or day) to the end of each period.

    A group keeps its total through times without sales, so an empty row
    is added for the end of each period.  Windows hold one group's months.
    """
    keys, periods = ctx.split_names()
    series = ctx.reduced().groupBy(*keys, ctx.time).agg(F.sum("line_total").alias("_rev"))
    ends = F.broadcast(ctx.calendar(F.col(ctx.time)).groupBy(*periods).agg(F.max(ctx.time).alias(ctx.time)))
    groups = series.select(*keys).distinct().join(ends, how="cross") if keys else ends
    empty = groups.select(*keys, ctx.time, F.lit(None).cast(MONEY).alias("_rev"))
    series = series.unionByName(empty).groupBy(*keys, ctx.time).agg(F.sum("_rev").alias("_rev"))
    w = Window.partitionBy(*keys).orderBy(ctx.time).rowsBetween(Window.unboundedPreceding, 0)
    run = series.withColumn("_run", F.sum("_rev").over(w)).join(ends, ctx.time)
    return run.select(*keys, *periods, F.col("_run").cast(DecimalType(38, 2)).alias("revenue_running_total"))


def _grand_share(ctx: MeasureContext) -> DataFrame:
    """Revenue in context over revenue of the whole, unfiltered fact."""
    cur = ctx.reduced().groupBy(*ctx.names).agg(F.sum("line_total").alias("_rev"))
    grand = ctx.star.fact_sales.agg(F.sum("line_total").alias("_grand"))
    return cur.join(F.broadcast(grand), how="cross").select(
        *ctx.names, divide_or_zero("_rev", "_grand").alias("revenue_pct_of_grand_total"))


def _new_customers(ctx: MeasureContext, lookback: int = 12) -> DataFrame:
    """Customers active in the period's last month and idle in the ``lookback`` months before its first."""
    keys, periods = ctx.split_names()
    months = ctx.reduced(ignore=("dim_date",)).groupBy(*keys, "customer_key").agg(
        F.collect_set("month_idx").alias("_months"))
    spans = F.broadcast(ctx.calendar(F.col("month_idx")).groupBy(*periods).agg(
        F.min("month_idx").alias("_first"), F.max("month_idx").alias("month_idx")))
    active = months.select("*", F.explode("_months").alias("month_idx"))
    before = F.exists("_months", lambda m: (m < F.col("_first")) & (m >= F.col("_first") - lookback))
    return (active.join(spans, "month_idx").where(~before)
            .groupBy(*keys, *periods).agg(F.count(F.lit(1)).alias("new_customers")))


def _repeat_rate(ctx: MeasureContext) -> DataFrame:
    """Share of customers in context with more than one order in it."""
    orders = F.count_distinct("invoice_no") + F.max(F.col("invoice_no").isNull().cast("int"))
    per_customer = ctx.reduced().groupBy(*ctx.names, "customer_key").agg(orders.alias("_orders"))
    agg = per_customer.groupBy(*ctx.names).agg(
        F.count_if(F.col("_orders") > 1).alias("_repeat"), F.count(F.lit(1)).alias("_all"))
    return agg.select(*ctx.names, F.when(F.col("_repeat") > 0, F.col("_repeat") / F.col("_all"))
                      .alias("repeat_purchase_rate"))


def _segment_counts(ctx: MeasureContext) -> DataFrame:
    """Rows of the RFM snapshot per group; report filters do not rescore it.

    Attributes of other tables do not filter the snapshot, so its counts
    are repeated for each of their values.
    """
    own = [F.col(a.column).alias(a.name) for a in ctx.by if a.table == "rfm_scores"]
    counts = ctx.filtered("rfm_scores").groupBy(*own).agg(F.count(F.lit(1)).alias("customers_in_segment"))
    for table in RESOLUTION_ORDER:
        other = [F.col(a.column).alias(a.name) for a in ctx.by if a.table == table != "rfm_scores"]
        if other:
            counts = counts.join(ctx.filtered(table).select(*other).distinct(), how="cross")
    return counts.select(*ctx.names, "customers_in_segment")


def _segment_share(ctx: MeasureContext) -> DataFrame:
    """Revenue of the grouped customers over revenue with the RFM filters removed."""
    if ctx.rfm is None:
        raise ValueError("segment_revenue_share needs the RFM snapshot")
    keys = [a.name for a in ctx.by if a.table != "rfm_scores"]
    num = ctx.reduced().groupBy(*ctx.names).agg(F.sum("line_total").alias("_rev"))
    den = ctx.reduced(ignore=("rfm_scores",)).groupBy(*keys).agg(F.sum("line_total").alias("_all"))
    # Grouped by caller-chosen attributes the denominator has no fixed size,
    # so it is joined plainly: adaptive execution broadcasts it only when the
    # measured shuffle output is small.  Without keys it is one row.
    joined = num.join(den, keys) if keys else num.join(F.broadcast(den), how="cross")
    return joined.select(*ctx.names, divide_or_zero("_rev", "_all").alias("segment_revenue_share"))


def growth(current: str, previous: str) -> Column:
    """Relative change; 0 where there is nothing to compare with, NULL where there is nothing at all."""
    r = F.col(current).cast("double")
    p = F.col(previous).cast("double")
    return (F.when(r.isNull() & p.isNull(), F.lit(None).cast("double"))
            .when(p.isNull() | (p == 0), F.lit(0.0))
            .otherwise((F.coalesce(r, F.lit(0.0)) - p) / p))


def evaluate_measures(star: Star, measures: Sequence[str], by: Sequence[str] = (),
                      where: dict[str, Column] | None = None,
                      rfm: DataFrame | None = None) -> DataFrame:
    """Evaluate named measures per ``by`` group under ``where`` filters.

    ``by`` items are attribute names of the calendar, geography, product,
    customer or RFM snapshot tables, optionally qualified as
    ``table.column``; ``where`` maps those table names (or
    ``fact_sales``) to predicates.  Returns the ``by`` columns and one
    column per measure.
    """
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}; known: {MEASURES}")
    ctx = MeasureContext(star, by, where, rfm)
    names = ctx.names
    frames: dict[str, DataFrame] = {}
    ctx.store = len(measures) > 1 or any(m in GROWTH for m in measures)

    def need(kind: str, build) -> DataFrame:
        if kind not in frames:
            frames[kind] = build()
        return frames[kind]

    for m in measures:
        if m in BASE or m in GROWTH:
            need("base", lambda: _base(ctx))
        if m in SHIFTED or m in GROWTH:
            shift = m if m in SHIFTED else GROWTH[m]
            need(shift, lambda s=shift: _shifted(ctx, SHIFTED[s], s))
        if m == "revenue_running_total":
            need(m, lambda: _running(ctx))
        if m == "revenue_pct_of_grand_total":
            need(m, lambda: _grand_share(ctx))
        if m == "new_customers":
            need(m, lambda: _new_customers(ctx))
        if m == "repeat_purchase_rate":
            need(m, lambda: _repeat_rate(ctx))
        if m == "customers_in_segment":
            need(m, lambda: _segment_counts(ctx))
        if m == "segment_revenue_share":
            need(m, lambda: _segment_share(ctx))

    spine = ctx.spine()
    parts = list(frames.values())
    if spine is None:
        keys = reduce(DataFrame.unionByName, [p.select(*names) for p in parts]).distinct()
    else:
        keys = spine
    merged = _merge([keys, *parts], names)
    out = []
    for m in measures:
        if m in GROWTH:
            out.append(growth("total_revenue", GROWTH[m]).alias(m))
        else:
            out.append(F.col(m))
    return merged.select(*names, *out)


def measure_by_month(star: Star, measure: str) -> DataFrame:
    """One measure for every month of the calendar, months without sales included."""
    return evaluate_measures(star, [measure], by=["year_month"])


def measure_by_country(star: Star, measure: str) -> DataFrame:
    """One measure for every country of the geography dimension."""
    return evaluate_measures(star, [measure], by=["dim_geography.country"])


def measure_by_segment(star: Star, rfm: DataFrame, measure: str) -> DataFrame:
    """One measure for every segment present in the RFM snapshot."""
    return evaluate_measures(star, [measure], by=["rfm_scores.rfm_segment"], rfm=rfm)
