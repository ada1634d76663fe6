"""Calendar expressions shared by the star schema, views and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer of a date or timestamp."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' label of a date or timestamp."""
    return F.date_format(F.to_date(_col(c)), "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = _col(c)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def label_of_month_index(c: Column | str) -> Column:
    """'yyyy-MM' label of a month_index."""
    i = _col(c)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def month_key_of_date_key(c: Column | str) -> Column:
    """yyyyMM integer of a yyyyMMdd key."""
    return F.floor(_col(c) / 100).cast("int")


def week_of_year(c: Column | str) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January."""
    d = _col(c)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")
