"""Exact decimal arithmetic helpers.

Spark keeps six places in decimal quotients and rounds there, so a
second rounding to two places can go the wrong way (12.344996 becomes
12.35).  These helpers round once, from exact integer arithmetic on
unscaled values, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer count of its smallest unit."""
    return (_col(c) * F.lit(10**scale)).cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integral a >= 0 and b > 0 held as decimal(38,0)."""
    return ((a - a % b) / b).cast(_WIDE)


def round_ratio(num: Column, den: Column, scale: int, factor: int = 1,
                num_scale: int = 0, den_scale: int = 0,
                precision: int = 38) -> Column:
    """round_half_away(num * factor / den, scale) as decimal(precision, scale).

    ``num`` and ``den`` are decimal or integer columns holding ``num_scale``
    and ``den_scale`` places.  NULL when either side is NULL or ``den`` is 0.
    """
    # Bring both to integers: a / b == num / den.
    a = unscaled(num, num_scale) * F.lit(10 ** den_scale)
    b = unscaled(den, den_scale) * F.lit(10 ** num_scale)
    a = a.cast(_WIDE)
    b = b.cast(_WIDE)
    target = (F.abs(a) * F.lit(2 * factor * 10**scale) + F.abs(b)).cast(_WIDE)
    q = _floor_div(target, (F.abs(b) * F.lit(2)).cast(_WIDE))
    signed = F.when(F.signum(a) * F.signum(b) < 0, -q).otherwise(q)
    value = (signed.cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(DecimalType(precision, scale))
    return F.when(b != 0, value)


def divide_or_zero(num: Column | str, den: Column | str) -> Column:
    """Report-model division: NULL for a NULL numerator, 0 for a zero or NULL divisor."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(n.isNull(), F.lit(None).cast("double")).when(
        d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Double quotient, NULL when the divisor is 0 or either side is NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def int_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean with the remainder dropped (truncated toward zero)."""
    t = _col(total).cast("long")
    c = _col(count).cast("long")
    q = F.abs(t) - F.abs(t) % c
    return F.when(c != 0, (F.signum(t) * (q / c)).cast("int"))


def ntile_of_rank(rank: Column | str, n: Column | str, tiles: int = 5) -> Column:
    """Tile number of row ``rank`` (1-based) among ``n`` rows, as NTILE assigns it.

    Tiles differ in size by at most one and the larger ones come first.
    """
    i = _col(rank).cast("long")
    total = _col(n).cast("long")
    q = F.floor(total / tiles).cast("long")
    r = (total % tiles).cast("long")
    big = r * (q + 1)
    first = F.floor((i - 1) / (q + 1)).cast("long") + 1
    rest = r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(i <= big, first).otherwise(rest).cast("int")
