"""Column expressions that turn raw export text into typed values.

Every parser returns NULL for text it cannot read, so a bad value never
fails a job and Catalyst is free to reorder filters around the parse.
All of them are built-in Spark expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Patterns end in \z, as $ also matches before a final line break.
# Plain integer: optional minus sign, then digits ("2.5", "1.0", "n/a" fail).
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal: optional minus sign, digits, optional fraction ("2,50", "1e3" fail).
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The two invoice time layouts of the export: ISO and month-first US style.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
US_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

PRICE_TYPE = DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Integer quantity, or NULL unless the text is a plain in-range integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_price_value(c: Column | str) -> Column:
    """Price rounded half away from zero to cents, or NULL if not a plain decimal.

    Casting the exact text straight to two places rounds once, from the
    written value, so "1.655" gives 1.66 and "0.001" gives 0.00.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(DecimalType(38, 2)))


def parse_price(c: Column | str) -> Column:
    """Unit price as decimal(10,2); NULL when unparseable or out of range."""
    return parse_price_value(c).try_cast(PRICE_TYPE)


def parse_invoice_time(c: Column | str) -> Column:
    """Invoice time as timestamp_ntz from either export layout.

    One anchored match picks the layout.  ISO text is then cast as a whole;
    the parts of the month-first layout are cut out at their separators and
    assembled with ``try_make_timestamp_ntz``.  Both reject impossible
    calendar days and do not depend on the session time zone.
    """
    c = _col(c)

    def num(part: Column) -> Column:
        return part.cast("int")

    day, time = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    us = F.try_make_timestamp_ntz(
        num(F.substring_index(day, "/", -1)), num(F.substring_index(day, "/", 1)),
        num(F.substring_index(F.substring_index(day, "/", 2), "/", -1)),
        num(F.substring_index(time, ":", 1)), num(F.substring_index(time, ":", -1)), F.lit(0),
    )
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz")).when(c.rlike(US_TIME_PATTERN), us)


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == "")


def clean_code(c: Column | str, width: int) -> Column:
    """Identifier as compared by the warehouse: trailing spaces off, upper case, cut."""
    return F.substring(F.upper(F.rtrim(_col(c))), 1, width)


def clean_text(c: Column | str, width: int) -> Column:
    """Free text: trailing spaces off, case kept, cut to the column width."""
    return F.substring(F.rtrim(_col(c)), 1, width)


def starts_with_c(c: Column | str) -> Column:
    """Cancellation marker: invoice number beginning with C or c; NULL gives False."""
    return F.coalesce(F.upper(F.substring(_col(c), 1, 1)) == "C", F.lit(False))
