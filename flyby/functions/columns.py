"""Column expressions for the feed's loosely typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail a task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, and an
# optional exponent.  Anything else ("n/a", "", "far") is not a number.  The
# patterns end in \z, since $ would also match before a final line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ASCII_DIGITS = r"^[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c: Column | str) -> Column:
    """Decimal text as double; the text 'NaN' as NaN; any other text NULL."""
    c = _col(c)
    return (F.when(c == F.lit("NaN"), F.lit(float("nan")))
            .when(c.rlike(DECIMAL_TEXT), c.try_cast("double")))


def digits_to_bigint(c: Column | str) -> Column:
    """A string of ASCII digits (leading zeros allowed) as bigint, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("bigint"))


def strict_date(c: Column | str) -> Column:
    """Text that is exactly yyyy-MM-dd and a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def mean_diameter(lo: Column | str, hi: Column | str) -> Column:
    """Midpoint of a diameter range; NULL when either bound is NULL."""
    return (_col(lo) + _col(hi)) / F.lit(2.0)


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so that aggregates skip it like a missing value."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def month_of(date_text: Column | str) -> Column:
    """The yyyy-MM prefix of a date string."""
    return F.substring(_col(date_text), 1, 7)


def size_or_null(c: Column | str) -> Column:
    """Number of elements; NULL for a NULL array whatever the size-of-NULL setting."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(c))
