"""Column expressions shared by the operators."""

from flyby.functions.columns import (
    decimal_text_to_double,
    digits_to_bigint,
    mean_diameter,
    month_of,
    null_if_nan,
    size_or_null,
    strict_date,
)

__all__ = [
    "decimal_text_to_double",
    "digits_to_bigint",
    "mean_diameter",
    "month_of",
    "null_if_nan",
    "size_or_null",
    "strict_date",
]
