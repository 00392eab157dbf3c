"""Column-level helpers: every function returns a built-in Spark Column expression."""

from equiscan.functions.columns import (
    nan_to_null,
    parse_date,
    required_date,
    rolling_full,
    strip_whitespace,
    ticker_window,
)
from equiscan.functions.formatting import currency, percent

__all__ = [
    "currency",
    "nan_to_null",
    "parse_date",
    "percent",
    "required_date",
    "rolling_full",
    "strip_whitespace",
    "ticker_window",
]
