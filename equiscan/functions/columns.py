"""Expressions shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Leading and trailing white space as a line editor leaves it: ASCII blanks, tabs, carriage
# returns and the Unicode separators (Java's \s alone misses the latter).
_EDGE_WHITESPACE = r"^[\s\p{Z}\x{0085}\x{FEFF}]+|[\s\p{Z}\x{0085}\x{FEFF}]+$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so a missing value fails every comparison as it should."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to DATE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c, "yyyy-MM-dd")


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing white space, Unicode separators included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def ticker_window(n: int | None = None, key: str = "ticker", order: str = "date") -> WindowSpec:
    """Bars of one ticker in date order; with ``n``, the frame of the last ``n`` bars."""
    w = Window.partitionBy(key).orderBy(order)
    return w if n is None else w.rowsBetween(-(n - 1), Window.currentRow)


def rolling_full(agg: Callable[[Column], Column], c: Column | str, n: int,
                 window: WindowSpec | None = None) -> Column:
    """``agg`` over the last ``n`` bars, defined only when all ``n`` inputs are present and
    non-null; otherwise NULL."""
    c = F.col(c) if isinstance(c, str) else c
    w = window if window is not None else ticker_window(n)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))


def required_date(as_of: dt.date) -> dt.date:
    """The day whose bar a current ticker must hold: ``as_of``, or the Friday before a weekend
    day. Holidays are not considered."""
    return as_of - dt.timedelta(days=max(as_of.weekday() - 4, 0))
