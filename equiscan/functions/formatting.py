"""Report formats: currency with thousands separators, percent with two decimals.

``format_number`` rounds the exact binary value half-even, as Python's ``format`` does, so 0.125
gives 0.12 and 2.675 gives 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency(c: Column | str, decimals: int, missing: str = "N/A") -> Column:
    """``$1,234.50``; a negative value gives ``$-1.00``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("$"), F.format_number(c, decimals)), F.lit(missing))


def percent(c: Column | str, missing: str = "N/A") -> Column:
    """``7.25%``, two decimals and no grouping."""
    c = F.col(c) if isinstance(c, str) else c
    # SQL format_number also takes a DecimalFormat pattern; this one has no grouping.
    fixed = F.call_function("format_number", c, F.lit("0.00"))
    return F.coalesce(F.concat(fixed, F.lit("%")), F.lit(missing))
