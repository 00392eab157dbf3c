"""Rolling indicators of the screen, per ticker over its own bars in date order.

Windows count bars, not calendar days, and a rolling value is defined only when every bar of its
window has a non-null input.

Cost. Spark evaluates a sliding frame by re-aggregating the whole frame for every row, so a
200-bar mean costs 200 updates per bar. Here only short frames slide; longer ones are built from
linear-time pieces:

* a long mean is a difference of running sums (running frames are incremental) divided by ``n``;
* a long minimum is the minimum of a few lagged minimums of the shortest window (minimums may
  overlap), e.g. 63 bars from three 21-bar blocks and 126 from six; a window that would need more
  than ``MAX_BLOCKS`` blocks is built from the largest shorter window instead;
* "all ``n`` inputs present" is a difference of running counts, exact in integers.

All pieces share one partitioning and order, so the plan has a single shuffle by ticker and a
single sort. Every lag reads a column of the first level, so the default settings need two
stacked Window operators, each streaming over the sorted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.functions import rolling_full
from equiscan.schemas import BAR_COLUMNS

# Added to the low before dividing, so a zero low gives a huge factor rather than an error.
RANGE_EPSILON = 1e-9

# Means add up sums over blocks of this many bars.
MEAN_BLOCK = 25

# A long minimum takes at most this many lagged blocks of a shorter one.
MAX_BLOCKS = 8

INDICATOR_COLUMNS = [
    "ma200",
    "dollar_volume",
    "avg_dollar_volume",
    "adr_percent",
    "gain_1m",
    "gain_3m",
    "gain_6m",
]



def _order():
    return Window.partitionBy("ticker").orderBy("date")


def _running():
    return _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def dollar_volume() -> Column:
    return F.col("close") * F.col("volume")


def range_factor() -> Column:
    return F.try_divide(F.col("high"), F.col("low") + F.lit(RANGE_EPSILON))


def _lagged(c: str, n: int) -> Column:
    return F.coalesce(F.lag(c, n).over(_order()), F.lit(0))


def _mean_columns(src: Column, n: int, tag: str) -> tuple[dict[str, Column], Column]:
    """(block columns to add first, mean expression) of the mean over ``n`` bars.

    Sums over short blocks are added up by their lags, so a bar that has left the window leaves
    nothing behind, not even a rounding error."""
    size = min(n, MEAN_BLOCK)
    sizes = {size: [i * size for i in range(n // size)]}
    if n % size:
        sizes[n % size] = [n - n % size]
    first, total, present = {}, F.lit(0.0), F.lit(0)
    for bars, lags in sizes.items():
        block = _order().rowsBetween(-(bars - 1), Window.currentRow)
        s, c = f"_s{bars}_{tag}", f"_c{bars}_{tag}"
        first |= {s: F.sum(F.coalesce(src, F.lit(0.0))).over(block), c: F.count(src).over(block)}
        for lag in lags:
            total = total + (_lagged(s, lag) if lag else F.col(s))
            present = present + (_lagged(c, lag) if lag else F.col(c))
    return first, F.when(present == n, total / F.lit(float(n)))


def indicator_panel(bars: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Every bar with its indicators: ``ma200``, ``dollar_volume``, ``avg_dollar_volume``,
    ``adr_percent`` and ``gain_1m``/``gain_3m``/``gain_6m``."""
    extra = [c for c in bars.columns if c not in BAR_COLUMNS]
    base = bars.select(*BAR_COLUMNS, *extra)

    ma_first, ma = _mean_columns(F.col("close"), cfg.ma_window, "ma")
    dv_first, adv = _mean_columns(dollar_volume(), cfg.dollar_volume_window, "dv")

    # Minimums of the low over each gain window, each built from blocks of a shorter one.
    windows = sorted({cfg.gain_window_1m, cfg.gain_window_3m, cfg.gain_window_6m})
    levels: list[dict[str, Column]] = [{}]
    raw: dict[int, str] = {}
    depth: dict[int, int] = {}
    for n in windows:
        name = f"_min_{n}"
        shorter = [b for b in raw if b <= n]
        if not shorter:
            levels[0][name] = F.min("low").over(_order().rowsBetween(-(n - 1), 0))
            depth[n] = 0
        else:
            # Blocks of the shortest window keep every lag on the level above the first; a
            # window needing too many of them stacks on the largest shorter one.
            b = min(shorter) if -(-n // min(shorter)) <= MAX_BLOCKS else max(shorter)
            lags = [F.col(raw[b])] + [F.lag(raw[b], j * b).over(_order()) for j in range(1, n // b)]
            if n % b:
                lags.append(F.lag(raw[b], n - b).over(_order()))
            d = depth[b] + 1
            while len(levels) <= d:
                levels.append({})
            levels[d][name] = F.least(*lags)
            depth[n] = d
        raw[n] = name
    levels[0]["_c_low"] = F.count("low").over(_running())
    levels[0]["_rn"] = F.row_number().over(_order())

    first = {**ma_first, **dv_first, **levels[0]}
    out = base.withColumns(first)
    for lvl in levels[1:-1]:
        out = out.withColumns(lvl)
    # The top level is written inside the final projection, so its lags share one Window
    # operator with the lags of the running sums and counts.
    inline = levels[-1] if len(levels) > 1 else {}

    def gain(n: int) -> Column:
        full = (F.col("_rn") >= n) & ((F.col("_c_low") - _lagged("_c_low", n)) == n)
        low_n = F.when(full, inline.get(raw[n], F.col(raw[n])))
        return (F.try_divide(F.col("close"), low_n) - F.lit(1.0)) * F.lit(100.0)

    adr = (rolling_full(F.sum, range_factor(), cfg.adr_window) / F.lit(float(cfg.adr_window))
           - F.lit(1.0)) * F.lit(100.0)
    return out.select(
        *BAR_COLUMNS, *extra,
        ma.alias("ma200"),
        dollar_volume().alias("dollar_volume"),
        adv.alias("avg_dollar_volume"),
        adr.alias("adr_percent"),
        gain(cfg.gain_window_1m).alias("gain_1m"),
        gain(cfg.gain_window_3m).alias("gain_3m"),
        gain(cfg.gain_window_6m).alias("gain_6m"),
    )
