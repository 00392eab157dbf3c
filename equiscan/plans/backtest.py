"""Backtests on bars of today's share basis: an account that follows the screen, settings chosen as
the past would have chosen them, and the picks that unadjusted splits distort.

The heavy part is the screen on every trading date (:mod:`equiscan.plans.scan`). What follows works on
its picks, and in the end on one row per trading date or month, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.operators.splits import on_todays_basis
from equiscan.plans.scan import grid_picks, grid_settings, momentum_scan, scan_history
from equiscan.schemas import BAR_COLUMNS
from equiscan.session import pin

DEFAULT_SETTING = "adr7_maon_bioon"
TIE = 1e-9


def split_scan_impact(marked: DataFrame, securities: DataFrame,
                      cfg: ScanConfig = ScanConfig()) -> tuple[DataFrame, DataFrame]:
    """(impact, selection on adjusted bars), for bars with their splits as ``with_splits`` finds them. The
    impact has a row per ticker that the screen selects on the bars as they are or on today's share
    basis: ``false_pick`` (only as they are), ``missed`` (only adjusted) or ``kept``."""
    marked = pin(marked)
    adjusted = pin(momentum_scan(on_todays_basis(marked).select(*BAR_COLUMNS), securities, cfg))
    sides = [scan.select("ticker", F.col("rank").alias(f"{name}_rank"), F.col("gain_1m").alias(f"{name}_gain_1m"))
             for name, scan in (("raw", momentum_scan(marked.select(*BAR_COLUMNS), securities, cfg)), ("adjusted", adjusted))]
    split = marked.where(F.col("split").isNotNull()).select("ticker").distinct().withColumn("_split", F.lit(True))
    outcome = (F.when(F.col("adjusted_rank").isNull(), "false_pick").when(F.col("raw_rank").isNull(), "missed")
               .otherwise("kept"))
    impact = sides[0].join(sides[1], "ticker", "full").join(split, "ticker", "left").select(
        "ticker", outcome.alias("outcome"), F.coalesce("_split", F.lit(False)).alias("was_split"),
        "raw_rank", "adjusted_rank", "raw_gain_1m", "adjusted_gain_1m")
    return impact, adjusted


def portfolio_backtest(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """What an account that always holds the screen's picks in equal parts is worth on every trading date.

    It holds a date's picks until the next date, or cash without any. A ticker without a new close neither
    gains nor loses. Trading is free."""
    calendar = Window.orderBy("scan_date")  # one row per trading date
    days = bars.select(F.col("date").alias("scan_date")).distinct().select(
        "scan_date", F.row_number().over(calendar).alias("_day"), F.lead("scan_date").over(calendar).alias("_next"))
    own = Window.partitionBy("ticker").orderBy("_day")
    held = scan_history(bars, securities, cfg).join(F.broadcast(days), "scan_date").select(
        "ticker", "_day", "_next", "close",
        F.coalesce(F.lag("_day").over(own) != F.col("_day") - 1, F.lit(True)).alias("_new"),
        F.coalesce(F.lead("_day").over(own) != F.col("_day") + 1, F.lit(True)).alias("_last"))
    closes = bars.select("ticker", F.col("date").alias("_next"), F.col("close").alias("_now"))
    gain = F.coalesce("_now", "close") / F.col("close") - 1
    # A date's picks are counted on that date; what they gain and which of them go, on the next.
    moves = held.join(closes, ["ticker", "_next"], "left").select(F.explode(F.array(
        F.struct("_day", F.lit(1).alias("held"), F.col("_new").cast("int").alias("bought"),
                 F.lit(0).alias("sold"), F.lit(None).cast("double").alias("gain")),
        F.struct((F.col("_day") + 1).alias("_day"), F.lit(0).alias("held"), F.lit(0).alias("bought"),
                 F.col("_last").cast("int").alias("sold"), gain.alias("gain")))).alias("m")).select("m.*")
    daily = moves.groupBy("_day").agg(*[F.sum(c).alias(c) for c in ("held", "bought", "sold")], F.avg("gain").alias("gain"))
    so_far = calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (days.join(daily, "_day", "left")
            .select("scan_date", count("held").alias("holdings"), count("bought").alias("bought"),
                    count("sold").alias("sold"), F.coalesce("gain", F.lit(0.0)).alias("day_return"))
            .withColumn("value", F.product(F.col("day_return") + 1).over(so_far))
            .withColumn("drawdown", F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)) - 1))


def walk_forward_backtest(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Each month, the grid setting whose picks had gained most on average by the month's first trading
    date, and what its picks of that month gained beside those of the default setting.

    Only returns that had been known by then choose a setting. Of settings within ``TIE`` of the best
    the first by name is taken. Months before the first known return are left out."""
    month = lambda c: F.trunc(c, "month")
    picks = grid_picks(bars, securities, cfg).where("picked").select(
        "config", "later_gain", month("scan_date").alias("_picked_in"), month("known_on").alias("_known_in"))
    # Every pick counts in its own month and, once its return is known, for the months after that one.
    nothing = F.lit(None).cast("double")
    events = picks.select("config", F.explode(F.array(
        F.struct(F.col("_picked_in").alias("month"), F.lit(1).alias("pick"), F.col("later_gain").alias("gain"), nothing.alias("known")),
        F.struct(F.col("_known_in").alias("month"), F.lit(0).alias("pick"), nothing.alias("gain"), F.col("later_gain").alias("known")),
    )).alias("e")).select("config", "e.*").where(F.col("month").isNotNull())
    sums = events.groupBy("config", "month").agg(
        F.sum("pick").alias("picks"), F.count("gain").alias("evaluated"), F.sum("gain").alias("gain"),
        F.count("known").alias("n_known"), F.sum("known").alias("known"))
    # One row per month and setting from here on.
    names = F.array(*[F.lit(s[0]) for s in grid_settings(cfg)])
    months = bars.select(month("date").alias("month")).distinct().select("month", F.explode(names).alias("config"))
    before = Window.partitionBy("config").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = months.join(sums, ["month", "config"], "left").select(
        "month", "config", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("picks", "evaluated")],
        F.try_divide("gain", "evaluated").alias("mean_return"),
        F.sum("n_known").over(before).alias("past_evaluated"), F.sum("known").over(before).alias("_past"))
    whole = Window.partitionBy("month")
    past = F.try_divide("_past", "past_evaluated")
    default = F.max(F.when(F.col("config") == DEFAULT_SETTING, F.col("mean_return"))).over(whole)
    ranked = rows.withColumns({"past_mean_return": past, "default_mean_return": default}).withColumn(
        "_best", F.max("past_mean_return").over(whole))
    chosen = ranked.where(F.col("past_mean_return") >= F.col("_best") - TIE).withColumn(
        "_first", F.min("config").over(whole)).where(F.col("config") == F.col("_first"))
    return chosen.select("month", "config", "past_evaluated", "past_mean_return", "picks", "evaluated",
                         "mean_return", "default_mean_return")
