"""The momentum screen and the reports built on it.

Plan shape: one shuffle by ticker computes every indicator and the per-ticker snapshot, which is
pinned in the checkpoint folder because every later stage reads it; the snapshot joins the security
dimension (a broadcast when Spark's size estimate allows, a shuffle join otherwise); the exact
thresholds come back as one row of literals; the selection is numbered by a parallel global sort.

Backtests and parameter grids run the same rules once per group (scan date or setting): the
thresholds are grouped quantiles and the numbering restarts per group, so no group is gathered in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.operators import screen
from equiscan.operators.indicators import indicator_panel
from equiscan.operators.quantiles import QuantileSpec, exact_quantiles
from equiscan.operators.report import watchlist
from equiscan.operators.screen import (
    GAIN_COLUMNS,
    THRESHOLD_COLUMNS,
    any_horizon,
    approx_gain_thresholds,
    attach_securities,
    gain_thresholds,
    rank_results,
    screen_candidates,
    select_leaders,
    with_thresholds,
)
from equiscan.operators.snapshot import SNAPSHOT_COLUMNS, market_snapshot
from equiscan.session import pin

SECURITY_FIELDS = ["ticker", "exchange", "asset_class", "sector", "industry"]
CANDIDATE_COLUMNS = ["ticker", "date", "close", "ma200", "avg_dollar_volume", "adr_percent",
                     *GAIN_COLUMNS, "sector", "industry", "exchange", "asset_class"]
RESULT_COLUMNS = ["rank", "ticker", "date", "close", "adr_percent", "avg_dollar_volume",
                  *GAIN_COLUMNS, "sector", "industry", "exchange", "asset_class"]


@dataclass
class ScanStages:
    """Intermediate frames of one screen run."""

    snapshot: DataFrame
    securities: DataFrame
    joined: DataFrame
    candidates: DataFrame
    thresholds: DataFrame


def snapshot_of(bars: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    return market_snapshot(indicator_panel(bars, cfg))


def run_stages(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> ScanStages:
    snap = pin(snapshot_of(bars, cfg))
    secs = securities.select(*SECURITY_FIELDS)
    joined = attach_securities(snap, secs)
    candidates = screen_candidates(joined, cfg).select(*CANDIDATE_COLUMNS)
    thresholds = gain_thresholds(candidates, cfg)
    return ScanStages(snap, secs, joined, candidates, thresholds)


def selection(stages: ScanStages) -> DataFrame:
    return rank_results(select_leaders(stages.candidates, stages.thresholds)).select(*RESULT_COLUMNS)


def momentum_scan(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen's selection, numbered by one-month gain. Empty (typed) when nothing passes."""
    return selection(run_stages(bars, securities, cfg))


def export_watchlist(results: DataFrame, as_of: dt.date) -> DataFrame:
    return watchlist(results, as_of)


def horizon_leaders(stages: ScanStages) -> DataFrame:
    return screen.horizon_leaders(stages.candidates, stages.thresholds)


def approx_momentum_scan(stages: ScanStages, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The selection under sketch-based thresholds (rank error at most 0.1 % of the candidates)."""
    thresholds = approx_gain_thresholds(stages.candidates, cfg)
    return rank_results(select_leaders(stages.candidates, thresholds)).select(
        "rank", "ticker", "close", "adr_percent", "avg_dollar_volume", *GAIN_COLUMNS)


def _first_failure(cfg: ScanConfig) -> Column:
    """Name of the first screen rule a joined snapshot fails, or NULL when it is a candidate."""
    rules = [
        ("volume", screen.volume_ok(cfg)),
        ("adr", screen.adr_ok(cfg)),
        ("price", screen.price_ok(cfg)),
        ("sector", screen.sector_ok(cfg)),
        ("industry", screen.industry_ok(cfg)),
        ("trend", screen.trend_ok(cfg)),
    ]
    out = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def scan_dropouts(stages: ScanStages, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """For every ticker with bars, the first stage it fails, ``below_threshold``, or ``selected``."""
    marked = stages.snapshot.join(
        stages.securities.withColumn("_listed", F.lit(True)), "ticker", "left")
    staged = with_thresholds(marked, stages.thresholds).select(
        "ticker",
        F.when(F.col("_listed").isNull(), F.lit("no_security"))
        .otherwise(F.coalesce(_first_failure(cfg),
                              F.when(any_horizon(), F.lit("selected")).otherwise(F.lit("below_threshold"))))
        .alias("stage"),
    )
    return staged


def scan_funnel(dropouts: DataFrame) -> DataFrame:
    """Tickers left after each stage, as one row, counted from each ticker's dropout stage."""
    s = F.col("stage")

    def past(*stages: str) -> Column:
        return F.count_if(~s.isin(*stages))

    early = ["no_security"]
    base = early + ["volume", "adr", "price"]
    excl = base + ["sector", "industry"]
    trend = excl + ["trend"]
    return dropouts.agg(
        F.count(F.lit(1)).alias("tickers_with_bars"),
        past(*early).alias("joined"),
        past(*base).alias("passed_base"),
        past(*excl).alias("after_exclusions"),
        past(*trend).alias("after_trend"),
        F.count_if(s == "selected").alias("selected"),
    )


# ---------------------------------------------------------------------------------------------
# Parameter grid

GRID_ADR = (5.0, 7.0, 9.0)


def grid_settings(base: ScanConfig = ScanConfig()) -> list[tuple[str, float, bool, bool]]:
    """(label, minimum ADR, moving-average rule, industry exclusion) for the twelve settings."""
    out = []
    for adr in GRID_ADR:
        for ma in (True, False):
            for bio in (True, False):
                label = f"adr{int(adr)}_ma{'on' if ma else 'off'}_bio{'on' if bio else 'off'}"
                out.append((label, adr, ma, bio))
    return out


def grid_candidates(joined: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The candidates of every setting, named by ``config``. Rows are read once and fanned out to the
    settings inside each task, after the rules that all settings share."""
    settings = F.array(*[
        F.struct(F.lit(label).alias("config"), F.lit(adr).alias("_min_adr"),
                 F.lit(ma).alias("_ma"), F.lit(bio).alias("_bio"))
        for label, adr, ma, bio in grid_settings(cfg)
    ])
    shared = (F.coalesce(screen.volume_ok(cfg) & screen.price_ok(cfg), F.lit(False)) & screen.sector_ok(cfg)
              & F.coalesce(F.col("adr_percent") >= min(GRID_ADR), F.lit(False)))
    fanned = joined.where(shared).select("*", F.explode(settings).alias("_s")).select("*", "_s.*").drop("_s")
    trend = F.when(F.col("_ma"), screen.trend_ok(ScanConfig(use_ma_filter=True))).otherwise(F.lit(True))
    industry = F.when(F.col("_bio"), screen.industry_ok(cfg)).otherwise(F.lit(True))
    return fanned.where((F.col("adr_percent") >= F.col("_min_adr")) & industry & trend).drop("_min_adr", "_ma", "_bio")


def scan_parameter_grid(stages: ScanStages, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen under each grid setting, thresholds recomputed over each setting's candidates;
    one row per (config, selected ticker)."""
    candidates = grid_candidates(stages.joined, cfg)
    thresholds = gain_thresholds(candidates, cfg, ["config"])
    selected = select_leaders(candidates, thresholds, ["config"])
    return rank_results(selected, ["config"]).select("config", "ticker", "rank", "gain_1m")


# ---------------------------------------------------------------------------------------------
# Backtest

AHEAD = {"next_1m": 21, "next_3m": 63, "next_6m": 126}
LATER_COLUMNS = [*AHEAD, "known_on"]


def with_later_closes(bars: DataFrame) -> DataFrame:
    """Adds to each bar the closes of the ticker's own 21st, 63rd and 126th bar after it, and as
    ``known_on`` the date of the 21st."""
    own = Window.partitionBy("ticker").orderBy("date")
    later = {name: F.lead("close", n).over(own) for name, n in AHEAD.items()}
    return bars.withColumns(later | {"known_on": F.lead("date", AHEAD["next_1m"]).over(own)})


def gain_until(later: str) -> Column:
    """Percent gained from the snapshot's close to a later one; NULL without either."""
    return (F.try_divide(F.col(later), F.col("close")) - 1) * 100


def running_snapshot(panel: DataFrame) -> DataFrame:
    """At every bar, the snapshot the screen would take with that bar as the latest: each
    column's last non-null value so far. ``_next`` is the ticker's next bar date."""
    w = Window.partitionBy("ticker").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select(
        "ticker", "date", *[c for c in LATER_COLUMNS if c in panel.columns],
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in SNAPSHOT_COLUMNS],
        F.lead("date").over(w).alias("_next"),
    )


def daily_snapshots(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """What the screen would have seen on every stored trading date (``scan_date``), with securities as
    they are now. ``date`` is the ticker's latest bar date by then.

    Indicators only look back, so one panel serves every date. Each bar covers the scan dates up to its
    ticker's next bar, found by an equi-join of the covered calendar days with the distinct bar dates."""
    snaps = running_snapshot(indicator_panel(bars, cfg))
    dates = bars.select(F.col("date").alias("scan_date")).distinct()
    last_day = bars.agg(F.max("date")).first()[0]
    covered = snaps.select("*", F.explode(F.sequence(
        F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last_day).cast("date")))).alias("scan_date")).drop("_next")
    return covered.join(F.broadcast(dates), "scan_date").join(securities.select(*SECURITY_FIELDS), "ticker")


def scan_history(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig(),
                 more: Sequence[str] = ()) -> DataFrame:
    """The screen replayed as of every stored trading date, using only bars up to that date. ``more``
    columns of the snapshots and securities follow the usual ones."""
    candidates = pin(screen_candidates(daily_snapshots(bars, securities, cfg), cfg))
    thresholds = gain_thresholds(candidates, cfg, ["scan_date"])
    selected = select_leaders(candidates, thresholds, ["scan_date"])
    return rank_results(selected, ["scan_date"]).select(
        "scan_date", "rank", "ticker", "date", "close", "adr_percent", "avg_dollar_volume", *GAIN_COLUMNS, *more)


def scan_forward_returns(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """What each ticker selected in the backtest went on to gain over its own next 21, 63 and 126 bars."""
    history = scan_history(with_later_closes(bars), securities, cfg, list(AHEAD))
    return history.select("scan_date", "ticker", "rank", "close",
                          *[gain_until(c).alias(c.replace("next", "return")) for c in AHEAD])


def grid_picks(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The candidates of every grid setting on every trading date, whether they are ``picked``, what
    they went on to gain over their own next 21 bars (``later_gain``) and that span's last date (``known_on``)."""
    by = ["config", "scan_date"]
    candidates = pin(grid_candidates(daily_snapshots(with_later_closes(bars), securities, cfg), cfg).select(
        *by, "ticker", *GAIN_COLUMNS, gain_until("next_1m").alias("later_gain"), "known_on"))
    return with_thresholds(candidates, gain_thresholds(candidates, cfg, by), by).select(
        *by, "ticker", any_horizon().alias("picked"), "later_gain", "known_on")


def grid_backtest(bars: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Each grid setting's picks over all trading dates, and what they and the candidates they were
    chosen from gained on average over the next 21 bars. One row per setting, also without picks."""
    gain = F.when(F.col("picked"), F.col("later_gain"))
    days = grid_picks(bars, securities, cfg).groupBy("config", "scan_date").agg(
        F.count_if("picked").alias("n"), F.count(gain).alias("n_gain"), F.sum(gain).alias("gain"),
        F.count("later_gain").alias("n_all"), F.sum("later_gain").alias("all"))
    found = days.groupBy("config").agg(
        F.count_if(F.col("n") > 0).alias("scan_days"), F.sum("n").alias("picks"), F.sum("n_gain").alias("evaluated"),
        F.try_divide(F.sum("gain"), F.sum("n_gain")).alias("mean_return"),
        F.try_divide(F.sum("all"), F.sum("n_all")).alias("candidate_mean_return"))
    names = bars.sparkSession.createDataFrame([(s[0],) for s in grid_settings(cfg)], "config string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("scan_days", "picks", "evaluated")]
    return names.join(found, "config", "left").select("config", *counts, "mean_return", "candidate_mean_return")


def watchlist_stays(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's unbroken runs of scan dates in the backtest. Dates on which nothing is selected
    count too, so a run ends at the first one without the ticker."""
    # One row per trading date, which the calendar bounds.
    days = bars.select(F.col("date").alias("scan_date")).distinct().select(
        "scan_date", F.row_number().over(Window.orderBy("scan_date")).alias("_day"),
        F.max("scan_date").over(Window.partitionBy()).alias("_last"))
    own = Window.partitionBy("ticker").orderBy("_day")
    runs = history.join(F.broadcast(days), "scan_date").withColumn("_run", F.col("_day") - F.row_number().over(own))
    return runs.groupBy("ticker", "_run").agg(
        F.min("scan_date").alias("first_scan_date"), F.max("scan_date").alias("last_scan_date"),
        F.count("*").alias("scans"), F.min("rank").alias("best_rank"),
        (F.max("scan_date") == F.max("_last")).alias("ongoing")).drop("_run")


def sector_selection_counts(stages: ScanStages) -> DataFrame:
    """Candidates, selected tickers and their median one-month gain per sector and industry. Null is a
    value of its own, apart from '' and N/A."""
    picked = with_thresholds(stages.candidates, stages.thresholds).withColumn("_picked", any_horizon())
    # As JSON text a pair is never null, and null, '' and N/A differ.
    pairs = picked.select("sector", "industry", "_picked", F.when(F.col("_picked"), F.col("gain_1m")).alias("gain_1m"),
                          F.to_json(F.struct("sector", "industry")).alias("_pair"))
    medians = exact_quantiles(pairs, [QuantileSpec("median_gain_1m", "gain_1m", 0.5)], ["_pair"])
    counts = pairs.groupBy("_pair").agg(
        F.first("sector").alias("sector"), F.first("industry").alias("industry"),
        F.count("*").alias("candidates"), F.count_if("_picked").alias("selected"))
    return counts.join(medians, "_pair").select("sector", "industry", "candidates", "selected", "median_gain_1m")


__all__ = [
    "RESULT_COLUMNS", "THRESHOLD_COLUMNS", "ScanStages", "approx_momentum_scan", "export_watchlist",
    "grid_backtest", "horizon_leaders", "momentum_scan", "run_stages", "scan_dropouts", "scan_forward_returns",
    "scan_funnel", "scan_history", "scan_parameter_grid", "sector_selection_counts", "selection", "snapshot_of",
    "watchlist_stays",
]
