"""The whole daily run: security dimension with profiles, bar refresh, screen and watchlist.

:func:`nightly_run` computes the screen that a run ends with and changes nothing. :func:`run_nightly`
is the job itself. It marks each finished step, so that a run that was stopped goes on where it was;
every step can also be repeated without harm, as the dimension is replaced whole and the refresh appends
only bars that the store does not have.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equiscan import sinks, store
from equiscan.config import DEFAULT_AS_OF, RefreshConfig, ScanConfig
from equiscan.jobs import runs, universe
from equiscan.operators.enrich import apply_profiles
from equiscan.plans import refresh as refresh_plan
from equiscan.plans import scan as scan_plan
from equiscan.session import pin
from equiscan.sources import load_bars, load_securities, read_table

STEPS = ("securities", "bars", "watchlist")


def updated_securities(spark: SparkSession, stored: DataFrame, landed_dir: str) -> DataFrame:
    """The dimension built anew from the landed directories, or ``stored`` if they list nothing, with
    missing profiles filled from the landed lookups."""
    built = pin(universe.build_universe(spark, landed_dir))
    return apply_profiles(stored if built.isEmpty() else built, universe.parse_profiles(spark, landed_dir))


def nightly_run(spark: SparkSession, tables_dir: str, scan: ScanConfig = ScanConfig(),
                refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The screen's selection after a whole daily run over the stored and landed tables."""
    securities = pin(updated_securities(spark, load_securities(spark, tables_dir), tables_dir))
    bars = load_bars(spark, tables_dir)
    rows = refresh_plan.refresh_bars(bars, securities.select("ticker"), read_table(spark, tables_dir, "vendor_bars"), refresh)
    return scan_plan.momentum_scan(refresh_plan.store_after_refresh(bars, rows), securities, scan)


def run_nightly(spark: SparkSession, store_dir: str, landed_dir: str, results_dir: str,
                as_of: dt.date = DEFAULT_AS_OF, scan: ScanConfig = ScanConfig(),
                refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Brings the store up to ``as_of``, writes that day's watchlist file and returns the selection. Start
    it again with the same arguments after a stop: finished steps are not repeated."""
    runs.ensure_store(spark, store_dir)
    progress = store.Progress(spark, f"{store_dir.rstrip('/')}/nightly/{as_of}", STEPS)
    if progress.open("securities"):
        built = updated_securities(spark, load_securities(spark, store_dir), landed_dir)
        sinks.replace_securities(built, runs.securities_path(store_dir))
        progress.finish("securities")
    if progress.open("bars"):
        runs.refresh(spark, store_dir, landed_dir, dataclasses.replace(refresh, as_of=as_of))
        progress.finish("bars")
    selected = runs.scan_and_export(spark, store_dir, results_dir, scan, as_of)
    progress.finish("watchlist")
    return selected
