"""Jobs that change the store.

The store is a folder of versioned tables (``daily_bars.parquet``, ``securities.parquet``, ...)
as :mod:`equiscan.store` writes them; landed inputs (vendor deliveries, profile lookups,
directories) are read from a separate folder. Every function computes its result with the
read-only jobs and then writes it, so the result of a run is the same frame the matching query
returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import sinks, store
from equiscan.config import DEFAULT_AS_OF, AuditConfig, RefreshConfig, ScanConfig
from equiscan.operators.enrich import apply_profiles
from equiscan.operators.quality import assert_valid_securities, validate_bars
from equiscan.operators.reconcile import needs_reload, reconcile_store
from equiscan.jobs import scan as scan_jobs
from equiscan.jobs import universe as universe_jobs
from equiscan.operators.universe import build_universe, listing_candidates, listing_lines, rejected_listings
from equiscan.operators.splits import on_todays_basis, with_splits
from equiscan.plans import backtest, maintenance
from equiscan.plans import refresh as refresh_plan
from equiscan.plans import scan as scan_plan
from equiscan.schemas import SECURITIES, STORED_BARS
from equiscan.session import pin
from equiscan.sources import load_bars, load_securities, read_table, table_path
from equiscan.sources.lists import listed_tickers, read_ticker_list_file
from equiscan.sources.profiles import parse_profiles
from equiscan.sources.vendor import conform_vendor_bars, latest_vendor_bars


def bars_path(store_dir: str) -> str:
    return table_path(store_dir, "daily_bars")


def securities_path(store_dir: str) -> str:
    return table_path(store_dir, "securities")


def ensure_store(spark: SparkSession, store_dir: str) -> bool:
    """Creates the bar store and the security dimension, empty, where they are absent; returns
    True when it created either."""
    made_bars = store.create(spark, bars_path(store_dir), STORED_BARS)
    made_secs = store.create(spark, securities_path(store_dir), SECURITIES)
    return made_bars or made_secs


def initial_load(spark: SparkSession, store_dir: str, landed_dir: str,
                 cfg: RefreshConfig = RefreshConfig()) -> int:
    """Creates the store if needed and loads every security's backfill window."""
    ensure_store(spark, store_dir)
    return refresh(spark, store_dir, landed_dir, cfg)


def refresh(spark: SparkSession, store_dir: str, landed_dir: str, cfg: RefreshConfig = RefreshConfig()) -> int:
    """Appends one refresh's rows to the bar store as a single committed batch. A rerun, or a
    restart after a stop, computes the rows again from the committed store, so no row is
    appended twice. Returns the number of rows appended."""
    bars = load_bars(spark, store_dir)
    rows = refresh_plan.refresh_bars(bars, load_securities(spark, store_dir, ["ticker"]),
                                     read_table(spark, landed_dir, "vendor_bars"), cfg)
    return sinks.append_bars(rows, bars, bars_path(store_dir))


def store_refreshed_bars(spark: SparkSession, store_dir: str, landed_dir: str,
                         cfg: RefreshConfig = RefreshConfig()) -> int:
    """Writes stored bars plus one refresh's rows as a new version of the bar store; the old
    version stays readable until the new one is committed."""
    bars = load_bars(spark, store_dir)
    rows = refresh_plan.refresh_bars(bars, load_securities(spark, store_dir, ["ticker"]),
                                     read_table(spark, landed_dir, "vendor_bars"), cfg)
    return sinks.replace_bars(refresh_plan.store_after_refresh(bars, rows), bars_path(store_dir))


def write_dropped_rows(spark: SparkSession, store_dir: str, landed_dir: str, out_path: str,
                       cfg: RefreshConfig = RefreshConfig()) -> int:
    """Writes the refresh's quarantine report of vendor rows it does not append."""
    bars = load_bars(spark, store_dir)
    secs = load_securities(spark, store_dir, ["ticker"])
    vendor = read_table(spark, landed_dir, "vendor_bars")
    stages = refresh_plan.refresh_stages(bars, secs, vendor, cfg)
    return sinks.write_table(refresh_plan.refresh_dropped_rows(stages, vendor, cfg), out_path)


def audit(spark: SparkSession, store_dir: str, list_path: str, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Flags short histories and writes them as the repair list (nothing when none is flagged,
    keeping any older list). Returns the flagged tickers."""
    flagged = pin(refresh_plan.audit_flags(load_bars(spark, store_dir), cfg))
    sinks.write_ticker_list(flagged, list_path)
    return flagged


def delete_listed(spark: SparkSession, store_dir: str, list_lines: DataFrame) -> int:
    """Writes the bar store without the listed tickers' bars as a new version; the security
    dimension is not touched."""
    remaining = load_bars(spark, store_dir).join(listed_tickers(list_lines), "ticker", "left_anti")
    return sinks.replace_bars(remaining, bars_path(store_dir))


def audit_and_repair(spark: SparkSession, store_dir: str, list_path: str, cfg: AuditConfig = AuditConfig()) -> int | None:
    """Audit, hand the flagged tickers to the delete step as a ticker list, write the remaining
    bars. Returns the new store version, or None when nothing was flagged."""
    flagged = audit(spark, store_dir, list_path, cfg)
    if flagged.isEmpty():
        return None
    return delete_listed(spark, store_dir, sinks.read_ticker_list_store(spark, list_path))


def refresh_after_repair(spark: SparkSession, store_dir: str, landed_dir: str, list_path: str,
                         audit_cfg: AuditConfig = AuditConfig(), cfg: RefreshConfig = RefreshConfig()) -> int:
    """Audit and delete, then refresh the repaired store."""
    audit_and_repair(spark, store_dir, list_path, audit_cfg)
    return refresh(spark, store_dir, landed_dir, cfg)


def repair_until_stable(spark: SparkSession, store_dir: str, landed_dir: str,
                        audit_cfg: AuditConfig = AuditConfig(), cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Repair rounds until the store stops changing; writes the final store and returns the
    report of the first round's flagged tickers."""
    result = maintenance.repair_until_stable(load_bars(spark, store_dir),
                                             load_securities(spark, store_dir, ["ticker"]),
                                             read_table(spark, landed_dir, "vendor_bars"), audit_cfg, cfg)
    sinks.replace_bars(result.store, bars_path(store_dir))
    return result.report


def clear_bars(spark: SparkSession, store_dir: str) -> int:
    """An empty new version of the bar store, schema kept; the dimension is untouched."""
    return store.replace(spark.createDataFrame([], STORED_BARS), bars_path(store_dir))


def build_and_store_universe(spark: SparkSession, store_dir: str, landed_dir: str) -> int | None:
    """Builds the dimension from the landed directories and replaces the stored one (all five
    columns, profiles reset); an empty build leaves it alone."""
    lines = listing_lines(read_table(spark, landed_dir, "nasdaq_directory"),
                          read_table(spark, landed_dir, "other_directory"))
    return sinks.replace_securities(build_universe(listing_candidates(lines)), securities_path(store_dir))


def load_universe_files(spark: SparkSession, store_dir: str, nasdaq_file: str, other_file: str,
                        landed_dir: str) -> int | None:
    """Builds the dimension from the two downloaded directory files, fills the profiles looked up so far
    and replaces the stored dimension; an empty result leaves it alone. Lines that become no security
    are written with their reasons to the quarantine table ``rejected_listings``."""
    rejected = rejected_listings(universe_jobs.file_lines(spark, nasdaq_file, other_file))
    sinks.write_table(rejected, table_path(store_dir, "rejected_listings"))
    built = universe_jobs.universe_from_files(spark, nasdaq_file, other_file, landed_dir)
    return sinks.replace_securities(built, securities_path(store_dir))


def quarantine_bars(spark: SparkSession, store_dir: str, out_path: str) -> int:
    """Writes the stored bars that break a rule as a quarantine table; the store stays as it is."""
    return sinks.write_table(validate_bars(load_bars(spark, store_dir)), out_path)


def repair_listed(spark: SparkSession, store_dir: str, landed_dir: str, list_file: str,
                  cfg: RefreshConfig = RefreshConfig()) -> int:
    """Deletes the bars of the tickers in a list file and refreshes, so that they are loaded anew."""
    delete_listed_file(spark, store_dir, list_file)
    return refresh(spark, store_dir, landed_dir, cfg)


def delete_listed_file(spark: SparkSession, store_dir: str, list_file: str) -> int:
    """:func:`delete_listed` for a ticker list kept as a text file."""
    return delete_listed(spark, store_dir, read_ticker_list_file(spark, list_file))


def enrich(spark: SparkSession, store_dir: str, landed_dir: str) -> int | None:
    """Fills missing sectors and industries from the landed lookups and writes the dimension;
    a rerun on the same lookups writes the same rows."""
    secs = load_securities(spark, store_dir)
    updated = apply_profiles(secs, parse_profiles(read_table(spark, landed_dir, "profile_payloads")))
    return sinks.replace_securities(updated, securities_path(store_dir))


def validate(spark: SparkSession, store_dir: str) -> None:
    """Fails when the stored dimension breaks a rule."""
    assert_valid_securities(read_table(spark, store_dir, "securities"))


def scan_and_export(spark: SparkSession, store_dir: str, results_dir: str, cfg: ScanConfig = ScanConfig(),
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Runs the screen, writes the dated watchlist file (nothing when no ticker is selected) and
    returns the result."""
    stages = scan_plan.run_stages(load_bars(spark, store_dir), load_securities(spark, store_dir), cfg)
    result = scan_plan.selection(stages)
    sinks.write_watchlist(scan_plan.export_watchlist(result, as_of), results_dir)
    return result


def export_history(spark: SparkSession, store_dir: str, results_dir: str, cfg: ScanConfig = ScanConfig()) -> int:
    """Writes the watchlist file of every date of the backtest; returns their number."""
    return sinks.write_text_files(scan_jobs.scan_watchlist_history(spark, store_dir, cfg), results_dir)


def adjust_splits(spark: SparkSession, store_dir: str, landed_dir: str, cfg: RefreshConfig = RefreshConfig()) -> int:
    """Refreshes the store and writes it on today's share basis as a new version. A rerun finds no split that
    is not adjusted yet, so it changes no price and no volume."""
    return sinks.replace_bars(on_todays_basis(_with_splits(spark, store_dir, landed_dir, cfg)), bars_path(store_dir))


def _with_splits(spark: SparkSession, store_dir: str, landed_dir: str, cfg: RefreshConfig) -> DataFrame:
    bars, vendor = load_bars(spark, store_dir), read_table(spark, landed_dir, "vendor_bars")
    rows = refresh_plan.refresh_bars(bars, load_securities(spark, store_dir, ["ticker"]), vendor, cfg)
    latest = latest_vendor_bars(conform_vendor_bars(vendor, distinct=False), deliveries=False)
    return with_splits(refresh_plan.store_after_refresh(bars, rows), latest)


def scan_without_splits(spark: SparkSession, store_dir: str, landed_dir: str, results_dir: str, cfg: ScanConfig = ScanConfig(),
                        refresh_cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Screens the refreshed store on today's share basis, writes that scan's watchlist file (nothing when no
    ticker is selected) and returns the picks that splits fake, hide or move. The store stays as it is."""
    marked = _with_splits(spark, store_dir, landed_dir, refresh_cfg)
    impact, adjusted = backtest.split_scan_impact(marked, load_securities(spark, store_dir), cfg)
    sinks.write_watchlist(scan_plan.export_watchlist(adjusted, refresh_cfg.as_of), results_dir)
    return impact


def reconcile(spark: SparkSession, store_dir: str, landed_dir: str, list_path: str) -> DataFrame:
    """Compares the store with the vendor's latest values, writes the tickers that need a reload as a ticker
    list (nothing when there are none) and returns the report. Delete them and refresh to reload."""
    report = pin(reconcile_store(load_bars(spark, store_dir),
                                 conform_vendor_bars(read_table(spark, landed_dir, "vendor_bars"), distinct=False)))
    sinks.write_ticker_list(needs_reload(report), list_path)
    return report


def copy_landed_to_store(spark: SparkSession, landed_dir: str, store_dir: str) -> None:
    """Seeds a store from landed tables: bars and the dimension as their first versions."""
    bars = read_table(spark, landed_dir, "daily_bars")
    store.replace(bars.select(*[F.col(c) for c in STORED_BARS.fieldNames()]), bars_path(store_dir))
    store.replace(read_table(spark, landed_dir, "securities"), securities_path(store_dir))
