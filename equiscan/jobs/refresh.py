"""Jobs of the incremental bar refresh and of the vendor deliveries it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.config import AuditConfig, RefreshConfig
from equiscan.operators import reconcile
from equiscan.operators.audit import delete_tickers
from equiscan.operators.freshness import classify_freshness, last_bar_dates, newer_than_stored, plan_fetch
from equiscan.operators.splits import on_todays_basis, with_splits
from equiscan.plans import maintenance
from equiscan.plans import refresh as plan
from equiscan.schemas import BAR_COLUMNS
from equiscan.sources import load_bars, load_securities, read_table
from equiscan.sources.lists import listed_tickers, read_ticker_list_file
from equiscan.sources.vendor import conform_vendor_bars as _conform
from equiscan.sources.vendor import latest_vendor_bars as _latest
from equiscan.sources.vendor import vendor_restatements as _restatements


def _vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_bars")


def ticker_freshness(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Every security as new, stale or current against the required date of ``as_of``."""
    return classify_freshness(load_securities(spark, tables_dir, ["ticker"]),
                              last_bar_dates(load_bars(spark, tables_dir)), cfg.as_of)


def fetch_plan(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Download start date of each new or stale security."""
    return plan_fetch(ticker_freshness(spark, tables_dir, cfg), cfg.as_of, cfg.backfill_days)


def conform_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor rows in the store's bar shape, one per request, ticker and day."""
    return _conform(_vendor(spark, tables_dir))


def latest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per ticker and day: the latest delivery with an open."""
    return _latest(_conform(_vendor(spark, tables_dir), distinct=False))


def vendor_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered with different values by different requests."""
    return _restatements(_conform(_vendor(spark, tables_dir)))


def newer_vendor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest vendor bars strictly after each ticker's last stored date (all, for a ticker
    without stored bars)."""
    latest = _latest(_conform(_vendor(spark, tables_dir), distinct=False), deliveries=False)
    return newer_than_stored(latest, last_bar_dates(load_bars(spark, tables_dir))).select(*BAR_COLUMNS)


def check_append_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting keys of a naive append of every conformed vendor row to the store."""
    batch = _conform(_vendor(spark, tables_dir))
    return plan.check_append_batch(batch, load_bars(spark, tables_dir))


def _stages(spark: SparkSession, tables_dir: str, cfg: RefreshConfig) -> plan.RefreshStages:
    return plan.refresh_stages(load_bars(spark, tables_dir), load_securities(spark, tables_dir, ["ticker"]),
                               _vendor(spark, tables_dir), cfg)


def refresh_bars(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The bars one refresh appends to the store."""
    return _stages(spark, tables_dir, cfg).rows.select(*BAR_COLUMNS)


def store_refreshed_bars(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The store after one refresh: stored bars plus appended rows."""
    return plan.store_after_refresh(load_bars(spark, tables_dir), refresh_bars(spark, tables_dir, cfg))


def split_adjusted_bars(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The refreshed store on today's share basis; ``split_factor`` is what its prices were divided by."""
    return on_todays_basis(refreshed_with_splits(spark, tables_dir, cfg))


def refreshed_with_splits(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The refreshed store as it is, with the splits found in it."""
    latest = _latest(_conform(_vendor(spark, tables_dir), distinct=False), deliveries=False)
    return with_splits(store_refreshed_bars(spark, tables_dir, cfg), latest)


def initial_load(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """First load of an empty store: every security is new."""
    empty = load_bars(spark, tables_dir).where(F.lit(False))
    return plan.refresh_bars(empty, load_securities(spark, tables_dir, ["ticker"]), _vendor(spark, tables_dir), cfg)


def refresh_summary(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Securities and appended rows per freshness status."""
    return plan.refresh_summary(_stages(spark, tables_dir, cfg))


def refresh_dropped_rows(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Vendor rows the refresh does not append, with the reason."""
    return plan.refresh_dropped_rows(_stages(spark, tables_dir, cfg), _vendor(spark, tables_dir), cfg)


def refresh_after_repair(spark: SparkSession, tables_dir: str, audit: AuditConfig = AuditConfig(),
                         cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Audit, delete the flagged tickers' bars, then refresh: the rows appended after the repair."""
    _, remaining = plan.audit_and_repair(load_bars(spark, tables_dir), audit)
    return plan.refresh_bars(remaining, load_securities(spark, tables_dir, ["ticker"]),
                             _vendor(spark, tables_dir), cfg)


def repair_listed_tickers(spark: SparkSession, tables_dir: str, list_file: str,
                          cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The store after the bars of the tickers in a list file are deleted and loaded anew by a refresh."""
    listed = listed_tickers(read_ticker_list_file(spark, list_file))
    remaining = delete_tickers(load_bars(spark, tables_dir), listed)
    rows = plan.refresh_bars(remaining, load_securities(spark, tables_dir, ["ticker"]), _vendor(spark, tables_dir), cfg)
    return plan.store_after_refresh(remaining, rows)


def repair_until_stable(spark: SparkSession, tables_dir: str, audit: AuditConfig = AuditConfig(),
                        cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Audit, delete and refresh rounds until the store stops changing; the final state of each
    ticker flagged in the first round."""
    result = maintenance.repair_until_stable(load_bars(spark, tables_dir),
                                             load_securities(spark, tables_dir, ["ticker"]),
                                             _vendor(spark, tables_dir), audit, cfg)
    return result.report


def reconcile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ticker's stored history differs from the vendor's latest values."""
    return reconcile.reconcile_store(load_bars(spark, tables_dir), _conform(_vendor(spark, tables_dir), distinct=False))
