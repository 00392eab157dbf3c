"""Equity screening on Spark.

Composable DataFrame functions for a daily stock-market store: build the security list from
exchange directories, enrich it with sector and industry, load vendor bars incrementally, compute
rolling indicators, screen the market with filters and exact percentile thresholds, explain the
verdicts per ticker, export watchlists, and audit and repair incomplete histories.

Layout:

* ``sources``    readers for the landed tables and their cleaning (directories, vendor bars,
                 profile payloads, ticker list files).
* ``functions``  Column-level helpers (rolling windows with a full-window guard, text stripping,
                 formatting, dates).
* ``operators``  DataFrame -> DataFrame building blocks (indicators, snapshots, screen, quantiles,
                 ranking, freshness, audit, quality checks).
* ``plans``      pipelines composed from the operators (scan, refresh, universe, enrichment, repair).
* ``streaming``  Structured Streaming versions of the refresh and the enrichment.
* ``store``      the table store: versioned replacement and committed appends of Parquet tables.
* ``jobs``       runnable jobs of ``(spark, tables_dir)`` that read the stored tables and return
                 the result DataFrame.
"""

from equiscan.config import AuditConfig, RefreshConfig, ScanConfig

__all__ = ["AuditConfig", "RefreshConfig", "ScanConfig"]
