"""The streaming jobs run to the end of what has landed.

Each runs its stream into a new store beside the session's checkpoints, which starts from the stored tables
without copying the bars: the delivery stream only needs every ticker's last date.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan import store
from equiscan.config import RefreshConfig
from equiscan.jobs import refresh
from equiscan.operators.freshness import last_bar_dates
from equiscan.operators.reconcile import compare_stores
from equiscan.schemas import BAR_COLUMNS, STORED_BARS
from equiscan.session import checkpoint_dir
from equiscan.sources import load_bars, load_securities, read_table, table_path
from equiscan.streaming.enrich_stream import start_enrich_stream
from equiscan.streaming.refresh_stream import APPENDED_COLUMNS, keep_marks, start_refresh_stream


def _new_store(spark: SparkSession, tables_dir: str) -> str:
    """A store with the stored security dimension and no bars."""
    folder = f"{checkpoint_dir(spark)}/stream-{uuid4()}"
    store.replace(load_securities(spark, tables_dir), table_path(folder, "securities"))
    store.replace(spark.createDataFrame([], T.StructType([*STORED_BARS, T.StructField("fetched_at", T.TimestampType())])), table_path(folder, "daily_bars"))
    return folder


def _landed(tables_dir: str, name: str) -> str:
    """The table's path as a pattern: a stream reads a table of one file by a pattern only."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def stream_refresh_bars(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows the delivery stream appends to the stored bars, with their delivery's fetch time."""
    folder = _new_store(spark, tables_dir)
    keep_marks(spark, folder, last_bar_dates(load_bars(spark, tables_dir)))
    start_refresh_stream(spark, folder, _landed(tables_dir, "vendor_bars"), f"{folder}/progress",
                         files_per_batch=files_per_batch, extra=["fetched_at"]).awaitTermination()
    stored = read_table(spark, folder, "daily_bars")
    return stored.withColumn("date", F.to_date("date")).select(*APPENDED_COLUMNS)


def stream_enrich_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the whole lookup stream."""
    folder = _new_store(spark, tables_dir)
    start_enrich_stream(spark, folder, _landed(tables_dir, "profile_payloads"), f"{folder}/progress").awaitTermination()
    return load_securities(spark, folder)


def refresh_replay(spark: SparkSession, tables_dir: str, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The store after streaming all deliveries in fetch order, bar by bar beside the store after one batch
    refresh. It shows what a daily stream misses: restated values and late backfills."""
    appended = stream_refresh_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return compare_stores(load_bars(spark, tables_dir), appended, refresh.refresh_bars(spark, tables_dir, cfg),
                          ("replay", "batch"))
