"""Appending vendor deliveries as they arrive, with a per-ticker high-water mark.

A delivery is the rows of one request for one ticker; deliveries apply in order of
``fetched_at``, then ``request_id``. Each appends its rows dated after the ticker's mark as it
stood before the delivery, and the mark moves to the latest date appended. Late and repeated bars
are therefore dropped, even when they restate values.

Since a delivery's mark is the larger of the starting mark and the latest date of every earlier
delivery, one window over the deliveries (one row per delivery, not per bar) computes all marks
of a micro-batch at once.

Every delivery's mark is written to a table beside the store (``stream_deliveries``) before its rows are
appended. A delivery whose files arrive in several micro-batches is judged by the mark that its first part
found, whatever came in between: other deliveries, other writers or a stop. A batch that is repeated
after a stop finds its marks there too, and so appends the same rows.

The tickers' last stored dates are kept in a small table as well (``stream_marks``), tagged with a
fingerprint of the store's committed folders, so a micro-batch costs what its deliveries and the ticker
count cost, not a scan of the store. When the fingerprint does not match (the first batch, or another
writer changed the store) they are read from the store once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equiscan import sinks, store
from equiscan.operators.freshness import last_bar_dates
from equiscan.schemas import BAR_COLUMNS, VENDOR_BARS
from equiscan.session import pin
from equiscan.sources import load_bars, load_securities, table_path
from equiscan.sources.vendor import conform_vendor_bars

APPENDED_COLUMNS = [*BAR_COLUMNS, "fetched_at"]
MARKS_TABLE = "stream_marks"
DELIVERIES_TABLE = "stream_deliveries"
DELIVERIES = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("request_id", T.LongType()),
                           T.StructField("fetched_at", T.TimestampType()), T.StructField("mark", T.DateType())])


def marked_deliveries(rows: DataFrame, marks: DataFrame, begun: DataFrame | None = None) -> DataFrame:
    """Each delivery of conformed ``rows`` (ticker, request and fetch time) with ``mark``, its ticker's mark
    before it, and ``continued``, whether an earlier part came before. ``marks`` holds each ticker's
    ``last_date``, ``begun`` the deliveries marked before."""
    deliveries = rows.groupBy("ticker", "request_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("date").alias("_latest"))
    earlier = (Window.partitionBy("ticker").orderBy("fetched_at", "request_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    found = deliveries.join(marks.select("ticker", "last_date"), "ticker", "left").withColumn(
        "mark", F.greatest("last_date", F.max("_latest").over(earlier)))
    if begun is None:
        return found.select("ticker", "request_id", "fetched_at", "mark", F.lit(False).alias("continued"))
    known = begun.select("ticker", "request_id", F.struct("mark").alias("_begun"))
    continued = F.col("_begun").isNotNull()
    return found.join(known, ["ticker", "request_id"], "left").select(
        "ticker", "request_id", "fetched_at", F.when(continued, F.col("_begun.mark")).otherwise(F.col("mark")).alias("mark"),
        continued.alias("continued"))


def rows_after_marks(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The conformed rows dated after their delivery's mark, with ``continued``."""
    marks = deliveries.select("ticker", "request_id", "mark", "continued")
    return rows.join(marks, ["ticker", "request_id"]).where(
        F.col("mark").isNull() | (F.col("date") > F.col("mark"))).select(*APPENDED_COLUMNS, "request_id", "continued")


def stream_refresh_rows(bars: DataFrame, securities: DataFrame, vendor: DataFrame) -> DataFrame:
    """Every row the stream appends when ``vendor`` arrives as one sequence of deliveries."""
    rows = conform_vendor_bars(vendor).join(securities.select("ticker"), "ticker", "left_semi")
    return rows_after_marks(rows, marked_deliveries(rows, last_bar_dates(bars))).select(*APPENDED_COLUMNS)


def store_state(spark: SparkSession, bars_path: str) -> str:
    """Fingerprint of the bar store's committed folders; every append or replacement changes it."""
    folders = store.committed_folders(spark, bars_path) or [bars_path]
    return hashlib.sha256("\n".join(sorted(folders)).encode()).hexdigest()[:16]


def high_water_marks(spark: SparkSession, store_dir: str) -> tuple[DataFrame, bool]:
    """(each ticker's last stored date, whether it came from a marks table that matches the store
    as it stands). Without a matching table the marks are computed from the whole store."""
    marks_path = table_path(store_dir, MARKS_TABLE)
    if store.is_versioned(spark, marks_path):
        marks = store.read(spark, marks_path)
        head = marks.select("store_state").limit(1).collect()
        if head and head[0][0] == store_state(spark, table_path(store_dir, "daily_bars")):
            return marks.drop("store_state"), True
    return last_bar_dates(load_bars(spark, store_dir)), False


def advance_marks(marks: DataFrame, appended: DataFrame) -> DataFrame:
    """The marks after ``appended`` is stored: per ticker, the later of its mark and its newest date."""
    newest = appended.groupBy("ticker").agg(F.max("date").alias("_newest"))
    return marks.join(newest, "ticker", "full").select("ticker", F.greatest("last_date", "_newest").alias("last_date"))


def keep_marks(spark: SparkSession, store_dir: str, marks: DataFrame) -> None:
    """Writes the marks for the store as it stands."""
    state = store_state(spark, table_path(store_dir, "daily_bars"))
    store.replace(marks.select("ticker", "last_date", F.lit(state).alias("store_state")), table_path(store_dir, MARKS_TABLE))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The streaming query's own id, which stays the same over restarts from its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def append_deliveries(spark: SparkSession, store_dir: str, batch: DataFrame, tag: str,
                      extra: Sequence[str] = ()) -> None:
    """Appends one micro-batch of landed rows to the store. ``tag`` names the batch; one that is stored
    already changes nothing. ``extra`` columns are stored beside the bars'."""
    bars_path, begun_path = table_path(store_dir, "daily_bars"), table_path(store_dir, DELIVERIES_TABLE)
    if store.has_batch(spark, bars_path, tag):
        return
    rows = pin(conform_vendor_bars(batch).join(load_securities(spark, store_dir, ["ticker"]), "ticker", "left_semi"))
    first, last = rows.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is None:
        return
    store.create(spark, begun_path, DELIVERIES)
    begun = store.read(spark, begun_path).where(F.col("fetched_at").between(first, last))
    marks, _ = high_water_marks(spark, store_dir)
    marks = pin(marks)
    deliveries = pin(marked_deliveries(rows, marks, begun))
    store.append(deliveries.where(~F.col("continued")).select(*DELIVERIES.fieldNames()), begun_path, tag)
    kept = pin(rows_after_marks(rows, deliveries))
    if not kept.where("continued").isEmpty():
        # Bars of a later part may be stored by now. Within the batch, the earliest delivery of a bar counts.
        stored = load_bars(spark, store_dir).select("ticker", "date")
        order = F.struct("fetched_at", "request_id")
        values = F.struct(*[c for c in kept.columns if c not in ("ticker", "date")])
        kept = pin(kept.join(stored, ["ticker", "date"], "left_anti").groupBy("ticker", "date").agg(
            F.min_by(values, order).alias("_v")).select("ticker", "date", "_v.*"))
    # Rows are newer than their ticker's mark or not stored, so only repeats within the batch can conflict.
    sinks.append_bars(kept.select(*BAR_COLUMNS, *extra), None, bars_path, tag, extra)
    keep_marks(spark, store_dir, advance_marks(marks, kept))


def start_refresh_stream(spark: SparkSession, store_dir: str, landing_dir: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None,
                         extra: Sequence[str] = ()) -> StreamingQuery:
    """Starts the stream from the landing folder of vendor Parquet files into the bar store at
    ``store_dir``. With ``available_now`` it processes what has landed and stops. ``extra`` columns, such as
    ``fetched_at``, are stored beside the bars' own."""
    reader = spark.readStream.schema(VENDOR_BARS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_deliveries(spark, store_dir, batch, f"stream-{stream_id(spark, checkpoint)}-{batch_id}", extra)

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
