"""Applying profile lookups to the security dimension as they arrive.

A lookup applies when its ticker's row still has no sector (NULL or empty) on arrival; it then
overwrites sector and industry together. In one micro-batch this is the batch enrichment over
the batch's lookups in fetch order, so the stream ends at the same table as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from equiscan import sinks
from equiscan.operators.enrich import apply_profiles
from equiscan.schemas import PROFILE_PAYLOADS
from equiscan.sources import load_securities, table_path
from equiscan.sources.profiles import parse_profiles


def enrich_batch(securities: DataFrame, lookups: DataFrame) -> DataFrame:
    """The dimension after a batch of raw lookups arrives."""
    return apply_profiles(securities, parse_profiles(lookups))


def start_enrich_stream(spark: SparkSession, store_dir: str, landing_dir: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Starts the stream from the landing folder of profile Parquet files into the dimension at
    ``store_dir``. Applying a batch twice gives the same table, so a replayed batch is safe."""
    reader = spark.readStream.schema(PROFILE_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_dir)
    path = table_path(store_dir, "securities")

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = load_securities(spark, store_dir)
        sinks.replace_securities(enrich_batch(current, batch), path)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
