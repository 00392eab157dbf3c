"""Bounded samples of documents for fitting models, chosen by hash so that reruns agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_keys(rows: DataFrame, size: int, key: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """At most ``size`` keys, or so many for each value of ``by``; null keys and nulls in ``by`` are left
    out. The text column should not be among the columns of ``rows``, so that it isn't read or moved.

    One task ranks the keys of a sample. A count comes first, so that it gets only the keys with the
    lowest hashes, a few times ``size``, however many rows there are."""
    drawn = rows.where(F.col(key).isNotNull()).withColumn("_draw", F.xxhash64(F.lit("sample"), key))
    enough = 4.0 * size + 40
    place = F.col("_draw") / 2.0**64 + 0.5  # from 0 to 1
    if by:
        counts = drawn.groupBy(*by).agg(F.count("*").alias("_of"))
        # A row per value of ``by``, of which a model keeps far more than a count. Broadcast, it filters
        # the keys before they are moved.
        drawn = drawn.join(F.broadcast(counts), list(by)).where(place * F.col("_of") <= enough).drop("_of")
    else:
        drawn = drawn.where(place * drawn.count() <= enough)
        return drawn.orderBy("_draw", key).limit(size).drop("_draw")
    order = Window.partitionBy(*by).orderBy("_draw", key)
    return drawn.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= size).drop("_draw", "_at")


def with_texts(docs: DataFrame, sample: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The sampled rows with their texts. ``sample`` is bounded by its size, so it is broadcast."""
    return docs.select(key, text).join(F.broadcast(sample), key)
