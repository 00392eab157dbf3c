"""Exact row numbers over a global order, computed in parallel.

A window without a partition would move every row into one task. Instead the rows are sorted with
a range-partitioned sort and pinned in the checkpoint folder, so each partition's contents and
order are fixed; a row's number is then its position inside its partition plus the number of rows
in the partitions before it. Only the per-partition counts (one row per partition) are combined in
one place. With group columns, numbers restart at 1 in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.session import pin

# monotonically_increasing_id puts the partition index above bit 33 and the position below it.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """Adds ``name`` (INT), numbering the rows from 1 in ``order`` within each group. ``order``
    must be total (end it with a key) for the numbers to be deterministic."""
    g = list(group_cols)
    pinned = pin(df.orderBy(*[F.col(c).asc() for c in g], *order))
    rid = F.monotonically_increasing_id()
    located = pinned.withColumn("_rid", rid).withColumns({
        "_part": F.shiftright(F.col("_rid"), _POSITION_BITS),
        "_idx": F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    }).drop("_rid")
    sizes = pinned.groupBy(F.spark_partition_id().cast("bigint").alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the pinned frame: a bounded table, safe to broadcast.
    placed = located.join(F.broadcast(offsets), "_part", "inner").withColumn(
        "_pos", F.col("_off") + F.col("_idx"))
    if g:
        starts = placed.groupBy(*g).agg(F.min("_pos").alias("_start"))
        placed = placed.join(starts, g, "inner").withColumn("_pos", F.col("_pos") - F.col("_start"))
    out = placed.withColumn(name, (F.col("_pos") + F.lit(1)).cast("int"))
    return out.drop("_part", "_idx", "_off", "_pos", "_start")
