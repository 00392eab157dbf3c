"""Places rows in shards by descending a weighted tree of regions, racks and shards.

At every level each child draws ``-ln(u) / weight`` with ``u`` hashed from the row's key and the
child's name, and the smallest draw wins. A child therefore gets a share of keys in proportion to
its weight, and a change of one weight moves keys only into or out of the subtree it belongs to:
draws of all other children stay as they were.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TREE = ("array<struct<name:string,weight:double,racks:array<struct<name:string,weight:double,"
         "shards:array<struct<name:string,weight:double,id:int>>>>>>")


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Regions and racks weigh as much as their shards together."""

    id: int
    region: str
    rack: str
    weight: float = 1.0


def planned_shards(count: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards 0 to ``count - 1``, filling racks and regions in turn."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(i, f"region{i // per_region}", f"rack{i // shards_per_rack}") for i in range(count)]


def with_new_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region of its own. No existing subtree changes its weight, so keys
    move into the new shard and nowhere else."""
    new = max(s.id for s in shards) + 1
    return [*shards, Shard(new, f"added{new}", f"added{new}", weight)]


def _tree(shards: Sequence[Shard]) -> Column:
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in shards:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def total(leaves: Sequence[Shard]) -> float:
        return sum(s.weight for s in leaves)

    nodes = [{"name": region, "weight": sum(map(total, racks.values())), "racks": [
        {"name": f"{region}/{rack}", "weight": total(leaves), "shards": [
            {"name": f"{region}/{rack}/{s.id}", "weight": s.weight, "id": s.id} for s in leaves]}
        for rack, leaves in racks.items()]} for region, racks in regions.items()]
    return F.from_json(F.lit(json.dumps(nodes)), _TREE)


def _winner(children: Column, key: Column) -> Column:
    """The child with the smallest weighted draw."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(child["name"], key), 11)
        uniform = (bits.cast("double") + 0.5) * 2.0 ** -53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard id of ``key``. Equal keys, null ones included, share a shard."""
    region = _winner(_tree(shards), key)
    return _winner(_winner(region["racks"], key)["shards"], key)["id"]


def number_within(df: DataFrame, group: str, key: str, ties: Sequence[str], rows_per_block: int = 2000,
                  groups: int = 1, name: str = "slot") -> DataFrame:
    """Numbers the rows of each ``group`` from 0 without gaps, in no particular order.

    A group may hold any share of the rows, so it is cut into blocks by a hash of ``key``; rows
    are numbered within a block and shifted by the sizes of the blocks before it. ``ties`` order
    rows of equal key. ``groups`` is the number of groups, from which the blocks are sized.
    """
    blocks = max(1, math.ceil(df.count() / (groups * rows_per_block)))
    cut = df.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(blocks)))
    sizes = cut.groupBy(group, "_block").count()
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_block").orderBy(key, *ties)
    return (cut.withColumn("_at", F.row_number().over(inside) - 1)
            .join(shifts, [group, "_block"])
            .withColumn(name, (F.col("_at") + F.col("_shift")).cast("bigint"))
            .drop("_block", "_at", "_shift"))


def assign_shards(docs: DataFrame, shards: Sequence[Shard], key: str = "doc_id",
                  grown: Sequence[Shard] | None = None) -> DataFrame:
    """Adds ``shard`` (INT), and ``grown_shard`` (INT), the shard under the tree ``grown``.

    Only the key and the tree decide, so repeated keys share a shard and rows without a key form
    one more key. Columns of these names are replaced; an empty table stays empty.
    """
    later = shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")
    return docs.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": later})
