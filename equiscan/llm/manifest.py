"""Merkle manifests of a dataset: proofs that a row belongs to it unchanged.

Rows are leaves, hashed from their columns. In every group (a source, say) 16 digests in a row are
joined as hexadecimal text and hashed into a parent, level by level, until one is left; the groups'
last digests make a tree of the same kind, whose top stands for the whole dataset.

A group may hold any share of the rows, so it is cut into aligned blocks of 256 digests. A block keeps
each of its levels as one string of digests: parents are hashes of substrings, and what a proof needs of
a level are the substrings on both sides of the row's own digest. The blocks' tops are the leaves of the
next round, and so on. Proofs are then handed down from the top, each block adding its own levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.session import pin

DIGEST = 64  # hexadecimal characters
CHILDREN = 16
LEVELS = 2  # hashed within a block
BLOCK = CHILDREN ** LEVELS
_RUN = CHILDREN * DIGEST
_PARTITION_BIT = 33  # monotonically_increasing_id has the partition from this bit on
_NO_PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: of each column its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The top that a row's digest leads to with the digests beside its path."""
    return F.aggregate(proof, digest, lambda d, p: F.sha2(F.concat(p["before"], d, p["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), "")


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, from 0 in each ``tree``, and ``total``, the number of the tree's rows. Sorted
    partitions are numbered where they are and shifted by what the tree has in earlier ones."""
    ordered = pin(rows.orderBy("tree", *order)).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_id", _PARTITION_BIT))
    parts = ordered.groupBy("tree", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("tree", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"),
                          F.sum("_n").over(tree).alias("total"))
    return ordered.join(shifts, ["tree", "_part"]).withColumn(
        "place", F.col("_id") - F.col("_first") + F.col("_shift")).drop("_id", "_part", "_first", "_shift")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / _RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * _RUN + 1, F.lit(_RUN)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of a round's digests with their levels; the last level is the block's top. A level with
    the tree's only digest is not hashed again."""
    held = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (
        (a["place"] - b["place"]).cast("int")))
    blocks = (nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(held.alias("nodes"))
              .withColumn("level0", F.array_join(F.transform("nodes", lambda x: x["digest"]), "")))
    for i in range(LEVELS):
        level = F.col(f"level{i}")
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("total") > CHILDREN ** i, _parents(level)).otherwise(level))
    return pin(blocks.withColumn("nodes", F.transform("nodes", lambda x: x["row"])))


def _beside(level: Column, at: Column) -> Column:
    """The digests on both sides of the one ``at`` this place of a level, within its run."""
    run = F.substring(level, F.floor(at / CHILDREN).cast("int") * _RUN + 1, F.lit(_RUN))
    own = (at % CHILDREN) * DIGEST
    return F.struct(F.substring(run, F.lit(1), own).alias("before"),
                    F.substring(run, own + DIGEST + 1, F.lit(_RUN)).alias("after"))


def _handed_down(blocks: DataFrame, given: Sequence[str]) -> DataFrame:
    """The nodes of blocks, each with ``proof`` up to the top; ``given`` columns are handed on."""
    nodes = blocks.select("*", F.posexplode("nodes").alias("_at", "row"))
    own = F.array(*[F.when(F.col("total") > CHILDREN ** i, _beside(
        F.col(f"level{i}"), F.floor(F.col("_at") / CHILDREN ** i).cast("int"))) for i in range(LEVELS)])
    return nodes.select("tree", (F.col("block") * BLOCK + F.col("_at")).alias("place"), "row", *given,
                        F.concat(F.array_compact(own), "proof").alias("proof"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, until each tree is down to one digest."""
    rounds = [_blocks(nodes)]
    most = rounds[0].agg(F.max("total")).first()[0] or 0
    while most > BLOCK:
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.col(f"level{LEVELS}").alias("digest"),
                                 F.ceil(F.col("total") / BLOCK).alias("total"), F.lit(None).cast("int").alias("row"))
        rounds.append(_blocks(tops))
        most = -(-most // BLOCK)
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame, given: Sequence[str]) -> DataFrame:
    """The first round's nodes with their proofs. ``tops`` has each tree's ``proof`` above it."""
    above = tops.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds):
        found = _handed_down(blocks.join(above, ["tree", "block"]), given)
        above = found.withColumnRenamed("place", "block").drop("row")
    return found


def prove_rows(rows: DataFrame, digest: str = "leaf", key: str = "doc_id", group: str = "source") -> DataFrame:
    """Adds ``subroot``, the group's last digest, ``root``, the dataset's, and ``proof``, an array of the
    digests before and after the row's path on every level, so that ``folded(leaf, proof)`` is the root.

    Leaves are ordered by key, null first, and by digest where keys repeat; groups by their UTF-8
    bytes, the null group first. Columns of the added names are replaced. An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = pin(rows.select(tree.alias("tree"), F.col(key).alias("_key"), F.col(digest).alias("digest"),
                             F.struct(*kept).alias("row")))
    groups = _climb(_placed(leaves, ["_key", "digest"]))
    subroots = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("_key"), F.col(f"level{LEVELS}").alias("digest"),
                                 F.struct("tree", F.col(f"level{LEVELS}").alias("subroot")).alias("row"))
    whole = _climb(_placed(subroots, ["_key"]))
    top = whole[-1].select("tree", F.col(f"level{LEVELS}").alias("root"), F.array().cast(_NO_PROOF).alias("proof"))
    above = _descend(whole, top, ["root"]).select("row.*", "root", "proof")
    return _descend(groups, above, ["subroot", "root"]).select("row.*", "subroot", "root", "proof")
