"""Mixes sources of texts to target weights, in shards that each hold a fair draw of every source.

A source's documents stand in random order, and its words are cut into blocks of equal length, across
document borders. A source takes part with as many blocks as its weight asks for: once all blocks are
used, a second pass over them begins. A tree of draws deals them to the output shards: at every branch
a multivariate hypergeometric draw says how many blocks of each source go to the left half of the
shards, as if all blocks of the mix had been shuffled and cut in the middle. A shard then holds the
next blocks of each source's random block order, so no block is used twice in a pass, and has them in
random places.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.session import pin

LENGTH = 256  # words in a block
FEWEST = 200  # blocks of a source, as far as it has words, so that small sources meet their targets too
MOST = 500_000_000  # blocks in the mix; beyond it, blocks are longer
_PARTS = "array<struct<shard:int,place:long,start:long,end:long>>"


def source_targets(sizes: Mapping, weights: Mapping, share: float, most: float) -> dict:
    """Words to take from each source: ``share`` of all words, by weight, but at most ``most`` times a
    source's size. What a source can't give is shared among the others by weight."""
    left = share * sum(sizes.values())
    targets, open_sources = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = most * sizes[s] if full else weights[s] * level
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def deal(quotas: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """The number of blocks of each source (column) in each shard (row). Columns add up to the quotas,
    and the shards' sums differ by one at most."""
    dealt = np.zeros((shards, len(quotas)), np.int64)
    branches = [(0, shards, np.asarray(quotas, np.int64))]
    total = int(branches[0][2].sum())
    while branches:
        first, end, own = branches.pop()
        if end - first == 1:
            dealt[first] = own
            continue
        middle = (first + end) // 2
        size = total * middle // shards - total * first // shards
        rng = np.random.default_rng([seed, first, end])  # a branch can be drawn again by itself
        left = rng.multivariate_hypergeometric(own, size, method="marginals")
        branches += [(first, middle, left), (middle, end, own - left)]
    return dealt


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shuffled(places: np.ndarray, count: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The places of ``places`` (0 to ``count - 1``) after a shuffle that ``seed`` chooses: a Feistel
    network over the next power of four, applied again to what falls outside."""
    half = np.ceil(np.log2(np.maximum(count, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    done, open_rows = places.astype(np.uint64), np.arange(len(places))
    while len(open_rows):
        h, m, s = half[open_rows], low[open_rows], seed[open_rows].astype(np.uint64)
        left, right = done[open_rows] >> h, done[open_rows] & m
        for i in range(4):
            left, right = right, left ^ (_mixed(right + s * np.uint64(8) + np.uint64(2 * i + 1)) & m)
        done[open_rows] = left << h | right
        open_rows = open_rows[done[open_rows] >= count[open_rows].astype(np.uint64)]
    return done.astype(np.int64)


def _offsets(rows: DataFrame, source: str, size: str, key: str, per_group: int = 5000) -> DataFrame:
    """Adds ``_offset``, the words of the source before each row in random order. A source may hold any
    share of the rows, so it is cut into groups by hash, each shifted by the sizes of those before it."""
    groups = max(1, math.ceil(rows.count() / per_group))
    by = [F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source")]
    rows = rows.withColumns({"_source": by[0], "_draw": F.xxhash64(F.lit("mix"), key)})
    rows = rows.withColumn("_group", F.pmod("_draw", F.lit(groups)))
    sums = rows.groupBy("_source", "_group").agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("_source", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    inside = (Window.partitionBy("_source", "_group").orderBy("_draw", key, size)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_before", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(shifts, ["_source", "_group"])
            .withColumn("_offset", (F.col("_before") + F.col("_shift")).cast("bigint"))
            .drop("_source", "_group", "_draw", "_before", "_shift"))


def mix_sources(docs: DataFrame, weights: Mapping, shards: int = 16, share: float = 1.5, most: float = 2.0,
                key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``parts``, what the mix takes of each document: arrays of
    (shard, place, start, end), with the word range and its random place within the shard.

    ``weights`` has a weight for every value of ``source``, which may include None; ``size`` is the number
    of a document's words. The mix takes ``share`` times all words, no word more than ``most`` times
    (2 at most). Documents without words give no parts. Repeated rows count as documents of their own.
    Columns of the added names are replaced. An empty table stays empty.
    """
    docs = docs.drop("source_size", "target", "parts")
    sizes = {r[0]: int(r[1] or 0) for r in docs.groupBy(source).agg(F.sum(size)).collect()}  # a row for each source
    targets = source_targets(sizes, weights, share, most)
    names = list(sizes)
    length = max(LENGTH, math.ceil(share * sum(sizes.values()) / MOST))
    words = np.array([sizes[s] for s in names], np.int64)
    blocks = np.maximum(-(-words // length), np.minimum(words, FEWEST))
    wanted = np.array([targets[s] for s in names], float)
    quotas = np.rint(wanted * blocks / np.maximum(words, 1)).astype(np.int64)
    ends = np.cumsum(deal(quotas, shards, seed), 0)

    def parts(number: pd.Series, offset: pd.Series, own: pd.Series) -> pd.Series:
        """number: of the source; offset: its words before the document; own: the document's words."""
        s, at, n = (x.to_numpy(np.int64) for x in (number, offset, own))
        count, total = blocks[s], np.maximum(words[s], 1)
        # Block b starts at word b * total // count, so word w lies in block ((w + 1) * count - 1) // total.
        first = _scaled(at + 1, count, total)
        held = np.where(n > 0, _scaled(at + n, count, total) - first + 1, 0)
        row = np.repeat(np.arange(len(s)), held)
        block = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held)
        start = np.maximum(_start(block, total[row], count[row]), at[row]) - at[row]
        end = np.minimum(_start(block + 1, total[row], count[row]), at[row] + n[row]) - at[row]
        found: list[list] = [[] for _ in range(len(s))]
        for turn in range(math.ceil(most)):
            drawn = shuffled(block, count[row], s[row] * 8 + turn) + turn * count[row]
            taken = np.flatnonzero(drawn < quotas[s[row]])
            drawn, k = drawn[taken], s[row[taken]]
            shard = np.zeros(len(taken), np.int64)
            for i in np.unique(k):
                shard[k == i] = np.searchsorted(ends[:, i], drawn[k == i], side="right")
            place = _mixed((drawn * len(names) + k).astype(np.uint64)) >> np.uint64(1)
            for i, *part in zip(*(x.tolist() for x in (row[taken], shard, place, start[taken], end[taken])), strict=True):
                found[i].append(part)
        return pd.Series(found, dtype=object)

    known = F.array(*[F.coalesce(F.lit(n).cast("string"), F.lit(None)) for n in names] or [F.lit(None).cast("string")])
    own = F.col(source).cast("string")
    numbers = F.array_position(F.transform(known, lambda n: n.eqNullSafe(own)), True) - 1
    given = [F.array(*[F.lit(float(x)) for x in values] or [F.lit(0.0)]) for values in (words, wanted)]
    placed = _offsets(docs, source, size, key).withColumn("_number", numbers)
    spot = F.col("_number").cast("int")
    return placed.withColumns({
        "source_size": given[0][spot].cast("bigint"), "target": given[1][spot],
        "parts": F.pandas_udf(parts, _PARTS)("_number", "_offset", F.coalesce(size, F.lit(0)).cast("bigint")),
    }).drop("_number", "_offset")


def _start(block: np.ndarray, total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """block * total // count, without leaving 64 bits."""
    return block * (total // count) + block * (total % count) // count


def _scaled(word: np.ndarray, count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The last block that starts before ``word``."""
    guess = np.clip((word / total * count).astype(np.int64), 0, count - 1)
    guess -= _start(guess, total, count) >= word
    guess += (guess + 1 < count) & (_start(guess + 1, total, count) < word)
    return guess


def mixed_texts(docs: DataFrame, text: str = "text", parts: str = "parts") -> DataFrame:
    """The mix itself: ``shard``, ``place`` and ``words``, the text of one part, its words set apart by
    blanks. Sort by place within a shard to read it in its random order; parts of a block stay together."""
    words = F.array_compact(F.transform(F.split(text, "[ \\t-\\r]+"), lambda w: F.when(w != "", w)))
    return docs.select(words.alias("_words"), F.explode(parts).alias("p")).select(
        "p.shard", "p.place", F.array_join(F.slice("_words", (F.col("p.start") + 1).cast("int"),
                                                   (F.col("p.end") - F.col("p.start")).cast("int")), " ").alias("words"))
