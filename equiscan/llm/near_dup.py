"""Groups near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. The smallest of its hashes under each of 256 hash
functions agree between two documents about as often as their sets overlap. The minima serve twice:

* Five at a time they name buckets (bands). Documents whose sets overlap by 0.75 share one of 51
  buckets in all but about one of a million cases.
* Two bits of each minimum are kept and packed into eight integers. Bits also agree by chance, in a
  quarter of the cases; corrected for that, counting equal bits estimates the overlap of two
  documents from a bucket, and spares the exact check for most of those that don't belong together.

Links are then confirmed on the full sets. Groups of copies can be very large, so pairs within a
bucket are never listed. Documents with equal sets are merged first. The others are compared with
the first document of each of their buckets and with the document most similar to that one, which
joins a large group at once. Only documents that remain outside the group of the first one are
compared with the rest of the bucket, so no link between two groups is lost. Two of them that share
several buckets meet in one of these only. One bit of 1,024 more minima sharpens their estimate, as
many of them may nearly overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.components import smallest_reachable
from equiscan.llm.workers import each
from equiscan.session import pin

WORDS = 5
OVERLAP = 75  # percent of the union
HASHES, ROWS, BITS = 256, 5, 2
BANDS = HASHES // ROWS
#: Four and a half standard errors of the estimate at the wanted overlap.
MARGIN = 4.5 * (0.8125 * 0.1875 / HASHES) ** 0.5 / 0.75
#: The same for one bit of so many minima, which tell documents apart that nearly overlap enough.
MORE_HASHES = 1024
FINE_MARGIN = 4.5 * (0.875 * 0.125 / MORE_HASHES) ** 0.5 / 0.5

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED = 1 << 17  # words whose hashes a task keeps
_LOW = 0x5555555555555555  # the lower bit of every pair of bits


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, known: _WordHashes | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: five words in a row, or all words of a shorter
    text. Letters A to Z count as lower-case ones; a text without words has none. ``known`` keeps the
    hashes of words from one text to the next."""
    known = _WordHashes() if known is None else known
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles * _PRIME + hashes[i:len(words) - size + 1 + i])
    return np.unique(shingles)


def _functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(count)
    return (rng.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, (count, 1), np.uint32))


_FUNCTIONS, _MORE_FUNCTIONS = _functions(HASHES), _functions(MORE_HASHES)


def minima(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray] = _FUNCTIONS) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    factors, shifts = functions
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    width = (1 << 17) // len(factors)
    for at in range(0, len(values), width):
        hashed = values[None, at:at + width] * factors
        hashed += shifts
        np.minimum(least, hashed.min(1), out=least)
    return least


def bucket_keys(least: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of minima."""
    bands = least[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        keys = _mixed(keys * _PRIME + bands[:, :, i])
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low two bits of every minimum, after folding in higher ones, in eight integers."""
    low = ((least ^ (least >> np.uint32(11))) & np.uint32(3)).astype(np.uint64).reshape(len(least), -1, 32)
    return (low << (np.arange(32, dtype=np.uint64) * np.uint64(BITS))).sum(-1, dtype=np.uint64).view(np.int64)


def _sets(batches: Iterator[pd.Series]) -> Iterator[Iterator[np.ndarray]]:
    """The shingle sets of each batch of a task's texts. What is kept of words goes with the task."""
    known = _WordHashes()
    yield from each(lambda texts: (shingle_set(t, known) for t in texts), batches, known.clear)


def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for sets in _sets(batches):
        found = pd.DataFrame([(len(s), blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, minima(s))
                              for s in sets], columns=["n_shingles", "same", "least"])
        least = np.array(found.pop("least").tolist(), np.uint32).reshape(-1, HASHES)
        yield found.assign(bits=list(packed_bits(least)), keys=list(bucket_keys(least)))


def _sign_finely(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """One bit of each of :data:`MORE_HASHES` minima, in 16 integers, and the upper halves of the keys."""
    for sets in _sets(batches):
        rows = []
        for s in sets:
            more = minima(s, _MORE_FUNCTIONS)
            rows.append((len(s), np.packbits(((more ^ (more >> np.uint32(11))) & np.uint32(1)).astype(bool)).view(np.int64),
                         (bucket_keys(minima(s)[None])[0] >> 32).astype(np.int32)))
        yield pd.DataFrame(rows, columns=["n_shingles", "fine", "bands"])


def _full_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for sets in _sets(batches):
        yield pd.Series([s.tobytes() for s in sets], dtype=object)


def estimated_overlap(a: Column, b: Column) -> Column:
    """The overlap of two sets by their packed bits, corrected for bits that agree by chance."""
    differing = F.lit(0)
    for i in range(HASHES * BITS // 64):
        x = a[i].bitwiseXOR(b[i])
        differing = differing + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(_LOW)))
    chance = 2.0 ** -BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _sizes_fit(a: str, b: str) -> Column:
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return 100 * F.least(size_a, size_b) >= OVERLAP * F.greatest(size_a, size_b)


def _plausible(a: str, b: str) -> Column:
    """Whether two documents can overlap enough, by the sizes of their sets and by their bits."""
    return _sizes_fit(a, b) & (estimated_overlap(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= OVERLAP / 100 - MARGIN)


def _differing_bits(a: Column, b: Column) -> Column:
    """The number of differing bits of two fine signatures."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(MORE_HASHES // 64)), F.lit(0))


def _compared(pairs: DataFrame, other: str, marks: DataFrame) -> DataFrame:
    """Pairs of ``id`` and ``other`` with their estimated overlap and whether they can be linked."""
    x, y = marks.alias("x"), marks.withColumnRenamed("id", other).alias("y")
    return pairs.join(x, "id").join(y, other).select(
        "id", other, estimated_overlap(F.col("x.bits"), F.col("y.bits")).alias("overlap"),
        _plausible("x", "y").alias("plausible"))


def _overlaps(a: pd.Series, b: pd.Series) -> pd.Series:
    def test(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        return 100 * shared >= OVERLAP * (len(x) + len(y) - shared)

    return pd.Series([test(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _among(docs: DataFrame, ids: DataFrame, key: str, positions: int = 1 << 23) -> DataFrame:
    """The documents whose key may be among ``ids``, and few others, without moving any text.

    The hashed ids set bits in a bitmap of fixed size (1 MB), cut into pieces of 32,768 bits, which
    is small enough to broadcast whatever the number of ids.
    """
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(positions))
    pieces = (ids.select(place("id").alias("p"))
              .groupBy(F.bitmap_bucket_number("p").alias("_piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_map")))
    spot = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_map", (F.floor(spot / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_piece", F.bitmap_bucket_number(place(key)))
            .join(F.broadcast(pieces), "_piece")
            .where(byte.bitwiseAND(F.pow(F.lit(2), spot % 8).cast("int")) > 0)
            .drop("_piece", "_map"))


def _confirmed(docs: DataFrame, pairs: DataFrame, key: str, text: str) -> DataFrame:
    """Those pairs (a, b) of ids whose full sets overlap enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    full = F.pandas_udf(_full_sets, "binary")
    sets = _among(docs.select(key, text), ids, key).select(F.col(key).alias("id"), full(text).alias("set"))
    sets = sets.dropDuplicates(["id"])  # computed once: both joins read the same shuffle
    overlaps = F.pandas_udf(_overlaps, "boolean")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
            .where(overlaps("set_a", "set_b")).select("a", "b"))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets overlap by 75 percent of their union; ``component_id`` is the
    smallest key reachable over links, and the document that has it is ``kept``. Texts that are
    null or without words are linked with nothing. Rows of one key count as one document. Rows
    without a key are linked with nothing and kept.
    """
    sign = F.pandas_udf(_sign, "n_shingles long, same binary, bits array<long>, keys array<long>")
    signed = pin(docs.select(F.col(key).alias("id"), sign(text).alias("s")).select("id", "s.*"))
    sets = pin(signed.where(F.col("same").isNotNull() & F.col("id").isNotNull()).groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"),
        F.first("keys").alias("keys")))
    marks = sets.select("id", "n_shingles", "bits")

    buckets = sets.select("id", F.explode("keys").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where(F.col("first") < F.col("last")).drop("last"))
    members = pin(buckets.join(shared, "bucket"))

    stars = members.where(F.col("id") != F.col("first")).select("id", "first").distinct()
    starred = pin(_compared(stars, "first", marks))
    # Edited copies can all be close to an original but not to each other. Of the documents beside a
    # first one, the original is then the most similar to it, so everyone is compared with that too.
    hubs = starred.groupBy("first").agg(F.max_by("id", "overlap").alias("hub"))
    beside_hubs = starred.join(hubs, "first").where(F.col("id") != F.col("hub")).select("id", "hub").distinct()
    near = starred.where("plausible").groupBy("id").agg(F.min("first").alias("b"))
    nearest = _compared(beside_hubs, "hub", marks).where("plausible").groupBy("id").agg(
        F.max_by("hub", "overlap").alias("b"))
    links = _confirmed(docs, pin(near.union(nearest).distinct().withColumnRenamed("id", "a")), key, text)
    grouped = smallest_reachable(links)

    root = F.coalesce("root", "id")
    placed = (members.join(grouped.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", "first", root.alias("group"))
              .join(grouped.select(F.col("node").alias("first"), F.col("root").alias("of_first")), "first", "left")
              .withColumn("outside", F.col("group") != F.coalesce("of_first", "first")))
    outside = pin(placed.where("outside").select("bucket", "id", "group"))
    beside = placed.join(outside.select("bucket").distinct(), "bucket", "left_semi").select(
        "bucket", "id", "group", "outside")
    fine = F.pandas_udf(_sign_finely, "n_shingles long, fine array<long>, bands array<int>")
    finer = pin(_among(docs.select(key, text), beside, key).select(F.col(key).alias("id"), fine(text).alias("s"))
                .select("id", "s.*").dropDuplicates(["id"]))
    # A pair is compared in the first bucket it shares: rows carry the keys of the bands before theirs.
    band = F.array_position("bands", F.shiftright("bucket", 32).cast("int")).cast("int")
    x, y = (rows.join(finer, "id").withColumn("earlier", F.slice("bands", F.lit(1), band - 1)).drop("bands").alias(name)
            for rows, name in ((outside, "x"), (beside, "y")))
    # Of two documents in different groups, at least one is outside in every bucket they share.
    once = ~F.col("y.outside") | (F.col("x.id") > F.col("y.id"))
    most = int(MORE_HASHES * (1 - (1 + OVERLAP / 100 - FINE_MARGIN) / 2))
    rest = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.group") != F.col("y.group"))
                   & once & _sizes_fit("x", "y") & (_differing_bits(F.col("x.fine"), F.col("y.fine")) <= most)
                   & ~F.arrays_overlap("x.earlier", "y.earlier"))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")))
    more = _confirmed(docs, pin(rest), key, text)
    ties = grouped.select(F.col("node").alias("a"), F.col("root").alias("b"))
    final = smallest_reachable(more.union(ties)).select(F.col("node").alias("first"), "root")

    copies = sets.select("same", F.col("id").alias("first")).join(final, "first", "left")
    found = signed.drop("bits", "keys").join(copies, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "first", "id"))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
