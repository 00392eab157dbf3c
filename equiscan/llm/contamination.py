"""Finds benchmark passages in documents, paraphrased ones included, by latent semantic retrieval.

Benchmark items and windows of documents are TF-IDF vectors over the words of the benchmark. A
randomised singular value decomposition of such vectors gives every word a place in a space of
128 dimensions, where passages about the same thing lie close together even if some words
differ. Windows close to an item are candidates. The longest common subsequence of words then
decides, and for a paraphrase also whether the item's answer is there. An item longer than a window
is cut into passages; a window close to one of them makes the whole item a candidate.

Word statistics and the decomposition cover all documents, and every window of every document is
searched. As a window can hold more than the item, it also is a candidate if it reaches far enough in
the item's direction, whatever else is in it. Benchmarks are taken in blocks of
``items_at_once`` passages, so that what a task holds is bounded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.workers import each
from equiscan.session import pin

STRIDE = 16  # words from one window to the next
WINDOWS = (2, 4)  # lengths of windows, in strides
LONGEST = max(WINDOWS) * STRIDE  # words in a passage of an item
COMMON = 0.01  # words in a larger share of the documents say little about a passage,
FEW = 10  # unless these are so few documents
ALWAYS = 5  # but so many of a passage's rarest words always count
DIMENSIONS = 128
CLOSE = 0.6  # cosine from which an item is a candidate,
PARTLY, HELD = 0.1, 0.8  # or less, if the window reaches such a share of the item's length in its direction
OWN = 0.3  # what the benchmark weighs in the decomposition, as a share of the documents
CHUNK = 8192  # telling words that are multiplied at once
TELLING = 0.4  # share of a passage's telling words that a window needs
COPIED, REWORDED = 0.8, 0.6  # shares of an item's words in common order
FOUND = "array<struct<item_id:long,start:int,end:int,share:double>>"

#: Upper-case letters to lower-case ones, and signs to blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text without case and signs; none for a null text."""
    return (text or "").encode().translate(_PLAIN).split()


def common_length(a: Sequence[int], b: Sequence[int]) -> int:
    """The length of the longest common subsequence, by bit operations on whole rows."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        if match := row & places.get(x, 0):
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def passages_of(length: int) -> list[tuple[int, int]]:
    """Start and end of the passages of an item with so many words, all of about the same length."""
    count = -(-length // LONGEST)
    return [(i * length // count, (i + 1) * length // count) for i in range(count)]


@dataclass
class Index:
    """``words`` numbers the benchmark's words; ``places`` has their weighted places in the latent
    space, zeros for common ones; ``telling`` whether a word isn't common, with a last place for all
    words outside the benchmark; ``items`` the items' ids and word numbers, ``answers`` the number
    of words at the end that are the answer. ``passages`` has each passage's item, start and end
    there, ``vectors`` their unit vectors, ``lengths`` the lengths before, and ``needed`` the number of
    telling words that a window must have."""

    words: dict[bytes, int]
    places: np.ndarray
    telling: np.ndarray
    items: list[tuple[int, list[int]]]
    answers: list[int]
    passages: list[tuple[int, int, int]]
    vectors: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """Items in the text: item id, first and last word, and the share of the item found. Each
        item is listed once, where most of it is."""
        numbers = numbered(self.words, text)
        telling = np.flatnonzero(self.telling[numbers])
        if not len(telling):
            return []
        blocks, first = np.unique(telling // STRIDE, return_index=True)
        sums = np.zeros((int(blocks[-1]) + max(WINDOWS) + 1, self.places.shape[1]), np.float32)
        sums[blocks + max(WINDOWS)] = np.add.reduceat(self.places[numbers[telling]], first, axis=0)
        amounts = np.zeros(len(sums), np.int64)
        amounts[blocks + max(WINDOWS)] = np.diff([*first, len(telling)])
        best: dict[int, tuple[float, int, int]] = {}
        least = self.needed.min()
        for size in WINDOWS:
            own = sum(amounts[i:len(sums) - size + 1 + i] for i in range(size))
            filled = np.flatnonzero(own >= least)
            if not len(filled):
                continue
            windows = sum(sums[filled + i] for i in range(size))
            norms = np.linalg.norm(windows, axis=1, keepdims=True)
            near = windows @ self.vectors.T >= np.minimum(CLOSE * norms, np.maximum(PARTLY * norms, HELD * self.lengths))
            near &= own[filled, None] >= self.needed
            for at, passage in zip(*np.nonzero(near), strict=True):
                start = (int(filled[at]) - max(WINDOWS)) * STRIDE
                self._compare(numbers, self.passages[passage], start, start + size * STRIDE, best)
        return [(self.items[i][0], start, end, share) for i, (share, start, end) in sorted(best.items())]

    def _compare(self, numbers: np.ndarray, place: tuple[int, int, int], start: int, end: int, best: dict) -> None:
        """Looks for the whole item around a window close to its passage at ``place``, with room for
        twice the words on both sides of the passage, and for the passage's own length."""
        item, first, last = place
        if best.get(item, (0.0,))[0] == 1:
            return
        words = self.items[item][1]
        start = max(0, start - 2 * first - (last - first))
        end = min(len(numbers), end + 2 * (len(words) - last) + (last - first))
        # Words outside the item don't change what is common, and most windows have too few others.
        passage = list(filter(set(words).__contains__, numbers[start:end].tolist()))
        if len(passage) < REWORDED * len(words):
            return
        share = common_length(words, passage) / len(words)
        if share < REWORDED or share <= best.get(item, (0.0,))[0]:
            return
        answer = words[-self.answers[item]:]
        if share >= COPIED or common_length(answer, passage) >= COPIED * len(answer):
            best[item] = (share, start, end)


def numbered(words: dict[bytes, int], text: str | None) -> np.ndarray:
    """The numbers of a text's words, -1 for those not in ``words``."""
    own = plain_words(text)
    return np.fromiter(map(words.get, own, repeat(-1)), np.int64, len(own))


def count_documents(docs: DataFrame, words: dict[bytes, int], text: str) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and the number of documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def add(frame: pd.DataFrame) -> int:
            for t in frame[text]:
                seen.update(words.keys() & plain_words(t))
            return len(frame)

        total = sum(each(add, frames))  # gets the number after the last word's
        yield pd.DataFrame({"word": [*map(words.get, seen), len(words)], "n": [*seen.values(), total]})

    rows = docs.select(text).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(len(words) + 1, np.int64)
    for r in rows.collect():
        total[r["word"]] = r["n"]
    return total[:-1], int(total[-1])


def telling_words(texts: DataFrame, words: dict[bytes, int], weights: np.ndarray, text: str) -> DataFrame:
    """The numbers of the words with a weight in all texts, and where each window begins among them, in rows
    of about :data:`CHUNK` words."""
    width = max(WINDOWS) * STRIDE
    telling = np.append(weights > 0, False)  # the last place is that of all other words

    def find(frame: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        rows = (numbered(words, t) for t in frame[text])
        return [(own[at], at // width) for own in rows if len(at := np.flatnonzero(telling[own]))]

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, begins, size = [], [], 0
        for found in each(find, frames):
            for own, window in found:
                held.append(own)
                begins.append(np.flatnonzero(np.diff(window, prepend=-1)) + size)
                size += len(own)
                if size >= CHUNK:
                    yield packed(held, begins)
                    held, begins, size = [], [], 0
        if size:
            yield packed(held, begins)

    def packed(*parts: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame([[np.concatenate(p).astype(np.int32).tobytes() for p in parts]], columns=["word", "begin"])

    return texts.select(text).mapInPandas(collect, "word binary, begin binary")


def latent_places(told: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 0) -> np.ndarray:
    """The words' leading singular directions over all windows (of :func:`telling_words`, each
    counted ``times``), by the randomised method: random directions are multiplied by the matrix and its transpose, made orthogonal, and
    again. Tasks multiply their own rows; only products the size of the vocabulary are added up."""
    def product(directions: np.ndarray) -> np.ndarray:
        sent = told.sparkSession.sparkContext.broadcast(directions * weights[:, None])

        def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            q, total = sent.value, np.zeros(sent.value.shape)

            def add(frame: pd.DataFrame) -> None:
                for row in frame.itertuples():
                    own, first = np.frombuffer(row.word, np.int32), np.frombuffer(row.begin, np.int32)
                    sums = np.repeat(np.add.reduceat(q[own], first, axis=0), np.diff([*first, len(own)]), axis=0)
                    order = np.argsort(own, kind="stable")
                    present, start = np.unique(own[order], return_index=True)
                    total[present] += row.times * np.add.reduceat(sums[order], start, axis=0)

            for _ in each(add, frames):
                pass
            yield pd.DataFrame({"part": [(total * weights[:, None]).astype(np.float32).tobytes()]})

        parts = told.mapInPandas(multiply, "part binary").toLocalIterator(prefetchPartitions=True)
        return sum((np.frombuffer(p[0], np.float32).reshape(directions.shape) for p in parts), np.zeros(directions.shape))

    size = min(dimensions + 8, len(weights))
    directions = np.random.default_rng(seed).standard_normal((len(weights), size))
    for _ in range(2):
        directions = np.linalg.qr(product(directions))[0]
    values, turned = np.linalg.eigh(directions.T @ product(directions))
    return directions @ turned[:, np.argsort(-values)[:dimensions]]


def word_weights(found: np.ndarray, total: int, items: Sequence[Sequence[int]]) -> np.ndarray:
    """Inverse document frequencies, zeros for common words. An item that many documents copy makes
    its own words frequent, so as many documents as have its rarer words (the lower quartile, as copies
    can be reworded) don't count for them."""
    copies = np.zeros_like(found)
    for words in items:
        copies[words] = np.maximum(copies[words], int(np.quantile(found[words], 0.25)))
    found = np.maximum(found - copies, 0) + 1
    telling = found <= max(COMMON * total, FEW)
    for words in items:
        telling[sorted(set(words), key=lambda w: (found[w], w))[:ALWAYS]] = True
    return np.where(telling, np.log((1 + total) / (1 + np.minimum(found, total))) + 1, 0.0)


def _answer_length(text: str) -> int:
    """The words of the answer: the last sentence."""
    sentences = [s for s in text.replace("?", ".").replace("!", ".").split(".") if plain_words(s)]
    return len(plain_words(sentences[-1]))


def build_index(docs: DataFrame, items: Sequence[tuple[int, str]], text: str = "text") -> Index:
    """An index of benchmark items, given as (id, text). Items without words are left out."""
    kept = [(i, t) for i, t in items if i is not None and plain_words(t)]
    words: dict[bytes, int] = {}
    numbers = [(i, [words.setdefault(w, len(words)) for w in plain_words(t)]) for i, t in kept]
    found, total = count_documents(docs, words, text)
    passages_at = [(i, *ends) for i, (_, n) in enumerate(numbers) for ends in passages_of(len(n))]
    parts = [numbers[i][1][start:end] for i, start, end in passages_at]
    weights = word_weights(found, total, parts)
    spark = docs.sparkSession
    own = spark.createDataFrame([(t,) for _, t in kept], f"`{text}` string").coalesce(1)
    times = F.lit(max(1.0, OWN * total / max(len(kept), 1)))  # else many documents would outweigh the benchmark
    told = pin(telling_words(docs, words, weights, text).withColumn("times", F.lit(1.0)).union(
        telling_words(own, words, weights, text).withColumn("times", times)).repartition(8))
    places = (latent_places(told, weights) * weights[:, None]).astype(np.float32)
    vectors = np.array([places[n].sum(0) for n in parts])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    vectors /= lengths[:, None]
    needed = np.array([max(1, int(TELLING * (weights[n] > 0).sum())) for n in parts])
    telling, answers = np.append(places.any(1), False), [_answer_length(t) for _, t in kept]
    return Index(words, places, telling, numbers, answers, passages_at, vectors, lengths, needed)


def _blocks(rows: Iterator[tuple[int, str]], size: int) -> Iterator[list[tuple[int, str]]]:
    """The items with an id and words in blocks of ``size`` passages; an item of more is a block."""
    block, held = [], 0
    for i, t in rows:
        count = len(passages_of(len(plain_words(t)))) if i is not None else 0
        if block and held + count > size:
            yield block
            block, held = [], 0
        if count:
            block.append((i, t))
            held += count
    if block:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text", items_at_once: int = 2000) -> Column:
    """An array of the benchmark items found in a text of ``docs``: item id, first word, end and the
    share of the item's words found in order. Null and empty texts hold none, and items without an
    id or without words are never found. The column can be used on ``docs`` or its rows only."""
    rows = ((r[0], r[1]) for r in benchmark.select(F.col(item).cast("long"), item_text).toLocalIterator())
    found = [F.array().cast(FOUND)]
    for block in _blocks(rows, items_at_once):
        sent = docs.sparkSession.sparkContext.broadcast(build_index(docs, block, text))
        found.append(_search(sent)(text))
    return F.concat(*found)


def _search(index: Broadcast):
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from each(lambda texts: pd.Series([index.value.find(t) for t in texts], dtype=object), batches)

    return F.pandas_udf(find, FOUND)
