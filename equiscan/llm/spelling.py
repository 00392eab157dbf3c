"""Groups spelling variants of words: each rare spelling is tied to a common one a single letter away.

Words are points whose coordinates count their letters. Inserting, deleting or replacing one letter
moves a word by at most one up and one down, so by a city-block distance of two at most. Words of one
length form a k-d tree over these counts. Each word searches the trees of its own length and of the
lengths beside it, passing over every box that it can't reach with one letter more and one letter less.
Words found in reach have nearly the same letters; their order is then compared.

The upper part of each tree is fitted on a bounded sample of the words. It cuts the words into cells
that fit a task, and sends each word to the cells it can reach, so no cell is left out and none sees
all words. Within a cell the tree goes on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.session import pin

LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Lower-case letters for themselves, A to Z in lower case, and blanks for all else.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b in LETTERS else 32 for b in range(256))
_AXIS = np.array([max(LETTERS.find(bytes([b])), 0) for b in range(256)])

SHORTEST = 5  # letters
FEWEST = 3  # occurrences
CELL = 16384  # words of a cell, about
LEAF = 256  # words compared at once
SAMPLE = 50_000  # words on which the upper trees are fitted
_KEPT = 200_000  # words counted by a task before it hands them on


def runs_of_letters(text: str | None) -> list[bytes]:
    """The runs of Latin letters in a text, a byte for each letter, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LOWER).split()


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n`` of all runs of letters that are long and frequent enough."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def handed_on() -> pd.DataFrame:
            words = pd.Series([w.decode("latin-1") for w in seen], dtype=object)
            return pd.DataFrame({"word": words, "n": np.fromiter(seen.values(), np.int64, len(seen))})

        for frame in frames:
            for t in frame[text]:
                seen.update([w for w in runs_of_letters(t) if len(w) >= shortest])
                if len(seen) > _KEPT:
                    yield handed_on()
                    seen.clear()
        yield handed_on()

    return (docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= fewest))


def letters_of(words: list[bytes]) -> np.ndarray:
    """Words of equal length as rows of letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    kind = np.int16 if rows.shape[1] < 1 << 15 else np.int32
    counts = np.zeros((len(rows), len(LETTERS)), kind)
    every = np.arange(len(rows))
    for column in _AXIS[rows].T:
        counts[every, column] += 1
    return counts


class Tree:
    """A k-d tree over letter counts. Inner nodes are (axis, cut, left, right), where points of up to
    ``cut`` letters go left; leaves are numbers, and ``leaves`` has the points that built them."""

    def __init__(self, points: np.ndarray, size: float) -> None:
        self.leaves: list[np.ndarray] = []
        self.nodes: list[tuple[int, int, int, int] | int] = []
        self._grow(points, np.arange(len(points)), size)

    def _grow(self, points: np.ndarray, own: np.ndarray, size: float) -> int:
        at = len(self.nodes)
        self.nodes.append(len(self.leaves))
        if len(own) > size:
            inside = points[own]
            middle = np.median(inside, axis=0).astype(np.int64)
            cuts = np.stack([np.maximum(middle - 1, 0), middle])  # either side of each axis's middle
            left = np.stack([(inside <= c).sum(0) for c in cuts])
            row, axis = np.unravel_index(np.abs(left - len(own) / 2).argmin(), left.shape)
            cut = int(cuts[row, axis])
            below = inside[:, axis] <= cut
            if below.any() and not below.all():
                one = self._grow(points, own[below], size)
                self.nodes[at] = (int(axis), cut, one, self._grow(points, own[~below], size))
                return at
        self.leaves.append(own)
        return at

    def reach(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the points that come into its box by adding up to ``more`` letters and taking
        up to ``fewer`` away."""
        none = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)), none, none, {})]
        while waiting:
            at, own, up, down, bounds = waiting.pop()
            node = self.nodes[at]
            if isinstance(node, int):
                yield node, own
                continue
            axis, cut, left, right = node
            low, high = bounds.get(axis, (0, np.iinfo(np.int32).max))
            value = points[own, axis].astype(np.int64)
            for child, box in ((left, (low, cut)), (right, (cut + 1, high))):
                to = up + np.maximum(box[0] - value, 0) - np.maximum(low - value, 0)
                back = down + np.maximum(value - box[1], 0) - np.maximum(value - high, 0)
                near = (to <= more) & (back <= fewer)
                if near.any():
                    waiting.append((child, own[near], to[near], back[near], bounds | {axis: box}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one letter: replaced in rows of equal length, else
    inserted in the longer ones."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= a.shape[1]


class Cell:
    """Words of equal length that can be searched for those one edit away from others."""

    def __init__(self, words: list[bytes], leaf: int = LEAF) -> None:
        self.rows = letters_of(words)
        points = letter_counts(self.rows)
        self.tree = Tree(points, leaf)
        self.used = np.flatnonzero(points.any(0))
        self.kind = np.float32 if self.rows.shape[1] < 2000 else np.float64  # squares have to stay exact
        x = points[:, self.used].astype(self.kind)
        # City-block distances of one up and one down are squared distances of two as well. The squares
        # stand beside the counts, so that one product of matrices gives the distances.
        self.squared = np.column_stack([-2 * x, (x * x).sum(1), np.ones(len(x), self.kind)])

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the cell and in ``words``, which have equal length too, of all pairs one edit apart."""
        asked = letters_of(words)
        wanted = letter_counts(asked)
        longer = self.rows.shape[1] - asked.shape[1]
        q = wanted[:, self.used].astype(self.kind)
        square = (wanted.astype(self.kind) ** 2).sum(1)
        q = np.column_stack([q, np.ones(len(q), self.kind), square])
        found = [(np.zeros(0, np.int64),) * 2]
        for leaf, near in self.tree.reach(wanted, int(longer >= 0), int(longer <= 0)):
            own = self.tree.leaves[leaf]
            inside = self.squared[own].T
            for at in range(0, len(near), 2048):
                part = near[at:at + 2048]
                i, j = np.divmod(np.flatnonzero(q[part] @ inside == (1 if longer else 2)), len(own))
                good = one_edit(self.rows[own[j]], asked[part[i]])
                found.append((own[j[good]], part[i[good]]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _upper_trees(words: DataFrame, cell: int, sample: int) -> dict[int, Tree]:
    """A tree for every length of words, with leaves of about ``cell`` words."""
    counts = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    total = max(sum(counts.values()), 1)
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(total)) < sample).select("word").collect()  # about so many
    by_length: dict[int, list[bytes]] = {n: [] for n in counts}
    for r in drawn:
        by_length[len(r[0])].append(r[0].encode("latin-1"))
    share = len(drawn) / total
    return {n: Tree(letter_counts(letters_of(own)) if own else np.zeros((0, len(LETTERS)), np.int16),
                    max(cell * share, 8)) for n, own in by_length.items()}


def _search(frame: pd.DataFrame) -> pd.DataFrame:
    """For each word sent to a cell, what it finds among the cell's own words: their number, and of the
    most frequent one the count and the word."""
    words = [w.encode("latin-1") for w in frame["word"]]
    lengths, n = np.array([len(w) for w in words]), frame["n"].to_numpy()
    own = np.flatnonzero(frame["own"].to_numpy())
    found, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    if len(own):
        cell = Cell([words[k] for k in own])
        pairs = [(asking[j], own[i]) for length in np.unique(lengths) for asking in [np.flatnonzero(lengths == length)]
                 for i, j in [cell.near([words[k] for k in asking])]]
        asker, near = map(np.concatenate, zip(*pairs, strict=True))
        found = np.bincount(asker, minlength=len(words))
        alphabetical = np.zeros(len(words), np.int64)
        alphabetical[sorted(set(near.tolist()), key=words.__getitem__)] = np.arange(len(np.unique(near)))
        # The last one written stays: the most frequent, and the first in order among equals.
        order = np.lexsort((-alphabetical[near], n[near]))
        best[asker[order]] = near[order]
    told = np.flatnonzero(frame["own"].to_numpy() | (found > 0))
    none = best[told] < 0
    text = frame["word"].to_numpy()
    return pd.DataFrame({
        "word": text[told], "n": n[told], "n_near": found[told],
        "near_n": pd.Series(np.where(none, 0, n[best[told]])),
        "near": np.where(none, None, text[best[told]])})


def neighbours(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """Each of ``words`` (distinct ``word``, and ``n``) with ``n_near``, the number of words one edit away,
    and of these the most frequent one, the first in order among equals, as ``near`` with ``near_n``."""
    trees = words.sparkSession.sparkContext.broadcast(_upper_trees(words, cell, sample))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths, found = frame["word"].str.len().to_numpy(), [frame.iloc[:0].assign(length=0, cell=0, own=False)]
            for length in np.unique(lengths):
                rows = frame[lengths == length]
                points = letter_counts(letters_of([w.encode("latin-1") for w in rows["word"]]))
                for other in (length - 1, length, length + 1):
                    if (tree := trees.value.get(int(other))) is None:
                        continue
                    home = np.full(len(rows), -1)
                    if other == length:
                        for leaf, inside in tree.reach(points, 0, 0):
                            home[inside] = leaf
                    for leaf, near in tree.reach(points, int(other >= length), int(other <= length)):
                        found.append(rows.iloc[near].assign(length=int(other), cell=leaf, own=home[near] == leaf))
            yield pd.concat(found)

    sent = words.select("word", "n").mapInPandas(send, "word string, n long, length int, cell int, own boolean")
    found = sent.groupBy("length", "cell").applyInPandas(
        _search, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST,
                      times: float = 2.0) -> DataFrame:
    """All words of the texts that have ``shortest`` letters and occur ``fewest`` times, with ``n``,
    ``n_near`` and the common spelling ``form``: the most frequent word one edit away, if it occurs
    ``times`` as often; else null. ``form_n`` is its count, and ``root`` the end of the chain of forms.

    Null and empty texts have no words, and repeated rows count. An empty table gives no words.
    """
    words = pin(count_words(docs, text, shortest, fewest))
    common = F.col("near_n") >= times * F.col("n")
    tied = pin(neighbours(words).select("word", "n", "n_near", F.when(common, F.col("near")).alias("form"),
                                        F.when(common, F.col("near_n")).alias("form_n")))
    # Counts grow by ``times`` at each step of a chain, so it is short; steps double in every round.
    roots = tied.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    longest = math.log(max(tied.agg(F.max("n")).first()[0] or 1, 2), max(times, 1.1)) + 1
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = pin(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return tied.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
