"""Scores documents for quality from preference pairs (the Bradley-Terry model).

Of two documents with different labels the better one is preferred. The chance of that preference
is taken as the logistic function of the difference of their scores, and scores are linear in the
features of a text, so training is a logistic regression on differences of features. All labelled
documents take part: they are dealt into groups, and in a group every good one is compared with every
bad one. Scores only order documents; the border between good and bad lies at the quantile of the
training scores that matches the share of bad documents there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.text_stats import COLUMNS, shares, stats_frame
from equiscan.operators.quantiles import QuantileSpec, exact_quantiles
from equiscan.session import pin

GROUP = 1000  # labelled documents that are compared with each other


def features(texts: pd.Series) -> np.ndarray:
    """The features of texts, one row each."""
    return measures(stats_frame(texts))


def measures(stats: pd.DataFrame) -> np.ndarray:
    """Shares and lengths, with roots and steps so that small amounts can count as well."""
    plain = shares(stats)
    size = np.log1p(stats.n_words.to_numpy(float))[:, None]
    steps = (plain[:, :6, None] > np.array([0.002, 0.01, 0.03, 0.1, 0.3])).reshape(len(plain), 30)
    distinct = (stats.n_distinct / np.maximum(stats.n_words, 1)).to_numpy(float)[:, None]
    return np.hstack([plain, np.sqrt(plain[:, :6]), steps, distinct, size, size * size])


@dataclass(frozen=True)
class PreferenceModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float

    def ranks(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def scores(self, texts: pd.Series) -> np.ndarray:
        """From 0 to 1, with 0.5 at the border."""
        return 1 / (1 + np.exp(-np.clip(self.ranks(features(texts)) - self.border, -30, 30)))


def moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Sums and sums of squares of the features, the numbers of good and bad documents and of pairs."""
    x = np.vstack([good, bad])
    return np.hstack([x.sum(0), (x * x).sum(0), len(good), len(bad), len(good) * len(bad)])


def slope(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The logistic loss over all pairs of a good and a bad document, its gradient and its curvature."""
    ahead = np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)
    missed = 1 / (1 + np.exp(ahead))
    bent = missed * (1 - missed)
    gradient = missed.sum(0) @ bad - missed.sum(1) @ good
    mixed = good.T @ bent @ bad
    curvature = (good.T * bent.sum(1)) @ good + (bad.T * bent.sum(0)) @ bad - mixed - mixed.T
    return np.hstack([np.log1p(np.exp(-ahead)).sum(), gradient, curvature.ravel()])


def learn(add_up: Callable[[Callable], np.ndarray], quantile: Callable[[PreferenceModel, float], float],
          rounds: int = 30, decay: float = 1e-3) -> PreferenceModel:
    """Learns by Newton's method, with shorter steps where one went too far. ``add_up`` adds up a function of the good
    and the bad documents of a group over all groups; ``quantile`` finds one of the ranks that a model gives."""
    *sums, good, bad, pairs = add_up(moments)
    mean, squares = np.array(sums).reshape(2, -1) / max(good + bad, 1)
    scale = np.sqrt(np.maximum(squares - mean * mean, 0)) + 1e-6
    weights = np.zeros(len(scale))
    if not good or not bad:
        return PreferenceModel(mean, scale, weights, 1.0 if bad else -1.0)
    step, least = weights, np.inf
    for _ in range(rounds if pairs else 0):
        tried = weights + step
        found = add_up(lambda g, b: slope((g - mean) / scale, (b - mean) / scale, tried)) / pairs
        loss = found[0] + decay / 2 * tried @ tried
        if loss > least:
            step = step / 2
            continue
        weights, least = tried, loss
        gradient = found[1:len(scale) + 1] + decay * weights
        curvature = found[len(scale) + 1:].reshape(len(scale), -1) + decay * np.eye(len(scale))
        step = -np.linalg.solve(curvature, gradient)
        if -gradient @ step < 1e-6:
            break
    model = PreferenceModel(mean, scale, weights, 0.0)
    return replace(model, border=quantile(model, bad / (good + bad)))


def fit_preferences(x: np.ndarray, good: np.ndarray) -> PreferenceModel:
    """Learns from the features of a few documents, each good one compared with each bad one. With labels of one
    kind only there is nothing to prefer, and all documents get that label."""
    return learn(lambda work: work(x[good], x[~good]), lambda model, share: float(np.quantile(model.ranks(x), share)))


def _dealt(measured: DataFrame, key: str, groups: int) -> DataFrame:
    """The text statistics of the good and of the bad documents of each group, a row per group."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([key, "_good", *COLUMNS])
        runs = [frame[at:at + 2 * GROUP] for at in range(0, len(frame), 2 * GROUP)]  # many rows can share a key
        sides = [[run.loc[run["_good"] == side, list(COLUMNS)] for side in (True, False)] for run in runs]
        return pd.DataFrame([[s.to_numpy(np.int64).tobytes() for s in pair] for pair in sides], columns=["good", "bad"])

    dealt = measured.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)))
    return pin(dealt.groupBy("_group").applyInPandas(pack, "good binary, bad binary"))


def _opened(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of the good and of the bad documents of each group."""
    for frame in frames:
        for pair in zip(frame["good"], frame["bad"], strict=True):
            good, bad = (np.frombuffer(side, np.int64).reshape(-1, len(COLUMNS)) for side in pair)
            yield tuple(measures(pd.DataFrame(side, columns=list(COLUMNS))) for side in (good, bad))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                text: str = "text") -> PreferenceModel:
    """Fits the model on all documents with a label (1 for good). Only sums over them reach the driver.
    Without labels every document counts as good."""
    marked = labels.where(F.col(label).isNotNull()).select(key, (F.col(label).cast("int") == 1).alias("_good"))
    stats = F.pandas_udf(stats_frame, ",".join(f"{c} long" for c in COLUMNS))(text)
    measured = docs.select(key, stats.alias("s")).select(key, "s.*").join(marked, key)
    groups = _dealt(measured, key, marked.count() // GROUP + 1)
    nothing = features(pd.Series([], dtype=object))

    def add_up(work: Callable) -> np.ndarray:
        def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = sum((work(*pair) for pair in _opened(frames)), work(nothing, nothing))
            yield pd.DataFrame({"part": [found.tobytes()]})

        return sum((np.frombuffer(r[0]) for r in groups.mapInPandas(total, "part binary").collect()), work(nothing, nothing))

    def quantile(model: PreferenceModel, share: float) -> float:
        def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from (pd.DataFrame({"rank": model.ranks(np.vstack(pair))}) for pair in _opened(frames))

        ranks = groups.mapInPandas(rank, "rank double")
        return exact_quantiles(ranks, [QuantileSpec("border", "rank", float(share))]).first()["border"]

    return learn(add_up, quantile)


def quality_score(model: PreferenceModel, text: Column) -> Column:
    """From 0 to 1; a null text is scored as an empty one."""
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")(text)
