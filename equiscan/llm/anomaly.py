"""Drops documents whose text statistics are unusual, found by an isolation forest.

Every tree splits a few documents of its own, drawn from all, at random features and values until
they stand alone. Unusual documents are alone after few splits, so a short mean path over the trees
marks them. With more documents in a tree, unusual ones that are alike would hide one another. How
short is too short is calibrated on all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.sampling import sample_keys
from equiscan.llm.text_stats import COLUMNS, shares, stats_frame
from equiscan.session import pin

TREES, OWN = 100, 256  # documents that a tree splits
STEPS = 1024  # borders tried between two path lengths that differ by 1

_DDL = ",".join(f"{c} long" for c in COLUMNS)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of (tree, node); the children of node i are 2i + 1 and 2i + 2. ``lengths``
    has the path length that ends at a node, or 0 where the node is split."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean path length of each row over the trees."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for features, values, lengths in zip(self.features, self.values, self.lengths, strict=True):
            at, length = np.zeros(len(rows), np.int64), np.zeros(len(rows))
            while (inside := lengths[at] == 0).any():
                right = rows[every, features[at]] >= values[at]
                at = np.where(inside, 2 * at + 1 + right, at)
            length += lengths[at]
            total += length
        return total / len(self.features)


def _expected(n: int) -> float:
    """The mean depth at which one of ``n`` rows stands alone in a random tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(rows: np.ndarray, trees: int = TREES, sample: int = OWN, seed: int = 0) -> Forest:
    """A forest over ``rows`` (documents by features), each tree on ``sample`` of them. Trees share rows
    only where there are too few for all."""
    rng = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(min(sample, max(len(rows), 2))))))
    nodes = 2 ** (depth + 1) - 1
    features = np.zeros((trees, nodes), np.int64)
    values, lengths = np.zeros((trees, nodes)), np.full((trees, nodes), 1.0)
    order = rng.permutation(len(rows))
    for t in range(trees):
        drawn = rows[np.take(order, np.arange(min(sample, len(rows))) + t * sample, mode="wrap")]
        open_nodes = [(0, 0, drawn)]
        while open_nodes:
            node, level, own = open_nodes.pop()
            varied = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
            if level == depth or not len(varied):
                lengths[t, node] = max(level + _expected(len(own)), 1e-9)
                continue
            f = rng.choice(varied)
            cut = rng.uniform(own[:, f].min(), own[:, f].max())
            if not (own[:, f] < cut).any():
                cut = np.nextafter(own[:, f].min(), np.inf)
            features[t, node], values[t, node], lengths[t, node] = f, cut, 0
            right = own[:, f] >= cut
            open_nodes += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return Forest(features, values, lengths)


@dataclass(frozen=True)
class AnomalyModel:
    """Documents with mean paths shorter than ``shortest`` are unusual."""

    forest: Forest
    shortest: float


def calibrate(tried: DataFrame, lost: float) -> float:
    """The path length that best tells good documents from bad ones, by the sum of both shares
    judged right, among those that drop at most a share ``lost`` of the good ones. ``tried`` has a
    ``path_length`` and whether the document is ``good``."""
    step = F.floor(F.col("path_length") * STEPS).alias("step")
    counts = tried.groupBy(step).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = counts.orderBy("step").toPandas()
    good, bad = counts["good"].sum(), counts["bad"].sum()
    if not good:
        return -np.inf
    dropped = (counts[["good", "bad"]].cumsum() - counts[["good", "bad"]]) / [good, max(bad, 1)]
    allowed = dropped[dropped["good"] <= lost]
    best = (allowed["bad"] - allowed["good"]).idxmax() if bad else allowed.index[-1]
    return float(counts["step"][best] / STEPS)


def fails_base(stats):
    """Whether a text has under 50 words, or over half of them in repeated three-word windows.
    Takes the columns of a DataFrame or of a pandas frame."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _lengths(forest: Forest):
    def measure(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.path_lengths(shares(stats)))

    return F.pandas_udf(measure, "double")


def fit_anomalies(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  text: str = "text", lost: float = 0.02) -> AnomalyModel:
    """Fits the forest, each tree on documents of its own, and calibrates it on all documents with a
    label (1 for good), as far as they pass the base rules. Without such documents nothing is unusual.
    The order in which the tables are stored does not matter."""
    measured = F.pandas_udf(stats_frame, _DDL)(text)
    stats = pin(docs.select(key, measured.alias("s")).select(key, "s.*"))
    drawn = F.broadcast(sample_keys(stats.select(key), TREES * OWN, key))
    split = stats.join(drawn, key).toPandas().sort_values([key, *COLUMNS], ignore_index=True)
    if split.empty:
        return AnomalyModel(fit_forest(np.zeros((1, 1)), 1), -np.inf)
    forest = fit_forest(shares(split))
    marked = labels.where(F.col(label).isNotNull()).select(key, (F.col(label).cast("int") == 1).alias("good"))
    tried = stats.where(~fails_base(stats)).join(marked, key).select(
        "good", _lengths(forest)(F.struct(*COLUMNS)).alias("path_length"))
    return AnomalyModel(forest, calibrate(tried, lost))


def judged_stats(model: AnomalyModel, text: Column) -> Column:
    """A struct of the text's statistics, its mean path length and whether it is usual."""
    def judge(texts: pd.Series) -> pd.DataFrame:
        stats = stats_frame(texts)
        lengths = model.forest.path_lengths(shares(stats))
        return stats.assign(path_length=lengths, usual=lengths >= model.shortest)

    return F.pandas_udf(judge, f"{_DDL},path_length double,usual boolean")(text)


def judge_documents(docs: DataFrame, model: AnomalyModel, text: str = "text") -> DataFrame:
    """Adds the text statistics, ``path_length``, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules (:func:`fails_base`) and is usual. Null texts count as empty and so
    fail. Repeated rows are judged alike. Columns of the added names are replaced.
    """
    judged = docs.withColumn("_judged", judged_stats(model, F.col(text)))
    added = {c: F.col(f"_judged.{c}") for c in (*COLUMNS, "path_length")}
    failed = fails_base(F.col("_judged"))
    return judged.withColumns(added | {
        "base_failed": failed, "kept": ~failed & F.col("_judged.usual")}).drop("_judged")
