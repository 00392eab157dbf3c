"""Identifies languages with a bidirectional gated recurrent network over bytes.

A text is cut into segments. One recurrent layer reads each segment forwards and another one
backwards; from both states the network labels every byte, and a document's probabilities are the
means over all its bytes. The network is small enough to be trained on the Spark driver with numpy,
by backpropagation through time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.sampling import sample_keys, with_texts
from equiscan.llm.workers import each

SEGMENT = 128  # bytes read with one pair of states
STRETCH = 32  # bytes that get one label when shares are measured
TOGETHER = 4096  # segments read at once
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Layer:
    """A gated recurrent layer. ``inputs`` has a row of gate inputs for each byte value, ``states``
    the weights of the previous state; both hold the update gate, the reset gate and the candidate
    side by side. ``labels`` turns a state into scores of the languages."""

    inputs: np.ndarray
    states: np.ndarray
    labels: np.ndarray

    @classmethod
    def drawn(cls, size: int, labels: int, rng: np.random.Generator) -> Layer:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(draw(256, 3 * size), draw(size, 3 * size), draw(size, labels))

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.labels]

    def run(self, data: np.ndarray, scores: np.ndarray, keep: list | None = None) -> None:
        """Reads ``data``, steps by segments, and adds each step's language scores to ``scores``.
        ``keep`` collects what backpropagation needs."""
        size = len(self.states)
        gates_in, new_in = (np.ascontiguousarray(x) for x in (self.inputs[:, :2 * size], self.inputs[:, 2 * size:]))
        gates_by, new_by = (np.ascontiguousarray(x) for x in (self.states[:, :2 * size], self.states[:, 2 * size:]))
        state = np.zeros((data.shape[1], size), np.float32)
        for step, values in zip(data, scores, strict=True):
            gates = gates_in.take(step, axis=0)
            gates += state @ gates_by
            gates *= 0.5  # the logistic function by way of the hyperbolic tangent
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :size], gates[:, size:]
            recalled = state @ new_by
            new = recalled * reset
            new += new_in.take(step, axis=0)
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((step, state, update, reset, recalled, new))
            state = new + update * (state - new)
            values += state @ self.labels

    def gradients(self, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time. errors: the gradient at each step's language scores."""
        size = len(self.states)
        to_inputs, to_states, to_labels = (np.zeros(a.shape) for a in self.arrays())
        flow = np.zeros((errors.shape[1], size), np.float32)
        bytes_read, at_inputs = [], []
        for (step, before, update, reset, recalled, new), error in zip(reversed(kept), reversed(errors), strict=True):
            after = new + update * (before - new)
            to_labels += after.T @ error
            flow = flow + error @ self.labels.T
            at_new = flow * (1 - update) * (1 - new * new)
            at_update = flow * (before - new) * update * (1 - update)
            at_reset = at_new * recalled * reset * (1 - reset)
            at_recalled = np.hstack([at_update, at_reset, at_new * reset])
            to_states += before.T @ at_recalled
            flow = flow * update + at_recalled @ self.states.T
            bytes_read.append(step)
            at_inputs.append(np.hstack([at_update, at_reset, at_new]))
        read, at = np.concatenate(bytes_read), np.concatenate(at_inputs)
        for i in range(3 * size):
            to_inputs[:, i] = np.bincount(read, at[:, i], 256)
        return [to_inputs, to_states, to_labels]


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of :data:`SEGMENT`, each text starting a row; the number of
    bytes in each row; and each text's number of rows. Zeros fill the last row of a text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    rows = -(-sizes // SEGMENT)
    padded = b"".join(t.ljust(int(r) * SEGMENT, b"\0") for t, r in zip(texts, rows, strict=True))
    filled = np.full(int(rows.sum()), SEGMENT)
    last = np.cumsum(rows) - 1
    filled[last[rows > 0]] -= (rows * SEGMENT - sizes)[rows > 0]
    return np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT), filled, rows


def _softmax(scores: np.ndarray) -> np.ndarray:
    """In place. A product with ones adds up a short last axis much faster than a sum does."""
    np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[-1], 1), np.float32)
    return scores


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Layer
    backwards: Layer

    def label_bytes(self, rows: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        """The languages' probabilities at every byte: (byte, row, language)."""
        data = np.ascontiguousarray(rows.T)
        scores = np.zeros((*data.shape, len(self.languages)), np.float32)
        self.forwards.run(data, scores, keep and keep[0])
        self.backwards.run(data[::-1], scores[::-1], keep and keep[1])
        return _softmax(scores)

    def probabilities(self, texts: list[bytes], labels: bool = False) -> np.ndarray:
        """The languages' mean probabilities over all bytes of each text; zeros for an empty one. With
        ``labels`` all bytes of a stretch count fully for the language most probable there, which gives shares."""
        rows, filled, counts = segments(texts)
        sums = np.zeros((len(rows) + 1, len(self.languages)))
        for at in range(0, len(rows), TOGETHER):
            part = slice(at, min(at + TOGETHER, len(rows)))
            found = self.label_bytes(rows[part])
            within = (np.arange(SEGMENT)[:, None] < filled[part])[:, :, None]
            found *= within
            if labels:
                stretches = found.reshape(-1, STRETCH, *found.shape[1:]).sum(1)
                first = np.eye(found.shape[2], dtype=np.float32)[stretches.argmax(2)]
                found = first.repeat(STRETCH, 0) * within
            sums[part] = found.sum(0)
        ends = np.concatenate([[0], np.cumsum(counts)])
        totals = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[:-1], 0)])
        pooled = totals[ends[1:]] - totals[ends[:-1]]
        return np.clip(pooled / np.maximum([[len(t)] for t in texts] or np.ones((0, 1)), 1), 0, 1)


def pieces(text: str, most: int) -> list[bytes]:
    """At most ``most`` segments of a text, evenly spread over it."""
    data = text.encode()
    found = -(-len(data) // SEGMENT)
    taken = min(found, most)
    return [data[i * found // taken * SEGMENT:][:SEGMENT] for i in range(taken)]


def scrambled(count: int, seed: int = 0) -> list[bytes]:
    """Segments of random letters, digits and signs with a few spaces, as encoded data and keyboard
    noise have them. A network that learns them as :data:`UNKNOWN` can reject a text."""
    rng = np.random.default_rng(seed)
    signs = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    drawn = signs[rng.integers(0, len(signs), (count, SEGMENT))]
    lower = np.arange(count) % 2 == 1  # every other one has small letters and spaces only
    drawn[lower] = rng.integers(97, 123, (int(lower.sum()), SEGMENT), np.uint8)
    drawn[lower[:, None] & (rng.random(drawn.shape) < 0.12)] = 32
    return [row.tobytes() for row in drawn]


def train(texts: list[list[bytes]], languages: list[str], size: int = 8, passes: int = 10, batch: int = 256,
          per_text: int = 4, seed: int = 0) -> LanguageModel:
    """Trains with Adam on texts given as :func:`pieces`. Each pass takes up to ``per_text`` other pieces of
    each text, evenly spread over it."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    model = LanguageModel(names, *(Layer.drawn(size, len(names), rng) for _ in range(2)))
    rows, filled, _ = segments([p for text in texts for p in text])
    counts = np.array([len(text) for text in texts])
    taken = np.minimum(counts, per_text)
    if not taken.any():
        return model
    starts, sizes, shares = (np.repeat(a, taken) for a in (np.cumsum(counts) - counts, counts, taken))
    truth = np.repeat([names.index(name) for name in languages], taken)
    turn = np.concatenate([np.arange(n) for n in taken])
    weights = [*model.forwards.arrays(), *model.backwards.arrays()]
    means, squares = ([np.zeros(w.shape) for w in weights] for _ in range(2))
    step, steps = 0, passes * -(-len(truth) // batch)
    for at_pass in range(passes):
        at = starts + (at_pass + turn * sizes // shares) % sizes
        order = rng.permutation(len(at))
        for first in range(0, len(order), batch):
            own = order[first:first + batch]
            kept: tuple[list, list] = ([], [])
            errors = model.label_bytes(rows[at[own]], kept)
            errors[:, np.arange(len(own)), truth[own]] -= 1
            errors *= (np.arange(SEGMENT)[:, None] < filled[at[own]])[:, :, None] / np.float32(SEGMENT * len(own))
            found = model.forwards.gradients(kept[0], errors) + model.backwards.gradients(kept[1], errors[::-1])
            step += 1
            norm = np.sqrt(sum((g * g).sum() for g in found))
            for w, g, m, s in zip(weights, found, means, squares, strict=True):
                g = g / max(1.0, norm)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                rate = 0.02 * (1 - 0.9 * step / steps)
                w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
                  per_language: int = 400, per_text: int = 40, junk: bool = False) -> LanguageModel | None:
    """Trains on at most ``per_language`` documents of each value of ``language``, nulls left out.
    Without any there is no model. At most ``per_text`` pieces of a text, spread over all of it,
    reach the driver. With ``junk`` the network also learns :func:`scrambled` segments as ``und``, three for
    each document of the largest language."""
    marked = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(key, language)
    cut = F.pandas_udf(lambda texts: texts.map(lambda t: pieces(t, per_text)), "array<binary>")
    rows = with_texts(docs, sample_keys(marked, per_language, key, [language]), key, text).select(
        key, language, cut(text).alias("_pieces")).orderBy(key, "_pieces").collect()
    if not rows:
        return None
    texts, names = [r["_pieces"] for r in rows], [r[language] for r in rows]
    more = scrambled(3 * max(Counter(names).values())) if junk else []
    return train([*texts, *([segment] for segment in more)], [*names, *[UNKNOWN] * len(more)])


def _with_letters(texts: pd.Series) -> list[bool]:
    return [t is not None and _LETTER.search(t) is not None for t in texts]


def language_of(model: LanguageModel | None, text: Column, reject: float = 0.8) -> Column:
    """A struct of ``lang_pred`` and ``score``, its mean probability over all bytes of the text.

    Texts that are null or hold no letter are ``und`` with score 0, as are all texts without a model. A network
    that has learned ``und`` gives it to texts where its mean probability is at least ``reject``; others get the
    best language, as a short or unusual text is no junk.
    """
    def label(texts: pd.Series) -> pd.DataFrame:
        known = _with_letters(texts) if model else [False] * len(texts)
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        if any(known):
            pooled = model.probabilities([t.encode() for t, k in zip(texts, known, strict=True) if k])
            if UNKNOWN in model.languages and len(model.languages) > 1:
                junk = pooled[:, model.languages.index(UNKNOWN)]
                junk[junk < reject] = 0
            found.loc[known, "lang_pred"] = [model.languages[i] for i in pooled.argmax(1)]
            found.loc[known, "score"] = pooled.max(1)
        return found

    def label_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from each(label, batches)

    return F.pandas_udf(label_all, "lang_pred string, score double")(text)


def language_shares(model: LanguageModel | None, text: Column, least: float = 0.1) -> Column:
    """An array of (``lang``, ``share``), the largest share first: which part of a text's bytes is in each
    language. Languages below ``least`` are left out, as single words of them are often shared with others,
    and so is ``und``. Null texts, texts without letters and all texts without a model have none."""
    def share(texts: pd.Series) -> pd.Series:
        found = pd.Series([[] for _ in texts], dtype=object)
        known = np.flatnonzero(_with_letters(texts)) if model else []
        if len(known):
            parts = model.probabilities([texts.iloc[i].encode() for i in known], labels=True)
            for i, own in zip(known, parts, strict=True):
                found[i] = [{"lang": model.languages[k], "share": float(own[k])} for k in np.argsort(-own, kind="stable")
                            if own[k] >= least and model.languages[k] != UNKNOWN]
        return found

    def share_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from each(share, batches)

    return F.pandas_udf(share_all, "array<struct<lang:string,share:double>>")(text)
