"""Counts of words, symbols and repetition in one text, as rules on document quality use them."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Words are separated by these; Python splits bytes at exactly the same ones.
BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"!?|"

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct",
           "n_doubled", "n_upper", "n_digits", "n_marks")


def _amount(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words inside three-word windows that occur more than once, their first occurrence included.
    ``ids`` number the words of a text from 0 to ``distinct - 1``."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct >= 1 << 21:  # three such numbers don't fit in 64 bits side by side
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + ids[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    found = again[at] == windows
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= found
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The values of :data:`COLUMNS`. A null text counts as empty.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line, ``n_doubled`` words
    that equal the word before them, ``n_marks`` exclamation marks, question marks and bars.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    return (len(words), len(text) - _amount(data, BLANKS), _amount(data, SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(ids, len(numbers)), len(lines), len(numbers), int((ids[1:] == ids[:-1]).sum()),
            _amount(data, UPPER), _amount(data, DIGITS), _amount(data, MARKS))


def stats_frame(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=list(COLUMNS), dtype="int64")


def shares(stats: pd.DataFrame) -> np.ndarray:
    """Features that don't depend on a text's length, one row per text: shares of its words,
    characters and lines, and the mean length of its words."""
    words = np.maximum(stats.n_words.to_numpy(float), 1)
    characters = np.maximum(stats.word_chars.to_numpy(float), 1)
    lines = np.maximum(stats.n_lines.to_numpy(float), 1)
    return np.column_stack([
        stats.n_symbols / characters, stats.n_dup_lines / lines, stats.n_repeat_words / words,
        stats.n_doubled / words, stats.n_upper / characters, stats.n_marks / characters, characters / words])
