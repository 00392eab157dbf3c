"""Byte-level BPE: texts to token ids and back, with a public vocabulary file.

A text is cut into words by the vocabulary's split pattern. Each word starts as a list of single
bytes. The pair that comes first in the vocabulary's merges is merged, until there is none. In long words
the symbols are linked to their neighbours, and a priority queue holds the pairs, by rank and then by
position. Merging a pair leaves queue entries behind that name a symbol which has changed since, and
these are skipped when they come up. Decoding joins the bytes of the ids.

Ids are stored as binary: little-endian unsigned 32-bit integers, as packed training files hold
them.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.workers import each

#: The split pattern of byte-level vocabularies: contractions, words, numbers, signs, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def narrow_pattern() -> re.Pattern[str]:
    """:data:`PATTERN` for texts without characters beyond U+FFFF, in a form that is found about twice as fast."""
    narrow = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, blanks = (
        "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs(narrow, kind))
        for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
                      f"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


def runs(characters: str, kind: str) -> Iterator[str]:
    """Characters of a kind that follow one another in Unicode."""
    for found in regex.findall(f"{kind}+", characters):
        if ord(found[-1]) - ord(found[0]) == len(found) - 1:
            yield found
        else:  # around the surrogates, which no text has
            yield from found


NARROW = narrow_pattern()
WIDE = re.compile("[\U00010000-\U0010ffff]")

#: Words whose ids a task remembers, those met last. Results don't depend on it.
REMEMBERED = 1 << 18

LONG = 48  # bytes from which a word's pairs are queued instead of looked through for each merge
NEVER = 1 << 62  # comes after all merges


def byte_names() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable Latin-1 characters for
    themselves, and characters from 256 on for the rest."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Known(dict[str, bytes]):
    """The packed ids of words, made when a word is looked up. When half of the room is taken, its words become the
    earlier half, from which those that are met again return."""

    def __init__(self, merge: Callable[[bytes], list[int]]) -> None:
        self.merge = merge
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            earlier = dict(self)
            self.clear()
            self.earlier = earlier
        found = self[word] = self.earlier.get(word) or packed(self.merge(word.encode()))
        return found

    def clear(self) -> None:
        super().clear()
        self.earlier = {}


class Tokenizer:
    def __init__(self, vocabulary: str) -> None:
        """vocabulary: the text of a ``tokenizers`` JSON file with a byte-level BPE model."""
        file = json.loads(vocabulary)
        names = byte_names()
        ids = file["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.bytes_of = {i: bytes(names[c] for c in name) for name, i in ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        self.single = [ids[c] for c, _ in sorted(names.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        #: By first and second symbol: the merge's rank, and in the lower 32 bits the new symbol.
        self.merges: list[dict[int, int]] = [{}] * (max(ids.values()) + 1)
        for rank, (a, b) in enumerate(pairs):
            self.merges[ids[a]] = self.merges[ids[a]] or {}
            self.merges[ids[a]][ids[b]] = rank << 32 | ids[a + b]
        byte_of = {i: b for b, i in enumerate(self.single)}
        self.first = {(byte_of[a], byte_of[b]): found for a in byte_of for b, found in self.merges[a].items() if b in byte_of}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.known = Known(self.merge)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols, merges = [self.single[b] for b in word], self.merges
        if len(word) >= LONG:
            return self._merge_queued(symbols)
        found = [*map(self.first.get, zip(word, word[1:]), repeat(NEVER)), NEVER]
        while (best := min(found)) < NEVER:
            at = found.index(best)
            new = symbols[at] = best & 0xFFFFFFFF
            del symbols[at + 1], found[at]
            if at:
                found[at - 1] = merges[symbols[at - 1]].get(new, NEVER)
            if at + 1 < len(symbols):
                found[at] = merges[new].get(symbols[at + 1], NEVER)
        return symbols

    def _merge_queued(self, symbols: list[int]) -> list[int]:
        merges, end = self.merges, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(found, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (found := merges[a].get(b))]
        heapq.heapify(queue)
        while queue:
            best, left, first, second = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != first or right == end or symbols[right] != second:
                continue  # stale: one of the two has been merged since
            new = best & 0xFFFFFFFF
            symbols[left], symbols[right] = new, -1
            right = after[left] = after[right]
            if right < end:
                before[right] = left
                if found := merges[new].get(symbols[right]):
                    heapq.heappush(queue, (found, left, new, symbols[right]))
            if (earlier := before[left]) >= 0 and (found := merges[symbols[earlier]].get(new)):
                heapq.heappush(queue, (found, earlier, symbols[earlier], new))
        return [s for s in symbols if s >= 0]

    def _pieces(self, text: str) -> Iterator[bytes]:
        pattern = PATTERN if WIDE.search(text) else NARROW
        return map(self.known.__getitem__, pattern.findall(text))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none. Added tokens found in it get their own id."""
        text, done, at = text or "", [], 0
        for mark in self.marks.finditer(text):
            done += [*self._pieces(text[at:mark.start()]), packed([self.added[mark[0]]])]
            at = mark.end()
        return b"".join([*done, *self._pieces(text[at:] if at else text)])

    def decode(self, ids: bytes | None) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, numbers)).decode(errors="replace")


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer(vocabulary)


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the binary column ``ids``. Null and empty texts give empty ids; an existing column of
    the name is replaced. The vocabulary, a few megabytes, is read once and sent to the executors."""
    with open(vocabulary_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(sent.value)
        tokenizer.known.clear()  # of a task that ended early
        yield from each(lambda texts: pd.Series([tokenizer.encode(t) for t in texts], dtype=object), batches,
                        tokenizer.known.clear)

    return docs.withColumn(ids, F.pandas_udf(encode, "binary")(text))


def decode_ids(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the string column ``text``; null ids give an empty one."""
    with open(vocabulary_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(sent.value)
        yield from each(lambda column: pd.Series([tokenizer.decode(i) for i in column], dtype=object), batches)

    return docs.withColumn(text, F.pandas_udf(decode, "string")(ids))
