"""Hashes of words and of word windows, vectorised over many texts at a time.

A word is a maximal run of bytes other than space and ``\\x09-\\x0D``; since those
are ASCII, splitting UTF-8 bytes equals splitting the text.  Hashes have 64 bits,
depend on nothing but the words, and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 512
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LETTERS[32] = 0
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**1 .. base**n modulo 2**64; the table grows to the longest text seen."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        _POWERS[base] = np.cumprod(np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64))
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """The words of a whole text; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


@dataclass
class WordChunk:
    """The words of some whole texts in a row, each word followed by one space."""

    first: int  # place of the first text in the sequence that was cut into chunks
    data: np.ndarray  # bytes
    counts: np.ndarray  # words of each text

    @cached_property
    def offsets(self) -> np.ndarray:
        """Place of each text's first word in the chunk, and the number of all words."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to, counted from the chunk's first."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def starts(self) -> np.ndarray:
        """First byte of each word, and the end of the data."""
        return np.concatenate(([0], np.flatnonzero(self.data == 32) + 1))

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash per word."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[self.data] * _powers(_BASE, n), out=sums[1:])
        at = self.starts
        return mix((sums[at[1:]] - sums[at[:-1]]) * _powers(_INVERSE, n)[at[:-1]]) if n else sums[:0]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every ``size`` consecutive words of one text, and the place of the first of them."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, len(self.hashes)), out=sums[1:])
        found = mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, n))
        within = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1:])
        return found[within], within


def word_chunks(texts: Iterable[list[bytes]]) -> Iterator[WordChunk]:
    """Pack the words of texts into chunks of about ``CHUNK_BYTES`` and at most ``CHUNK_TEXTS`` texts.

    Texts are never split, so a long one has a chunk of its own size.
    """
    first, parts, counts, size = 0, [], [], 0
    for words in texts:
        counts.append(len(words))
        if words:
            parts += words
            size += sum(map(len, words))
        if size >= CHUNK_BYTES or len(counts) == CHUNK_TEXTS:
            yield _chunk(first, parts, counts)
            first, parts, counts, size = first + len(counts), [], [], 0
    if counts:
        yield _chunk(first, parts, counts)


def _chunk(first: int, parts: list[bytes], counts: list[int]) -> WordChunk:
    data = b" ".join(parts) + b" " if parts else b""
    return WordChunk(first, np.frombuffer(data, dtype=np.uint8), np.array(counts, dtype=np.int64))


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + size, minlength=n_words + 1)
    return np.cumsum(edges[:n_words]) > 0
