"""Vectorised tokenisation and hashing of text batches, avoiding Python loops over characters or words."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine unsigned arrays element-wise into well-mixed 64-bit hashes."""
    combined = np.uint64(_BASE)
    for part in parts:
        combined = np.atleast_1d(combined ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        combined ^= combined >> np.uint64(31)
    return combined


class RollingHash:
    """Karp-Rabin rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shift_back = np.full(len(values) + 1, _BASE_INVERSE, np.uint64).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return (self._sums[ends] - self._sums[starts]) * self._shift_back[starts]


class Characters:
    """Concatenated code points of a batch of texts, with a newline before and after each text."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.alphabet = np.flatnonzero(np.bincount(self.codes))

    def translate(
        self, map_fn: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character through ``map_fn``, calling it once per distinct character."""
        lookup = np.zeros(self.alphabet[-1] + 1, dtype)
        lookup[self.alphabet] = [map_fn(chr(code)) for code in self.alphabet]
        return lookup.take(self.codes)


class Words:
    """Word tokens (runs of letters, marks and digits) in a batch of texts, hashed case-insensitively.

    ``starts`` and ``ends`` are offsets into ``characters``. The words of text ``i`` have indices
    ``first[i]`` to ``first[i + 1]`` (exclusive), and ``owner`` holds each word's text index.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = Characters(texts)
        normalized = self.characters.translate(_normalize_word_character)
        boundaries = np.flatnonzero(np.diff(normalized != 0)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.characters.text_starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._slices = RollingHash(normalized)
        self.hashes = combine_hashes(self._slices.of(self.starts, self.ends))

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return combine_hashes(
            self._slices.of(self.starts, np.minimum(self.ends, self.starts + length))
        )

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' start and end offsets, in code points relative to their texts."""
        text_offsets = self.characters.text_starts[self.owner[indices]]
        return self.starts[indices] - text_offsets, self.ends[indices] - text_offsets

    def neighbours(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at a relative ``offset`` from each word (lead/lag), or 0 outside its text."""
        shifted = np.roll(values, -offset)
        shifted[np.roll(self.owner, -offset) != self.owner] = 0
        shifted[slice(-offset, None) if offset > 0 else slice(-offset)] = 0
        return shifted


def _normalize_word_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )
