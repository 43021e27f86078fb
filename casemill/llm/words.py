"""Vectorized word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

# Multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Unicode has letters, digits and symbols only in its first four planes.
_SCRIPT_PLANES_END = 0x40000

# Maps a word character to its symbol, or a word separator to 0.
CharacterEncoder = Callable[[str], int]


def letters_and_digits(character: str) -> int:
    """Encode letters, marks and digits as lowercase code points, and everything else as 0 (the default encoder)."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so that every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad texts with spaces; return the code points, and the start offsets followed by the total length."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), np.cumsum(
        [1, *[len(text) + 1 for text in texts]]
    )


@cache
def symbol_table(alphabet: CharacterEncoder) -> np.ndarray:
    """Build a lookup table from every code point to its symbol in `alphabet`."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_SCRIPT_PLANES_END] = [
        alphabet(chr(code)) for code in range(_SCRIPT_PLANES_END)
    ]
    return table


def hash_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and end of every run of non-zero symbols. The first and last symbols must be 0."""
    is_nonzero = symbols != 0
    boundaries = np.flatnonzero(is_nonzero[1:] != is_nonzero[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Compute polynomial hash terms over the whole array, then rescale each run so its hash is position-independent.
    powers = np.cumprod(np.full(len(symbols), GOLDEN_GAMMA, np.uint64))
    sums = np.add.reduceat(powers * symbols, starts)
    return (
        mix64(sums * powers[-starts] * pow(GOLDEN_GAMMA, -len(symbols), 1 << 64)),
        starts,
        ends,
    )


@dataclass(frozen=True)
class Words:
    """The hashed words of a batch of texts, in order. Text `i` spans the slice `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are character offsets within each word's source text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], alphabet: CharacterEncoder = letters_and_digits
    ) -> "Words":
        """Tokenize the texts, splitting on characters that `alphabet` maps to 0."""
        codes, text_starts = code_points(texts)
        hashes, starts, ends = hash_runs(symbol_table(alphabet).take(codes))
        bounds = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(hashes, bounds, starts - base_offsets, ends - base_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return start positions and hashes of the n-grams or skip-grams at ascending `offsets` within each text."""
        n_windows = max(len(self.hashes) - offsets[-1], 0)
        gram_hashes = np.zeros(n_windows, np.uint64)
        for offset in offsets:
            gram_hashes += self.hashes[offset : offset + n_windows] * pow(
                GOLDEN_GAMMA, offset + 1, 1 << 64
            )
        positions = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[offsets[-1] :]
        )
        return positions, mix64(gram_hashes[positions])

    def around(
        self,
        values: np.ndarray,
        positions: np.ndarray,
        offsets: Sequence[int],
        pad_value: int,
    ) -> np.ndarray:
        """Gather per-word `values` at `offsets` from each position, using `pad_value` outside that position's text."""
        text_ids = self.text_of[positions, None]
        indices = positions[:, None] + np.asarray(offsets)
        in_bounds = (indices >= self.bounds[text_ids]) & (
            indices < self.bounds[text_ids + 1]
        )
        return np.where(in_bounds, values.take(indices, mode="clip"), pad_value)
