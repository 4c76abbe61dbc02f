"""Word shingles and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash uses only two: the
first permutes the set, and the second, shifted circularly by ``k``, gives coordinate ``k``. All
shifts of an element are contiguous in the second permutation, so a shingle costs one sequential
read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_UNIVERSE_BITS = 22
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute signatures of length ``bands * rows`` over shingles of ``shingle_words`` words.

    Two sets with Jaccard similarity ``s`` share no band with probability
    ``(1 - s**rows) ** bands``. With the defaults, this false negative rate is 1e-8 at 0.85 and 1e-5
    at 0.8.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 7
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles.

        A text with fewer than ``shingle_words`` words yields one shingle; a blank text yields none.
        """
        words = _words(text)
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _words(text)), np.uint64)
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            hashes = _extend_hashes(hashes, word_hashes[shift : shift + len(hashes)])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation and a sliding-window view of the second one's circular shifts."""
        rng = np.random.default_rng(self.seed)
        n_shifts = self.bands * self.rows
        size = 2**_UNIVERSE_BITS
        first, second = (
            np.arange(size + pad, dtype=np.uint32) for pad in (0, n_shifts - 1)
        )
        rng.shuffle(first)
        rng.shuffle(second[:size])
        second[size:] = second[: n_shifts - 1]
        return first, sliding_window_view(second, n_shifts)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set of shingle hashes.

        Coordinate ``k`` is the minimum of ``second[first[x] + k]`` over all elements ``x``.
        """
        first, shifted_second = self._permutations
        indices = first[hashes >> (64 - _UNIVERSE_BITS)]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        minima = [
            shifted_second[indices[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key per band, hashed from its number and coordinates."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for coordinates in self.signature(hashes).reshape(self.bands, self.rows).T:
            keys = _extend_hashes(keys, coordinates)
        return keys.view(np.int64)


def _extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value to it."""
    return (hashes ^ (hashes >> 29)) * _ODD_MULTIPLIER + values


def _words(text: bytes) -> list[bytes]:
    """Lowercase and tokenize. On bytes, only A-Z and ASCII whitespace are recognized."""
    return text.lower().split()
