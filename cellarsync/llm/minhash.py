"""Shingling, MinHash signatures, and task-local pruning and verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from cellarsync.llm.words import Words, slice_texts

# Chunk sizes for exact intersection counts: shingles per bit set, and 64-bit words per chunk.
_SHINGLES_PER_BIT_SET = 1 << 15
_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class BayesianMinHash:
    """MinHash LSH candidate generation with Bayesian pruning.

    Two texts match if their shingle sets (`shingle_words` consecutive lowercase words) have a
    Jaccard similarity of at least `threshold`. A pair is a candidate if its signatures collide in
    any of `bands` bands of `band_width` values. Signatures are then compared `step` values at a
    time, and the pair is pruned once its posterior probability of reaching the threshold falls
    below `tolerance` (Satuluri and Parthasarathy, 2012). With the defaults, the false negative
    rate is about 1 in 100,000 exactly at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted 64-bit shingle hashes per text. Texts too short to shingle get one hash."""
        words = Words.of(texts).lowered()
        starts, hashes = words.windows(range(self.shingle_words))
        shingles_by_text = np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
        words_by_text = np.split(words.hashes, words.bounds[1:-1])
        return [
            (
                _sorted_unique(shingles)
                if len(shingles)
                else np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
            )
            for shingles, word_hashes in zip(shingles_by_text, words_by_text)
        ]

    def shingle_sets_in_runs(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Compute `shingle_sets` in batches, for inputs too large to tokenize at once."""
        texts = texts.combine_chunks()
        return [
            shingles
            for rows in slice_texts(texts)
            for shingles in self.shingle_sets(texts[rows])
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures with one byte per value. Collisions only delay pruning."""
        shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in self._multipliers
        ]
        return np.column_stack(min_hashes).astype(np.uint8)

    def meet_first_in(
        self,
        bands: np.ndarray,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that were found in their first colliding band."""
        is_first = np.ones(len(left), bool)
        pending = np.arange(len(left))
        for band in range(self.bands):
            pending = pending[is_first[pending] & (bands[pending] > band)]
            values = signatures[
                :, band * self.band_width : (band + 1) * self.band_width
            ]
            keys = np.ascontiguousarray(values).view(f"S{self.band_width}").ravel()
            is_first[pending] = keys[left[pending]] != keys[right[pending]]
        return is_first

    def surviving(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs and return the row indices of those that pass every step."""
        matches = np.zeros(len(left), np.int64)
        for start, min_matches in self.matches_needed.items():
            values = np.ascontiguousarray(signatures[:, start : start + self.step])
            matches += (values.take(left, 0) == values.take(right, 0)).sum(
                axis=1, dtype=np.int16
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Map each step's start offset to the minimum cumulative matches needed to avoid pruning.

        Under a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t equals the Binomial(n + 1, t) CDF at m.
        """
        min_matches = {}
        signature_length = self.bands * self.band_width
        t = self.threshold
        for start in range(0, signature_length, self.step):
            n = min(start + self.step, signature_length)
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[start] = sum(cdf < self.tolerance for cdf in accumulate(pmf))
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.bands * self.band_width)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )


@dataclass(frozen=True)
class Overlaps:
    """Shingle set `sizes` plus an inverted index of the shingles that occur in multiple sets.

    Shared shingles get dense ids: set `owners[i]` contains shingle `numbers[i]`, sorted by that id.
    """

    sizes: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, shingle_sets: list[np.ndarray]) -> "Overlaps":
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        is_first = _run_start_mask(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        set_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[
            order[is_shared]
        ]
        return cls(
            sizes, set_indices, np.cumsum(is_first[is_shared], dtype=np.int32) - 1
        )

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of sets."""
        n_shared = np.zeros(len(left), np.int64)
        for bits in self._bit_sets():
            chunk_size = _WORDS_PER_CHUNK // bits.shape[1]
            for start in range(0, len(left), chunk_size):
                chunk = slice(start, start + chunk_size)
                intersection = bits.take(left[chunk], 0) & bits.take(right[chunk], 0)
                n_shared[chunk] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        return n_shared / (self.sizes[left] + self.sizes[right] - n_shared)

    def _bit_sets(self) -> Iterator[np.ndarray]:
        for start in range(0, self.numbers.max(initial=-1) + 1, _SHINGLES_PER_BIT_SET):
            chunk = slice(
                *np.searchsorted(self.numbers, [start, start + _SHINGLES_PER_BIT_SET])
            )
            byte_indices, bit_indices = np.divmod(self.numbers[chunk] - start, 8)
            bits = np.zeros((len(self.sizes), byte_indices[-1] // 8 * 8 + 8), np.uint8)
            np.bitwise_or.at(
                bits,
                (self.owners[chunk], byte_indices),
                (1 << bit_indices).astype(np.uint8),
            )
            yield bits.view(np.uint64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
