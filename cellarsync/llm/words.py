"""Flat array representation of the words in a batch of texts, for use on the executors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at once. Bounds the size of intermediate arrays.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices whose total weight, excluding the first row, is at most `max_weight`."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // max_weight)) + 1
    )
    for start, stop in pairwise(sorted({0, *split_points.tolist(), len(weights)})):
        yield slice(start, stop)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly `target_bytes` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in reading order: `vocabulary[codes[i]]` is in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping blank strings."""
        encoded = word_lists.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            len(word_lists),
        )._not_blank()

    def lowered(self) -> "Words":
        return replace(self, vocabulary=pc.utf8_lower(self.vocabulary))

    def without_punctuation(self) -> "Words":
        """Strip non-alphanumeric characters and drop any words left empty."""
        stripped = pc.replace_substring_regex(self.vocabulary, r"[^\pL\pN]+", "")
        return replace(self, vocabulary=stripped)._not_blank()

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each text's words, followed by the end offset of the last text."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def windows(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window that fits within one text.

        A window contains the words at `offsets` from its start. Offsets must be ascending.
        """
        n_windows = max(0, len(self.owners) - offsets[-1])
        window_hashes = np.full(
            n_windows, xxhash.xxh3_64_intdigest(bytes(offsets)), np.uint64
        )
        for offset in offsets:
            window_hashes ^= self.hashes[offset : offset + n_windows]
            window_hashes *= _ODD_MULTIPLIER
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[offsets[-1] :])
        return starts, window_hashes[starts]

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values`, one per vocabulary entry, over the words of each text."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def _not_blank(self) -> "Words":
        lengths = pc.binary_length(pc.ascii_trim_whitespace(self.vocabulary)).to_numpy()
        if lengths.all():
            return self
        is_nonblank = lengths[self.codes] > 0
        return replace(
            self, codes=self.codes[is_nonblank], owners=self.owners[is_nonblank]
        )
