"""Text encoders. Every embedding job takes one, so models can be swapped independently."""

import hashlib
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarsync.functions.matrices import group_indices_by_value, normalize_rows
from cellarsync.schemas import VECTOR_WIDTH

EncodeFn = Callable[[list[str]], np.ndarray]

# Lower-cases ASCII letters, keeps digits and turns every other byte into a space.
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if chr(byte) in string.ascii_letters + string.digits else ord(" ")
    for byte in range(256)
).lower()

_TOKEN_CACHE_SIZE = 100_000

# Tokens use many times the memory of their text, so tokenize about this many characters at a time.
_CHARS_PER_CHUNK = 1 << 17


class Encoder(ABC):
    """A lightweight, picklable model specification."""

    # Saved with an index, so that vectors from different models are never mixed.
    name: str
    # Maximum number of texts per model call.
    batch_size: int
    # Whether encoding is slow enough to justify repartitioning across all cores first.
    is_costly = False

    @abstractmethod
    def load(self) -> EncodeFn:
        """Return a function that encodes texts as a matrix, one row each. Called once per task."""


@dataclass(frozen=True)
class HashedEncoder(Encoder):
    """A deterministic bag-of-words encoder using signed feature hashing. Needs no model files.

    Tokens are lower-cased runs of ASCII letters and digits. The first eight hex digits of a token's
    MD5 determine its bucket, and the ninth its sign. The summed vector is L2-normalized.
    """

    name: str = "hashed-words"
    batch_size: int = 2048

    def load(self) -> EncodeFn:
        return partial(_hash_texts, lru_cache(_TOKEN_CACHE_SIZE)(_hash_token))


def _hash_texts(
    slot_of: Callable[[str], tuple[int, int]], texts: list[str]
) -> np.ndarray:
    vectors = np.empty((len(texts), VECTOR_WIDTH))
    end_offsets = np.cumsum([len(text) for text in texts])
    for indices in group_indices_by_value(end_offsets // _CHARS_PER_CHUNK).values():
        vectors[indices] = _hash_chunk(slot_of, [texts[i] for i in indices])
    return vectors


def _hash_chunk(
    slot_of: Callable[[str], tuple[int, int]], texts: list[str]
) -> np.ndarray:
    cleaned = pa.array(
        [text.encode().translate(_TOKEN_TRANSLATION_TABLE) for text in texts],
        pa.string(),
    )
    token_lists = pc.ascii_split_whitespace(cleaned)
    tokens = token_lists.flatten().dictionary_encode()
    slots = np.array([slot_of(token) for token in tokens.dictionary.to_pylist()])
    buckets, signs = slots.T.take(tokens.indices.to_numpy(), axis=1)
    flat_indices = (
        pc.list_parent_indices(token_lists).to_numpy() * VECTOR_WIDTH + buckets
    )
    sums = np.bincount(flat_indices, weights=signs, minlength=len(texts) * VECTOR_WIDTH)
    return normalize_rows(sums.reshape(-1, VECTOR_WIDTH))


def _hash_token(token: str) -> tuple[int, int]:
    """Return a token's bucket and sign. Empty tokens left by splitting get zero weight."""
    if not token:
        return 0, 0
    digest = hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()
    return int(digest[:8], 16) % VECTOR_WIDTH, 1 if digest[8] < "8" else -1


DEFAULT_ENCODER = HashedEncoder()
