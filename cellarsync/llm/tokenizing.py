"""Tokenize text into token IDs on the executors."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellarsync.llm.words import Words, slice_texts

# Token IDs are serialized to binary with this dtype when passed between jobs.
ID_TYPE = np.dtype("<u4")

# Maximum size of each worker's cache of words and their token IDs.
MAX_KNOWN_BYTES = 24 << 20

# Larger slices have a lower proportion of distinct words to encode.
_SLICE_BYTES = 8 << 20

# A plain word consists of these letters, optionally followed by these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = '!"#$%&)*,.:;?'
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_MARKS}]*)$"

_PROBE = " ".join(
    [" It's  2,\tthree\r\nor\v4\fwords...", _LETTERS + _MARKS, *_LETTERS]
    + [f"Word{mark}" for mark in _MARKS]
)

_NOTHING = pa.scalar(b"", pa.large_binary())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each full text as token IDs, without special tokens, and appends `end_id`.

    Some tokenizers ignore case, drop whitespace and split letters from punctuation, so a word's
    token IDs do not depend on its context. If a probe text confirms this, `by_words` is set and
    only words missing from the worker's cache are tokenized, which is about ten times faster.
    """

    # The tokenizer and the word cache. Each worker reuses its own copy across tasks.
    shared: Broadcast
    end_id: int
    # Translation table from each plain letter to the normalized form the tokenizer's model sees.
    spelling: dict[int, str]
    by_words: bool = False

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int
    ) -> "DocumentEncoder":
        """Create an encoder from the `tokenizers` file at `path` on the driver."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], pa.large_binary()),
        }
        char_map = {
            ord(letter): _normalize_text(tokenizer, letter) for letter in _LETTERS
        }
        encoder = cls(
            spark.sparkContext.broadcast((tokenizer, cache)), end_id, char_map
        )
        probe = pa.array([_PROBE])
        return replace(
            encoder, by_words=encoder._by_words(probe) == encoder._whole(probe)
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's `doc_id` and the token IDs of its `text`, treating null as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._by_words if self.by_words else self._whole
        end_bytes = np.array([self.end_id], ID_TYPE).tobytes()
        for batch in batches:
            for row_slice in slice_texts(batch["text"], _SLICE_BYTES):
                texts = batch["text"][row_slice].cast(pa.string()).fill_null("")
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encode(texts)
                ):
                    yield doc_id, np.frombuffer(ids.as_py() + end_bytes, ID_TYPE)

    def _whole(self, texts: pa.Array) -> pa.Array:
        tokenizer, _ = self.shared.value
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return _serialize_ids(encode([text])[0].ids for text in texts.to_pylist())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        stems, punctuation = pc.extract_regex(words.vocabulary, _PLAIN_WORD).flatten()
        stems = pc.coalesce(pc.ascii_lower(stems), words.vocabulary)
        parts = pa.concat_arrays([stems, punctuation.fill_null("")]).dictionary_encode()
        ids = self._recalled(parts.dictionary).take(parts.indices)
        ids_per_word = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], _NOTHING
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            words.bounds, ids_per_word.take(words.codes)
        )
        return pc.binary_join(ids_per_text, _NOTHING)

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words, tokenizing and caching any misses.

        Misses that contain only letters are passed directly to the tokenizer's model.
        """
        tokenizer, cache = self.shared.value
        # This argument order makes Arrow build its hash table from the smaller side.
        word_indices = pc.index_in(cache["words"], words)
        positions = np.full(len(words), -1)
        positions[word_indices.drop_null()] = np.flatnonzero(word_indices.is_valid())
        is_alpha = np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"))
        alpha_misses, other_misses = (
            np.flatnonzero((positions < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        normalized = (
            " ".join(np.asarray(words.take(alpha_misses)))
            .translate(self.spelling)
            .split()
        )
        token_lists = map(tokenizer.model.tokenize, normalized)
        alpha_ids = _serialize_ids(
            [token.id for token in tokens] for tokens in token_lists
        )

        misses = np.concatenate([alpha_misses, other_misses])
        positions[misses] = len(cache["words"]) + np.arange(len(misses))
        all_words = pa.concat_arrays([cache["words"], words.take(misses)])
        all_ids = pa.concat_arrays(
            [cache["ids"], alpha_ids, self._whole(words.take(other_misses))]
        )
        # Evict the newest entries first, since common words are cached early.
        n_cached = len(all_words)
        while (
            n_cached
            and all_words[:n_cached].nbytes + all_ids[:n_cached].nbytes
            > MAX_KNOWN_BYTES
        ):
            n_cached = n_cached * 7 // 8
        cache.update(words=all_words[:n_cached], ids=all_ids[:n_cached])
        return all_ids.take(positions)


def _normalize_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _serialize_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Serialize each list of token IDs to one binary value."""
    ids, id_offsets = array("I"), [0]
    for id_list in id_lists:
        ids.extend(id_list)
        id_offsets.append(len(ids))
    byte_offsets = pa.py_buffer(np.array(id_offsets, np.int64) * ID_TYPE.itemsize)
    data = pa.py_buffer(np.array(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.large_binary(), len(id_offsets) - 1, [None, byte_offsets, data]
    )
