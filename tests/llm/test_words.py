import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarsync.llm.text_statistics import count_structure
from cellarsync.llm.words import Words, slice_by_weight
from tests.llm.support import split_on_whitespace

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "É", "#|", "7.", "\n", "\r\n", "\v", " ", "\x1c"]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join))


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
    }


@settings(database=None, deadline=None)
@given(TEXTS)
def test_structure_counts_match_reference(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    counts = count_structure(sliced, Words.of(sliced))
    for row_index, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: counts[name][row_index] for name in expected} == expected


def test_window_hash_depends_only_on_words_at_given_offsets():
    starts, hashes = Words.of(pa.array(["a x b", "c", "a y b", "b y a"])).windows(
        [0, 2]
    )
    assert starts.tolist() == [0, 4, 7]
    assert hashes[0] == hashes[1] != hashes[2]


@settings(database=None)
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_with_bounded_weight(weights):
    chunks = [
        weights[row_slice] for row_slice in slice_by_weight(np.array(weights), 10)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[1:]) <= 10 for chunk in chunks)
