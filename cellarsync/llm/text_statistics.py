"""Structural text statistics: word, line, character class and repetition counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cellarsync.llm.words import Words, slice_texts

REPEAT_WINDOW = 5

# Character classes to count, keyed by output field name.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.,;:!?]",
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def text_counts(text: Column) -> Column:
    """Return a struct of all `COUNTS` for the full text. All counts are 0 for a null text."""

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                counts = count_structure(texts[row_slice], Words.of(texts[row_slice]))
                yield pa.StructArray.from_arrays(
                    [counts[name] for name in COUNTS], COUNTS
                )

    return compute_counts(text)


def count_structure(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for each text.

    Only lines containing a word are counted; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text.
    """
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    char_counts = {
        name: words.totals(pc.count_substring_regex(words.vocabulary, pattern))
        for name, pattern in CHARACTER_CLASSES.items()
    }
    return char_counts | {
        "n_words": np.diff(words.bounds),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_distinct_words": _count_distinct_words(words),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": np.diff(lines.bounds),
        "n_dup_lines": np.diff(lines.bounds) - _count_distinct_words(lines),
    }


def _count_distinct_words(words: Words) -> np.ndarray:
    text_word_keys = np.sort(words.owners << 32 | words.codes)
    return np.bincount(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0] >> 32,
        minlength=words.n_texts,
    )


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(range(REPEAT_WINDOW))
    text_ngram_keys = hashes + words.owners[starts].astype(np.uint64)
    _, ngram_ids, occurrences = np.unique(
        text_ngram_keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[occurrences[ngram_ids] > 1]
    covered = np.zeros(len(words.owners), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owners[covered], minlength=words.n_texts)
