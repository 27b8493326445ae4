"""Score text quality with a factorisation machine.

The model uses hashed words, structural statistics, metadata and their pairwise interactions. It is
trained on a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, lit, pmod, xxhash64

from cellarsync.llm.factorisation_machine import FactorisationMachine, SparseRows
from cellarsync.llm.rows import document_id, sample_by_hash
from cellarsync.llm.text_statistics import count_structure
from cellarsync.llm.words import (
    Words,
    group_into_lists,
    split_text_batches,
    slice_texts,
)
from cellarsync.operators.keyed import latest_per_key

ACCEPTANCE_THRESHOLD = 0.7

# Structural features: the square roots of these ratios, then a bias term and three length features.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 14
_METADATA_OFFSET = len(_RATIO_FEATURES) + 4
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS

# Hashed features far outnumber the labels, so they are regularised more than structural features.
_STRUCTURE_PENALTY = 5e-4
_HASHED_PENALTY = 5e-3

_BATCH_ROWS = 128
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the SQL expressions for its categorical features."""

    machine: FactorisationMachine
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_labelled_rows: int = 10_000,
        rank: int = 8,
    ) -> "QualityClassifier":
        """Train on `documents` (doc_id, text) and `labels` (doc_id, quality: 0 or 1).

        Uses at most `max_labelled_rows` documents, sampled by id hash. Null ids and labels are
        ignored. Multiple labels for an id are averaged, and documents are deduplicated by id. If
        there are no labelled documents, every score is 0.5.
        """
        valid_labels = labels.select(document_id(), "quality").dropna()
        mean_labels = (
            valid_labels.join(documents.select(document_id()), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        sampled_labels = sample_by_hash(mean_labels, max_labelled_rows, "doc_id")
        examples = (
            documents.select(
                document_id(), "text", _hash_metadata(metadata).alias("categories")
            )
            .join(broadcast(sampled_labels), "doc_id")
            .withColumn("draw", xxhash64("doc_id"))
            .mapInArrow(
                _featurize_batches,
                "draw long, label double, features array<int>, x array<float>",
            )
        )
        model = _fit_model(latest_per_key(examples, ["draw"], ["features", "x"]), rank)
        return cls(model, tuple(metadata))

    def scored(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column between 0 and 1, replacing any existing column of that name.

        Null text is scored as empty, and null metadata is its own category. Texts are never
        truncated, identical rows get the same score, and empty input returns no rows.
        """
        return documents.withColumn("score", self._score())

    def accepted(
        self, documents: DataFrame, min_score: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged."""
        return documents.filter(self._score() >= min_score)

    def _score(self) -> Column:
        model = self.machine

        @arrow_udf("double")
        def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, categories in batches:
                for rows in slice_texts(texts):
                    yield pa.array(
                        model.probabilities(
                            _extract_features(texts[rows], categories[rows])
                        )
                    )

        return score("text", _hash_metadata(self.metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    return array(*(pmod(hashed, _METADATA_BUCKETS) for hashed in hashes)).cast(
        "array<long>"
    )


def _extract_features(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    words = Words.of(texts)
    dense_features = _structural_features(count_structure(texts, words))
    category_rows = pc.list_parent_indices(categories).to_numpy()
    category_features = _METADATA_OFFSET + categories.flatten().to_numpy()
    feature_blocks = (
        (*np.indices(dense_features.shape).reshape(2, -1), dense_features.ravel()),
        (category_rows, category_features, np.ones(len(category_rows))),
        _bag_of_words(words.lowered()),
    )
    return SparseRows(*map(np.concatenate, zip(*feature_blocks)), len(texts))


def _structural_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build one feature row per text, scaled so prose and low-quality text are about a unit apart."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    ratio_features = [3 * np.sqrt(ratio(*names)) for names in _RATIO_FEATURES]
    length_features = [
        np.log1p(counts["n_words"]) / 8,
        np.log1p(ratio("n_words", "n_lines")) / 4,
        np.log1p(ratio("word_chars", "n_words")),
    ]
    return np.column_stack(
        [*ratio_features, np.ones_like(ratio_features[0]), *length_features]
    )


def _bag_of_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square roots of hashed term frequencies, giving unit L2 norm at any text length."""
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    flat_indices, counts = np.unique(
        words.owners * _WORD_BUCKETS + buckets, return_counts=True
    )
    row_indices, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    return (
        row_indices,
        _WORD_OFFSET + buckets,
        np.sqrt(counts / np.diff(words.bounds)[row_indices]),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sparse_rows = _extract_features(batch["text"], batch["categories"])
        order = np.argsort(sparse_rows.rows, kind="stable")
        row_indices = sparse_rows.rows[order]
        features = group_into_lists(
            sparse_rows.features[order].astype(np.int32), row_indices, len(batch)
        )
        values = group_into_lists(
            sparse_rows.values[order].astype(np.float32), row_indices, len(batch)
        )
        columns = {"draw": batch["draw"], "label": batch["label"]}
        yield pa.record_batch(columns | {"features": features, "x": values})


def _fit_model(examples: DataFrame, rank: int) -> FactorisationMachine:
    penalties = np.full(_WORD_OFFSET + _WORD_BUCKETS, _HASHED_PENALTY)
    penalties[:_METADATA_OFFSET] = _STRUCTURE_PENALTY
    batches = (
        examples.toArrow().sort_by("draw").combine_chunks().to_batches(_BATCH_ROWS)
    )
    training_batches = [_to_labelled_rows(batch) for batch in batches if len(batch)]
    return FactorisationMachine.fit(training_batches, penalties, rank, _TRAINING_STEPS)


def _to_labelled_rows(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    row_indices = pc.list_parent_indices(batch["x"]).to_numpy()
    features, values = (batch[name].flatten().to_numpy() for name in ("features", "x"))
    return (
        SparseRows(row_indices, features, values, len(batch)),
        batch["label"].to_numpy(),
    )
