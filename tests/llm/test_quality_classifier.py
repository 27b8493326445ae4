import zlib
from itertools import combinations

import numpy as np
import pytest

from cellarsync.llm import queries
from cellarsync.llm.factorisation_machine import FactorisationMachine, SparseRows
from cellarsync.llm.quality_classifier import QualityClassifier
from cellarsync.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_document,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
RNG = np.random.default_rng(0)
DENSE = RNG.standard_normal((5, 6)) * (RNG.random((5, 6)) < 0.7)
SPARSE = SparseRows(*np.nonzero(DENSE), DENSE[np.nonzero(DENSE)], len(DENSE))
PARAMETERS = RNG.standard_normal((4, 6)) / 2


def make_factorisation_machine(parameters: np.ndarray) -> FactorisationMachine:
    return FactorisationMachine(parameters[0], parameters[1:])


def test_linear_time_score_matches_pairwise_sum():
    weights, factors = PARAMETERS[0], PARAMETERS[1:].T
    pairs = list(combinations(range(6), 2))
    expected = [
        weights @ x + sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs)
        for x in DENSE
    ]
    assert make_factorisation_machine(PARAMETERS).log_odds(SPARSE) == pytest.approx(
        expected
    )


def test_log_loss_gradient_matches_finite_differences():
    labels = np.array([0, 1, 1, 0, 1])

    def log_loss(parameters: np.ndarray) -> float:
        logits = make_factorisation_machine(parameters).log_odds(SPARSE)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    deltas = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    expected = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-6
        for delta in deltas
    ]
    gradient = make_factorisation_machine(PARAMETERS).gradient(SPARSE, labels)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-7)


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    scores_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    rows = scores_df.collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_learns_word_and_metadata_interactions(spark):
    cases = [(n, ("plum", "lime")[n % 2], ("en", "fr")[n // 2 % 2]) for n in range(40)]
    labels = {n: int((word == "plum") == (lang == "en")) for n, word, lang in cases}
    corpus = documents(spark, [make_document(*case) for case in cases])
    classifier = QualityClassifier.fit(
        corpus, create_small_df(spark, labels.items(), LABEL_SCHEMA), ["lang"]
    )
    assert {
        row.doc_id: round(row.score) for row in classifier.scored(corpus).collect()
    } == labels


def test_excludes_held_out_labels_from_training(spark):
    corpus = documents(spark, [make_document(n, generate_text(n)) for n in range(40)])
    held_out = [(n, 1) for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    classifier = queries.fit_quality_classifier(
        corpus, create_small_df(spark, held_out, LABEL_SCHEMA)
    )
    assert held_out and {row.score for row in classifier.scored(corpus).collect()} == {
        0.5
    }


def test_scores_edge_case_rows_and_preserves_input_columns(spark):
    corpus = edge_case_documents(spark)
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 1),
        (6, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (8, None),
        (None, 1),
    ]
    classifier = QualityClassifier.fit(
        corpus, create_small_df(spark, labels, LABEL_SCHEMA), ["lang"]
    )
    scored = classifier.scored(corpus).collect()
    assert to_multiset(row[:-1] for row in scored) == to_multiset(corpus) and len(
        scored
    ) == len(EDGE_CASE_ROWS)
    scores = {row.doc_id: row.score for row in scored}
    assert scores[1] == scores[2] == scores[3] < 0.3 and scores[4] > 0.7
    assert to_multiset(classifier.accepted(corpus)) == to_multiset(
        row[:-1] for row in scored if row.score >= 0.7
    )


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert classifier.scored(empty_df).collect() == []
