import numpy as np
import pytest

from cellarsync.llm import queries, robust_covariance
from cellarsync.llm.quality_rules import REPORTED_COUNTS, apply_quality_rules
from cellarsync.llm.robust_covariance import (
    RobustEstimates,
    chi_square_cdf,
    chi_square_quantile,
)
from cellarsync.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_document,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_words import reference_counts
from tests.support import read_rows


def expected_base_columns(doc_id, text) -> tuple:
    counts = reference_counts(text)
    base_failed = (
        counts["n_words"] < 10
        or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )
    return doc_id, *(counts[name] for name in REPORTED_COUNTS), base_failed


def test_chi_square_matches_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


@pytest.mark.parametrize(
    "broadcast_limit", [0, robust_covariance.MAX_BROADCAST_COHORTS]
)
def test_estimates_are_robust_to_20_percent_outliers(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_COHORTS", broadcast_limit)
    points = np.random.default_rng(0).multivariate_normal(
        [3, -1], [[1, 0.9], [0.9, 1]], 3000
    )
    points[:600] += [2.5, -2.5]
    rows = [(1, point) for point in points.tolist()] + [(2, [0.0, 0.0])]
    points_df = create_small_df(spark, rows, "cohort bigint, x array<double>")
    estimates = RobustEstimates.fit(points_df, [1e-6, 1e-6], tolerance=1e-3)

    inliers = points[600:]
    for _ in range(20):
        mean = inliers.mean(axis=0)
        covariance = np.cov(inliers.T, bias=True)
        squared_distances = np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )
        inliers = points[np.argsort(squared_distances)[:2250]]
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    distance_by_point = {
        tuple(row.x): row.d
        for row in estimates.with_distance(points_df, "cohort", "d").collect()
    }
    distances = [distance_by_point[tuple(point)] for point in points.tolist()]
    assert distances == pytest.approx(
        np.sqrt(squared_distances / consistency_factor), rel=0.02, abs=0.02
    )
    assert distance_by_point[0.0, 0.0] is None and np.median(distances[:600]) > 5


def test_sample_corpus_filtering_matches_quality_labels(spark, sample_dir):
    rows = queries.outlier_verdicts(spark, sample_dir).collect()
    corpus = read_rows(sample_dir, "documents")
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        expected_base_columns(r["doc_id"], r["text"]) for r in corpus
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    for label in (0, 1):
        eligible_rows = [
            row
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in eligible_rows]) >= 0.95


def test_detects_outliers_per_source_without_bias_from_duplicates(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 50 + seed % 90).replace(" ", " | ")

    rows = [
        make_document(n, generate_text(n, 50 + n), source="stories") for n in range(60)
    ]
    rows += [
        make_document(n, make_tabular_text(n), source=None) for n in range(100, 160)
    ]
    rows += [
        make_document(n, generate_text(n, 50 + n % 90), source=f"small {n}")
        for n in range(200, 400)
    ]
    outliers = [make_document(-1, make_tabular_text(1), source="stories")] * 200 + [
        make_document(-2, generate_text(2), source=None),
        make_document(-3, make_tabular_text(3), source="small"),
    ]
    result_df = apply_quality_rules(documents(spark, rows + outliers))
    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == {
        -1,
        -2,
        -3,
    }


def test_applies_only_base_rule_to_undersized_edge_case_corpus(spark):
    expected = [
        expected_base_columns(doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    result_df = apply_quality_rules(edge_case_documents(spark))
    assert to_multiset(result_df) == to_multiset(
        (*row, not row[-1], None) for row in expected
    )


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
