"""Reject documents whose text statistics are multivariate outliers within their cohort."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from cellarsync.llm.robust_covariance import RobustEstimates, chi_square_quantile
from cellarsync.llm.rows import document_id
from cellarsync.llm.text_statistics import text_counts
from cellarsync.session import checkpoint_df

# Reject texts that are too short or have more than 20% of their words in repeated passages.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Features, log- or sqrt-transformed to be roughly normal, mapped to their minimum scale.
# Most prose has no symbols or repeats, so the minimum scale alone sets the tolerance for those.
MIN_FEATURE_SCALES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    documents: DataFrame, tail_probability: float = 1e-4, min_cohort_size: int = 30
) -> DataFrame:
    """Return text counts and a `kept` flag for each row of `documents` (doc_id, text, lang, source).

    Rows with `base_failed` are rejected. The rest are grouped into cohorts by language and source,
    and kept unless their robust Mahalanobis `distance` is above the cutoff exceeded by only
    `tail_probability` of a normal population. Feature vectors are deduplicated before fitting, so
    duplicates cannot dominate the estimates. A cohort smaller than `min_cohort_size` falls back to
    its whole language; if that is also too small, the distance is null and the row is kept.

    Null or empty text has zero words, and a null language or source is its own group. Duplicate
    rows and null ids are evaluated like any other row. Other columns are ignored, and empty input
    returns no rows. Texts are read once, and are never truncated or shuffled.
    """
    doc_counts = documents.select(
        document_id(),
        _cohort_key("lang", "source").alias("peers"),
        _cohort_key("lang").alias("language"),
        text_counts(col("text")).alias("counts"),
    )
    rows = (
        checkpoint_df(doc_counts.select("doc_id", "peers", "language", "counts.*"))
        .withColumn("base_failed", expr(BASE_RULE))
        .withColumn(
            "x", when(~col("base_failed"), array(*map(expr, MIN_FEATURE_SCALES)))
        )
    )
    distinct_features = checkpoint_df(
        rows.filter("NOT base_failed").select("peers", "language", "x").distinct()
    )
    points = distinct_features.select(
        explode(array("peers", "language")).alias("cohort"), "x"
    )
    estimates = RobustEstimates.fit(
        points, list(MIN_FEATURE_SCALES.values()), min_points=min_cohort_size
    )

    rows = estimates.with_distance(rows, "peers", "from_peers")
    rows = estimates.with_distance(rows, "language", "from_language")
    distance = coalesce("from_peers", "from_language")
    max_distance = math.sqrt(
        chi_square_quantile(1 - tail_probability, len(MIN_FEATURE_SCALES))
    )
    is_kept = ~col("base_failed") & coalesce(distance <= max_distance, lit(True))
    return rows.select(
        "doc_id",
        *REPORTED_COUNTS,
        "base_failed",
        is_kept.alias("kept"),
        distance.alias("distance")
    )


def _cohort_key(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))
