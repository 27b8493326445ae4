"""Reconcile a stored index against its source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    expr,
    sha2,
    size,
    when,
)

from cellarsync.functions.vectors import is_usable, search_rejection_reason
from cellarsync.operators.embedding import filter_indexable, fill_missing_fields
from cellarsync.operators.keyed import (
    latest_per_key,
    prefilter_by_keys,
    never_broadcast,
    salted_join,
)
from cellarsync.schemas import FIELDS, KEY, WINE_COLUMNS

_FIELDS_STRUCT = f"struct({', '.join(FIELDS)})"


def build_expected_entries(versions: DataFrame) -> DataFrame:
    """Return the expected index entries for `versions`, without vectors."""
    return fill_missing_fields(filter_indexable(versions)).select(*WINE_COLUMNS)


def find_discrepancies(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return wines that are missing, orphaned, duplicated or stale in the index.

    The result is empty when the index is in sync.
    """
    expected = build_expected_entries(versions).selectExpr(
        KEY, "description", f"{_FIELDS_STRUCT} AS fields"
    )
    # any_value is safe because values are only compared for wines with exactly one entry.
    stored = entries.groupBy(KEY).agg(
        count("*").alias("n_entries"),
        any_value("description").alias("stored_description"),
        any_value(expr(_FIELDS_STRUCT)).alias("stored_fields"),
    )
    findings = expected.join(stored, KEY, "full").selectExpr(
        KEY,
        """CASE WHEN n_entries IS NULL THEN 'missing'
                WHEN description IS NULL THEN 'orphan'
                WHEN n_entries > 1 THEN 'duplicate'
                WHEN description != stored_description THEN 'wrong_text'
                WHEN fields != stored_fields THEN 'wrong_fields' END AS finding""",
        "coalesce(n_entries, 0) AS n_entries",
    )
    return findings.filter("finding IS NOT NULL")


def compare_row_counts(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare table and index row counts by country. Checks completeness, not text content."""
    table_counts = (
        build_expected_entries(versions)
        .groupBy("country")
        .agg(count("*").alias("table_rows"))
    )
    index_counts = entries.groupBy("country").agg(
        count("*").alias("index_rows"), count_distinct(KEY).alias("index_wines")
    )
    counts = table_counts.join(index_counts, "country", "full").fillna(0)
    return counts.withColumn("surplus", col("index_rows") - col("table_rows"))


def stale_entries(entries: DataFrame, snapshot: DataFrame, bookmark: str) -> DataFrame:
    """Return entries whose embedded text differs from the table, flagging those pending a sync."""
    current_hashes = snapshot.selectExpr(
        KEY, "commit_time AS current_commit", "sha2(description, 256) AS current_text"
    )
    stored_hashes = entries.selectExpr(
        "entry_id", KEY, "sha2(description, 256) AS stored_text"
    )
    return (
        salted_join(stored_hashes, current_hashes, [KEY], spread_by="entry_id")
        .filter("stored_text IS DISTINCT FROM current_text")
        .select("entry_id", KEY, "current_commit")
        .withColumn("pending", col("current_commit") > bookmark)
    )


def with_freshness(hits: DataFrame, snapshot: DataFrame, spread_by: str) -> DataFrame:
    """Mark each search hit as 'fresh', 'stale' or 'orphan' against its wine's current version."""
    current_texts = snapshot.selectExpr(
        KEY, "description AS current_text", "true AS known"
    )
    text_lookup = hits.select(KEY).distinct().join(current_texts, KEY, "left")
    return salted_join(hits, text_lookup, [KEY], spread_by).selectExpr(
        *hits.columns,
        """CASE WHEN known IS NULL THEN 'orphan'
                WHEN description = current_text THEN 'fresh'
                ELSE 'stale' END AS freshness""",
    )


def get_latest_entries(entries: DataFrame, wines: DataFrame) -> DataFrame:
    """Return the latest index entry for each of `wines`, with empty text if it is not indexed."""
    latest = latest_per_key(prefilter_by_keys(entries, wines), order=["entry_id"])
    return (
        wines.select(KEY)
        .distinct()
        .join(latest, KEY, "left")
        .selectExpr(
            KEY,
            "entry_id IS NOT NULL AS in_index",
            "entry_id",
            "coalesce(description, '') AS description",
        )
    )


def find_unusable_vectors(df: DataFrame) -> DataFrame:
    """Return rows that are invalid for cosine search, replacing the vector with the reason."""
    vector_size = when(col("vector").isNotNull(), size("vector"))
    checked = df.withColumns(
        {"problem": search_rejection_reason(), "n_values": vector_size}
    )
    return checked.filter("problem IS NOT NULL").drop("vector")


def build_repair_plan(entries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the expected index rows, each with its latest reusable stored vector, if any."""
    text_hash = sha2("description", 256).alias("_text")
    reusable = entries.filter(is_usable()).select(
        KEY, text_hash, "vector", col("entry_id").alias("kept_entry_id")
    )
    latest = latest_per_key(reusable, (KEY, "_text"), ["kept_entry_id"])
    expected = build_expected_entries(snapshot).select("*", text_hash)
    return expected.join(never_broadcast(latest), [KEY, "_text"], "left").drop("_text")


def plan_sync_actions(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the minimal sync action for each changed wine, with the `stored_vector` to reuse."""
    stored = entries.selectExpr(
        KEY,
        "description AS stored_text",
        f"{_FIELDS_STRUCT} AS stored_fields",
        "vector AS stored_vector",
    )
    return (
        fill_missing_fields(changes)
        .join(never_broadcast(stored), KEY, "left")
        .selectExpr(
            *changes.columns,
            "stored_vector",
            f"""CASE WHEN description IS NULL THEN if(stored_text IS NULL, 'skip', 'remove')
                     WHEN stored_text IS NULL THEN 'insert'
                     WHEN description != stored_text THEN 'reembed'
                     WHEN {_FIELDS_STRUCT} != stored_fields THEN 'update_fields'
                     ELSE 'skip' END AS sync_action""",
        )
    )
