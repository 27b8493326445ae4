"""Index patches with precomputed embeddings: a 'replace' with a wine's new row, or a 'delete'.

An index that accepts patches tracks the lineage of each row: `origin` is 'entry' or 'patch', and
`origin_id` is the ID of that entry or patch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when

from cellarsync.functions.vectors import storage_rejection_reason
from cellarsync.operators.embedding import fill_missing_fields
from cellarsync.schemas import ENTRY_COLUMNS, WINE_COLUMNS

ORIGIN_COLUMNS = ("origin", "origin_id")


def with_origin(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "'entry' AS origin", "entry_id AS origin_id", *ENTRY_COLUMNS
    )


def patch_rows(patches: DataFrame) -> DataFrame:
    """Convert valid patches to index rows. A delete has a null vector, which removes the wine."""
    return fill_missing_fields(
        patches.filter(_patch_rejection_reason().isNull())
    ).selectExpr(
        "'patch' AS origin",
        "patch_id AS origin_id",
        *WINE_COLUMNS,
        "if(patch_kind = 'replace', vector, NULL) AS vector",
    )


def find_invalid_patches(patches: DataFrame) -> DataFrame:
    """Return invalid patches, deduplicated by ID, with the rejection reason in `problem`."""
    invalid = patches.withColumn("problem", _patch_rejection_reason()).filter(
        "problem IS NOT NULL"
    )
    return invalid.dropDuplicates(["patch_id"])


def _patch_rejection_reason() -> Column:
    return (
        when(col("patch_kind") == "delete", None)
        .when(col("patch_kind") != "replace", "unknown_kind")
        .when(isnull("description"), "no_description")
        .otherwise(concat(lit("vector_"), storage_rejection_reason()))
    )
