"""Maintain a stored index outside of a sync: patch, extend, repair, re-embed or retrain it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, size

from cellarsync.errors import VerificationFailed
from cellarsync.functions.encoders import Encoder
from cellarsync.operators import audit
from cellarsync.operators.embedding import with_vectors
from cellarsync.operators.keyed import (
    latest_per_key,
    prefilter_by_keys,
    filter_newer_records,
)
from cellarsync.operators.patches import find_invalid_patches, patch_rows
from cellarsync.operators.training import train_cells
from cellarsync.schemas import VECTOR_WIDTH, WINE_COLUMNS
from cellarsync.session import checkpoint_df
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import merge_into_table, store_table


def apply_patches(
    index: VectorIndex, patches: DataFrame, rejects_path: str
) -> VectorIndex:
    """Apply the latest valid patch for each wine and quarantine invalid patches.

    The index records which patch produced each row and each deletion, so duplicate or stale
    patches have no effect.
    """
    merge_into_table(find_invalid_patches(patches), rejects_path, key="patch_id")
    applied = prefilter_by_keys(index.rows.filter("origin = 'patch'"), patches)
    return index.replace(
        filter_newer_records(patch_rows(patches), applied, order=["origin_id"])
    )


def insert_new_wines(
    index: VectorIndex, patches: DataFrame, rejects_path: str
) -> VectorIndex:
    """Insert the latest valid 'replace' patch for each unindexed wine; quarantine invalid ones."""
    replace_patches = patches.filter("patch_kind = 'replace'")
    merge_into_table(
        find_invalid_patches(replace_patches), rejects_path, key="patch_id"
    )
    return index.insert(
        checkpoint_df(latest_per_key(patch_rows(replace_patches), order=["origin_id"]))
    )


def repair(
    entries: DataFrame, current: DataFrame, index_path: str, work_list_path: str
) -> tuple[VectorIndex, DataFrame]:
    """Write an index from the stored vectors that are still valid, and a list of wines to embed."""
    plan = checkpoint_df(audit.build_repair_plan(entries, current))
    work_list = store_table(
        plan.filter("vector IS NULL").select(*WINE_COLUMNS), work_list_path
    )
    return VectorIndex.create(index_path, plan.filter("vector IS NOT NULL")), work_list


def reembed(index: VectorIndex, encoder: Encoder) -> VectorIndex:
    """Migrate an index to another encoder by re-embedding its stored descriptions.

    The new entries are staged and validated, then replace the old ones in one commit, so vectors
    from the two encoders are never mixed. If the index has changed since it was opened, nothing is
    published and `CommitConflict` is raised.
    """
    expected_count = index.entries.count()

    def validate_entries(staged_index: VectorIndex) -> None:
        has_expected_width = size("vector") == VECTOR_WIDTH
        row_count, valid_count = staged_index.entries.agg(
            count("*"), count_if(has_expected_width)
        ).first()
        if not row_count == valid_count == expected_count:
            raise VerificationFailed(
                f"{expected_count} entries became {row_count}, {valid_count} of full width"
            )

    entries = (
        with_vectors(index.entries, encoder=encoder)
        .union(index.removals)
        .drop("cell_id")
    )
    cells = None
    if index.is_approximate:
        entries = checkpoint_df(entries)
        cells = train_cells(entries)
    return index.rewrite(entries, cells, encoder.name, validate_entries)


def retrain(index: VectorIndex) -> VectorIndex:
    """Train new cells on the index's current vectors and rewrite the index with them.

    Use this when the cells have drifted, or when a stream has populated an index without cells. If
    the index has changed since it was opened, nothing is published and `CommitConflict` is
    raised.
    """
    rows = index.rows.drop("removed", "cell_id")
    return index.rewrite(rows, train_cells(rows), index.encoder_name)
