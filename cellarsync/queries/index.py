"""Audit and maintain the stored index in `index_entries`.

The index may have drifted: wines can be missing, stale or duplicated. Its vectors and those in
`index_patches` come from an external model and are not comparable with embeddings generated here.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.functions.text import contains_ignore_case
from cellarsync.operators import audit
from cellarsync.operators.patches import with_origin
from cellarsync.plans import maintenance
from cellarsync.schemas import KEY
from cellarsync.session import new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.write_log import WriteLog


def vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and incoming vectors that are unusable for cosine search, with the reason.

    Searches silently skip these vectors, so their wines never appear in results.
    """
    stored = with_origin(read_input(spark, data_dir, "index_entries"))
    incoming = (
        read_input(spark, data_dir, "index_patches")
        .filter("patch_kind = 'replace'")
        .selectExpr("'patch' AS origin", "patch_id AS origin_id", KEY, "vector")
    )
    return audit.find_unusable_vectors(
        stored.select(*incoming.columns).union(incoming)
    ).distinct()


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest index entry by key for each wine with a pending edit."""
    edits = read_input(spark, data_dir, "wine_edits")
    return audit.get_latest_entries(read_input(spark, data_dir, "index_entries"), edits)


def text_state_filter(
    spark: SparkSession, data_dir: str, wanted: str = "red", unwanted: str = "white"
) -> DataFrame:
    """Return entries whose description contains `wanted` but not `unwanted`, ignoring case."""
    entries = read_input(spark, data_dir, "index_entries").select(
        "entry_id", KEY, "description"
    )
    return entries.filter(
        contains_ignore_case("description", wanted)
        & ~contains_ignore_case("description", unwanted)
    )


def index_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table and index row counts by country as a quick completeness check."""
    entries = read_input(spark, data_dir, "index_entries")
    return audit.compare_row_counts(entries, WriteLog.open(spark, data_dir).snapshot())


def stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries embedded from outdated descriptions and flag those awaiting a sync.

    If `pending` is false, the bookmark is already past the change and the entry needs a repair.
    """
    log = WriteLog.open(spark, data_dir)
    entries = read_input(spark, data_dir, "index_entries")
    return audit.stale_entries(entries, log.snapshot(), log.bookmark())


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned, duplicate or stale wines relative to the table as of its bookmark.

    Pending changes are excluded from the comparison, so a healthy index returns no rows.
    """
    log = WriteLog.open(spark, data_dir)
    entries = read_input(spark, data_dir, "index_entries")
    return audit.find_discrepancies(entries, log.snapshot(log.bookmark()))


def index_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the index without the wines that have a 'delete' patch."""
    delete_patches = read_input(spark, data_dir, "index_patches").filter(
        "patch_kind = 'delete'"
    )
    return (
        _create_index_copy(read_input(spark, data_dir, "index_entries"))
        .delete(delete_patches)
        .entries
    )


def index_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new wines with precomputed embeddings into a copy of the index and return it.

    Existing entries are not rewritten. Patches that violate the index schema are quarantined.
    """
    index = _create_index_copy(
        with_origin(read_input(spark, data_dir, "index_entries"))
    )
    patches = read_input(spark, data_dir, "index_patches")
    return maintenance.insert_new_wines(
        index, patches, new_workspace(spark, "rejects")
    ).entries


def index_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the index with each wine's latest valid replace or delete patch applied.

    Rows are replaced in a single commit, without a rebuild. Invalid patches are quarantined.
    """
    return _create_patched_index(spark, data_dir).entries


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the patched index so that reads need no join. Its contents are unchanged."""
    return _create_patched_index(spark, data_dir).compact().entries


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired index together with the wines that need a new embedding.

    Vectors whose source text is unchanged are reused, which is much cheaper than a rebuild.
    """
    workspace = new_workspace(spark, "repair")
    index, work_list = maintenance.repair(
        read_input(spark, data_dir, "index_entries"),
        WriteLog.open(spark, data_dir).snapshot(),
        index_path=f"{workspace}/index",
        work_list_path=f"{workspace}/work-list",
    )
    all_entries = index.entries.unionByName(work_list, allowMissingColumns=True)
    return all_entries.withColumn("needs_embedding", isnull("kept_entry_id"))


def reembed_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return a copy of the index re-embedded with `encoder` instead of the external model.

    The table is not needed because the index stores each vector's source text.
    """
    index = _create_index_copy(read_input(spark, data_dir, "index_entries"))
    return maintenance.reembed(index, encoder).entries


def _create_index_copy(entries: DataFrame) -> VectorIndex:
    return VectorIndex.create(new_workspace(entries.sparkSession, "index"), entries)


def _create_patched_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    index = _create_index_copy(
        with_origin(read_input(spark, data_dir, "index_entries"))
    )
    patches = read_input(spark, data_dir, "index_patches")
    return maintenance.apply_patches(index, patches, new_workspace(spark, "rejects"))
