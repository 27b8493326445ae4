import numpy as np
import pytest
from pyspark.sql.functions import col, input_file_name

from cellarsync.errors import EncoderMismatch, NotFoundError, VerificationFailed
from cellarsync.functions.encoders import DEFAULT_ENCODER
from cellarsync.operators.patches import ORIGIN_COLUMNS, with_origin
from cellarsync.operators.search import knn_search
from cellarsync.plans import maintenance
from cellarsync.plans.tuning import compute_cell_drift
from cellarsync.queries import index_sql
from cellarsync.queries.common import load_vector_probes
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.sources.inputs import read_input
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import read_table
from tests.support import (
    assert_same_table,
    clustered_vectors,
    run_duckdb_sql,
    to_unit_vector,
    create_vector_df,
)


@pytest.fixture
def entries(spark, odd_dir):
    return with_origin(read_input(spark, odd_dir, "index_entries"))


@pytest.fixture
def patches(spark, odd_dir):
    return read_input(spark, odd_dir, "index_patches")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "index")


@pytest.mark.parametrize(
    "change", [maintenance.apply_patches, maintenance.insert_new_wines]
)
def test_index_updates_are_idempotent(spark, entries, patches, path, change):
    original = VectorIndex.create(path, entries)
    updated = change(original, patches, f"{path}-rejects")
    assert set(original.entries.inputFiles()) < set(updated.entries.inputFiles())
    assert (
        change(updated, patches, f"{path}-rejects").version.number
        == updated.version.number
    )

    rejects = read_table(spark, f"{path}-rejects").collect()
    assert len({row.patch_id for row in rejects}) == len(rejects)
    known_reasons = {
        "no_description",
        "vector_missing",
        "vector_wrong_width",
        "vector_not_finite",
    }
    actual_reasons = {row.problem for row in rejects}
    assert (
        {"vector_wrong_width", "vector_not_finite"} <= actual_reasons <= known_reasons
    )


def test_handles_out_of_order_patches(odd_dir, entries, patches, path):
    index = VectorIndex.create(path, entries)
    for predicate in (
        "patch_id >= 600",
        "patch_id BETWEEN 300 AND 700",
        "patch_id < 400",
    ):
        index = maintenance.apply_patches(
            index, patches.filter(predicate), f"{path}-rejects"
        ).compact()
    assert_same_table(
        index.entries.toArrow(), run_duckdb_sql(index_sql.INDEX_REPLACE, odd_dir)
    )


def test_compaction_preserves_approximate_search_results(
    spark, odd_dir, entries, patches, path
):
    original = VectorIndex.create_approximate(path, entries)
    patched = maintenance.apply_patches(original, patches, f"{path}-rejects")
    compacted = patched.compact()
    assert not compacted.version.patches
    assert (compacted.trained_cells.centres == original.trained_cells.centres).all()
    before, after = (
        index.search(
            load_vector_probes(spark, odd_dir),
            5,
            ORIGIN_COLUMNS,
            ORIGIN_COLUMNS,
            effort=1,
        ).toArrow()
        for index in (patched, VectorIndex.open(spark, path))
    )
    assert_same_table(after, before)


def test_search_finds_out_of_distribution_vectors(spark, path):
    original = VectorIndex.create_approximate(
        path, create_vector_df(spark, clustered_vectors(2000, 40), "wine_id")
    )
    rng = np.random.default_rng(9)
    centroids = np.tile(rng.standard_normal((10, VECTOR_WIDTH)), (24, 1))
    new_vectors = centroids + 0.8 * rng.standard_normal(centroids.shape)
    index = original.replace(create_vector_df(spark, new_vectors[:200], "wine_id"))
    queries_df = create_vector_df(spark, new_vectors[200:], "query")
    exact_df = knn_search(index.entries.select("wine_id", "vector"), queries_df, 10)
    assert (
        index.search(queries_df, 10).join(exact_df, ["query", "wine_id"]).count()
        >= 0.95 * 400
    )


def test_index_without_usable_vectors_returns_no_hits(spark, path):
    zero_vectors_df = create_vector_df(spark, np.zeros((5, VECTOR_WIDTH)), "wine_id")
    index = VectorIndex.create_approximate(path, zero_vectors_df)
    assert index.entries.count() == 5
    assert index.search(
        create_vector_df(spark, clustered_vectors(2, 2), "query"), 3
    ).isEmpty()


def test_search_returns_k_hits_when_nearest_cells_are_empty(spark, path):
    vectors = clustered_vectors(400, 20)
    wines_df = create_vector_df(spark, vectors, "wine_id")
    index = VectorIndex.create_approximate(path, wines_df).delete(
        wines_df.filter("wine_id >= 12")
    )
    hits = index.search(
        create_vector_df(spark, vectors[-3:], "query"), 10, effort=1
    ).collect()
    assert len(hits) == 30 and all(hit.wine_id < 12 for hit in hits)


def test_single_cell_read_prunes_other_partitions(entries, path, tmp_path):
    index = VectorIndex.create_approximate(path, entries)
    assert index.entries.count() == entries.count() > index.cells.sizes.sum()
    files = tmp_path.glob("index/data/*/*/*.parquet")
    other_partition_files = [
        file for file in files if file.parent.name != "cell_group=0"
    ]
    assert other_partition_files
    for file in other_partition_files:
        # Corrupt these files so the read fails if it opens any of them.
        file.write_bytes(b"not Parquet")
    assert len(index.entries_in([0]).collect()) == index.cells.sizes[0] > 0


def test_skewed_cell_is_written_by_multiple_tasks(spark, path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    vectors = clustered_vectors(3000, 30)
    vectors[::2] = vectors[0]
    index = VectorIndex.create_approximate(
        path, create_vector_df(session, vectors, "wine_id")
    )
    rows_per_file = index.entries.groupBy(input_file_name()).count().collect()
    assert sum(row_count for _, row_count in rows_per_file) == 3000
    assert max(row_count for _, row_count in rows_per_file) < 750


def test_reembed_switches_encoder_and_retrains_cells(entries, path):
    original = VectorIndex.create_approximate(path, entries)
    with pytest.raises(EncoderMismatch):
        original.require_encoder(DEFAULT_ENCODER)
    reembedded = maintenance.reembed(original, DEFAULT_ENCODER)
    reembedded.require_encoder(DEFAULT_ENCODER)
    assert (
        reembedded.is_approximate
        and reembedded.version.notes["cells"] != original.version.notes["cells"]
    )
    reembedded_twice = maintenance.reembed(reembedded, DEFAULT_ENCODER)
    assert_same_table(
        *(
            index.entries.drop("cell_id").toArrow()
            for index in (reembedded_twice, reembedded)
        )
    )


def test_reembed_is_not_committed_when_rows_are_lost(spark, entries, path, monkeypatch):
    index = VectorIndex.create(path, entries)
    embed = maintenance.with_vectors
    monkeypatch.setattr(
        maintenance,
        "with_vectors",
        lambda df, encoder: embed(df.filter(col("wine_id") != 0)),
    )
    with pytest.raises(VerificationFailed):
        maintenance.reembed(index, DEFAULT_ENCODER)
    assert VectorIndex.open(spark, path).version.number == index.version.number


def test_cell_drift_reports_distribution_shift_until_retrained(spark, path):
    old_vectors = clustered_vectors(100, 4)
    new_vectors = -clustered_vectors(30, 1)
    original = VectorIndex.create_approximate(
        path, create_vector_df(spark, old_vectors, "wine_id")
    )
    patched = original.replace(create_vector_df(spark, new_vectors, "wine_id"))

    current_vectors = np.array(
        [to_unit_vector(vector) for vector in (*new_vectors, *old_vectors[30:])]
    )
    distances = 1 - current_vectors @ original.trained_cells.centres.T
    drift = compute_cell_drift(patched).filter("entries_now > 0").collect()
    for cell in drift:
        cell_distances = distances[
            distances.argmin(axis=1) == cell.cell_id, cell.cell_id
        ]
        assert cell.entries_now == len(cell_distances)
        assert cell.distance_now == pytest.approx(cell_distances.mean(), abs=1e-6)
    assert (
        max(cell.distance_now for cell in drift)
        > 0.5
        > max(c.distance_built for c in drift)
    )
    retrained_drift = compute_cell_drift(maintenance.retrain(patched)).collect()
    assert max(cell.distance_now for cell in retrained_drift) < 0.5


@pytest.mark.parametrize(
    "rewrite",
    [maintenance.retrain, lambda index: maintenance.reembed(index, DEFAULT_ENCODER)],
)
def test_rewritten_index_ignores_stale_patches(entries, patches, path, rewrite):
    index = VectorIndex.create(path, entries)
    patched = maintenance.apply_patches(index, patches, f"{path}-rejects")
    assert not patched.removals.isEmpty()
    rewritten = rewrite(patched)
    assert maintenance.apply_patches(rewritten, patches, f"{path}-rejects") is rewritten


def test_opening_missing_index_raises(spark, path):
    with pytest.raises(NotFoundError):
        VectorIndex.open(spark, path)
