import numpy as np
import pyarrow as pa
import pytest

from cellarsync.errors import TrainingError
from cellarsync.functions import centres
from cellarsync.functions.matrices import to_vectors, normalize_rows
from cellarsync.operators import cells as cells_module
from cellarsync.operators import training
from cellarsync.operators.cells import MIN_EFFORT, assign_cells
from cellarsync.operators.routing import route
from cellarsync.operators.search import knn_search
from cellarsync.operators.training import train_cells
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.sources.vector_index import load_cells, save_cells
from tests.support import clustered_vectors, create_vector_df


def test_single_vector_produces_one_cell(spark):
    cells = train_cells(create_vector_df(spark, clustered_vectors(1, 1)))
    assert cells.sizes.tolist() == [1]
    assert cells.mean_distances[0] == pytest.approx(0, abs=1e-9)


def test_scaled_duplicates_share_one_cell(spark):
    (vector,) = clustered_vectors(1, 1)
    cells = train_cells(
        create_vector_df(spark, [vector * scale for scale in range(1, 60)])
    )
    assert cells.sizes.tolist() == [59]


def test_opposite_vectors_get_separate_cells(spark):
    (vector,) = clustered_vectors(1, 1)
    assert train_cells(
        create_vector_df(spark, [vector, -vector] * 3)
    ).sizes.tolist() == [3, 3]


def test_rare_vectors_get_cells_when_duplicates_dominate_sample(spark, monkeypatch):
    monkeypatch.setattr(training, "TRIAL_QUERIES", 1)
    common, *rare = clustered_vectors(21, 21)
    cells = train_cells(create_vector_df(spark, [*[common] * 880, *rare]))
    assert 15 <= len(cells.sizes) <= 30
    assert cells.sizes.sum() == 900


def test_training_finds_all_valid_vectors_in_mostly_invalid_input(spark, monkeypatch):
    monkeypatch.setattr(training, "TRIAL_QUERIES", 1)
    cells = train_cells(
        create_vector_df(spark, [*[[1.0]] * 5000, *clustered_vectors(4, 4)])
    )
    assert (len(cells.sizes), cells.sizes.sum()) == (2, 4)


def test_shuffle_aggregation_matches_driver_aggregation(spark, monkeypatch):
    entries_df = create_vector_df(spark, clustered_vectors(300, 6))
    driver_cells = train_cells(entries_df)
    monkeypatch.setattr(cells_module, "MAX_COLLECTED_BYTES", 0)
    shuffle_cells = train_cells(entries_df)
    assert shuffle_cells.sizes.tolist() == driver_cells.sizes.tolist()
    np.testing.assert_allclose(shuffle_cells.centres, driver_cells.centres, atol=1e-6)


def test_two_level_clustering_converges_on_large_input_and_preserves_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(centres, "SHELF_ROWS", 50)
    vectors = normalize_rows(clustered_vectors(25_100, 90), np.float32)
    arrow_table = pa.table(
        {"entry_id": range(25_000), "vector": to_vectors(vectors[100:])}
    )
    entries_df = spark.createDataFrame(arrow_table).repartition(4)
    cells = train_cells(entries_df)
    assert cells.sizes.sum() == 25_000 and 80 <= len(cells) <= 159
    assert len(set(cells.families)) > cells.reach

    assigned_df = assign_cells(entries_df, cells)
    cell_ids = (
        assigned_df.select("entry_id", "cell_id")
        .toArrow()
        .sort_by("entry_id")["cell_id"]
        .to_numpy()
    )
    centroids = normalize_rows(
        np.array([vectors[100:][cell_ids == n].sum(axis=0) for n in range(len(cells))])
    )
    distances = 1 - vectors[100:] @ centroids.T
    assert np.mean(distances.argmin(axis=1) == cell_ids) >= 0.9
    reported_distance = np.average(cells.mean_distances, weights=cells.sizes)
    assert distances.min(axis=1).mean() >= 0.97 * reported_distance

    routed_df = route(create_vector_df(spark, vectors[:100], "query"), cells, 10)
    exact_top_k = np.argsort(-vectors[:100] @ vectors[100:].T, axis=1)[:, :10]
    hits = knn_search(assigned_df, routed_df, 10, ["entry_id"]).collect()
    assert sum(hit.entry_id in exact_top_k[hit.query] for hit in hits) >= 970


def test_training_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_PASSES", 2)
    with pytest.raises(TrainingError):
        train_cells(create_vector_df(spark, clustered_vectors(300, 6)))


def test_clustered_vectors_use_minimum_search_effort(spark):
    assert (
        train_cells(create_vector_df(spark, clustered_vectors(1500, 40))).effort
        == MIN_EFFORT
    )


def test_near_duplicates_do_not_increase_search_effort(spark):
    vectors = clustered_vectors(3000, 60)
    jitter = 1e-4 * np.random.default_rng(0).standard_normal((1000, VECTOR_WIDTH))
    vectors[::3] = vectors[0] + jitter
    entries_df = create_vector_df(spark, vectors)
    cells = train_cells(entries_df)
    assert cells.effort == MIN_EFFORT
    assert (
        route(entries_df, cells, 10).selectExpr("avg(size(cells))").first()[0]
        < 1.5 * MIN_EFFORT
    )


@pytest.mark.parametrize(
    "clustered", [False, True], ids=["among noise", "among clusters"]
)
def test_random_queries_meet_recall_target(spark, clustered):
    noise = np.random.default_rng(7).standard_normal((1540, VECTOR_WIDTH))
    vectors = noise[:1500] + clustered * clustered_vectors(1500, 30)
    entries_df = create_vector_df(spark, vectors)
    queries_df = create_vector_df(spark, noise[1500:], "query")
    cells = train_cells(entries_df)
    assigned_df = assign_cells(entries_df, cells)
    routed_df = route(queries_df, cells, 10)
    approximate_df = knn_search(assigned_df, routed_df, 10, ["entry_id"])
    exact_df = knn_search(entries_df, queries_df, 10, ["entry_id"])
    assert approximate_df.join(exact_df, ["query", "entry_id"]).count() >= 0.95 * 400


def test_near_duplicates_route_to_their_assigned_cell_first(spark):
    jitter = 1e-4 * np.random.default_rng(0).standard_normal((900, VECTOR_WIDTH))
    entries_df = create_vector_df(spark, clustered_vectors(1, 1) + jitter)
    cells = train_cells(entries_df)
    routed_df = route(assign_cells(entries_df, cells), cells, k=1, effort=1)
    assert len(cells) >= 15
    assert routed_df.filter("cells[0] = cell_id").count() == 900


def test_cells_round_trip_through_save_and_load(spark, tmp_path):
    cells = train_cells(create_vector_df(spark, clustered_vectors(50, 3)))
    save_cells(spark, cells, str(tmp_path))
    loaded = load_cells(spark, str(tmp_path))
    assert (loaded.reach, loaded.effort) == (cells.reach, cells.effort)
    for name in ("centres", "families", "sizes", "mean_distances"):
        np.testing.assert_array_equal(getattr(loaded, name), getattr(cells, name))
