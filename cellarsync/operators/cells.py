"""Cells (clusters of similar vectors) that partition an approximate cosine index."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cellarsync.functions.centres import Shelves, TwoLevelQuantizer
from cellarsync.functions.matrices import (
    group_indices_by_value,
    row_dots,
    row_norms,
    scatter,
    to_matrix,
    to_vectors,
    normalize_rows,
    extract_usable_vectors,
)
from cellarsync.functions.pieces import iter_chunks, piecewise
from cellarsync.llm.settings import configure_arrow_batch_size
from cellarsync.schemas import DISTANCE_DECIMALS, VECTOR_WIDTH

CELLS_SCHEMA = "cell_id int, centre array<float>, n_entries bigint, mean_distance double, family int"

# Number of cell families searched when assigning a vector to its nearest centroid.
REACH = 8

# Minimum number of cells a search probes, unless overridden.
MIN_EFFORT = 8

# Partial sums up to this size are collected directly; larger ones are shuffled by cell first.
MAX_COLLECTED_BYTES = 64 << 20

# Maps a record batch to each row's cell ID and the values to add to that cell's totals.
CellAggregator = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Cells:
    """Unit-length centroids, with the count and mean distance of the vectors in each cell.

    Similar cells form a family and have consecutive IDs. Cell assignment searches the `reach`
    nearest families, or all of them if `reach` is None. `effort` is the number of cells a search
    should probe for near-complete recall.
    """

    centres: np.ndarray
    families: np.ndarray
    sizes: np.ndarray
    mean_distances: np.ndarray
    reach: int | None = REACH
    effort: int = MIN_EFFORT

    def __len__(self) -> int:
        return len(self.centres)

    def counted(self, entries: DataFrame) -> "Cells":
        """Return a copy with cell sizes recomputed from `entries`."""
        counts = count_rows_by(entries.filter("cell_id IS NOT NULL"), "cell_id")
        sizes = [counts.get(cell_id, 0) for cell_id in range(len(self))]
        return replace(self, sizes=np.array(sizes, np.int64))

    def only(self, selection: np.ndarray) -> "Cells":
        """Return the selected cells, renumbered in the given order."""
        arrays = (self.centres, self.families, self.sizes, self.mean_distances)
        return Cells(*(values[selection] for values in arrays), self.reach, self.effort)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = {
            "cell_id": np.arange(len(self), dtype=np.int32),
            "centre": to_vectors(self.centres),
            "n_entries": self.sizes,
            "mean_distance": self.mean_distances,
            "family": self.families,
        }
        return spark.createDataFrame(pa.table(columns), CELLS_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame, reach: int | None, effort: int) -> "Cells":
        table = df.toArrow().sort_by("cell_id")
        arrays = (
            table[name].to_numpy() for name in ("family", "n_entries", "mean_distance")
        )
        return cls(to_matrix(table["centre"]), *arrays, reach, effort)


@lru_cache(maxsize=2)
def shared_centres(context: SparkContext, cells: Cells) -> TwoLevelQuantizer:
    """Build the quantizer used by tasks. Cached so successive jobs reuse the centroid broadcast."""
    starts = np.flatnonzero(np.diff(cells.families, prepend=-1))
    family_centroids = normalize_rows(np.add.reduceat(cells.centres, starts))
    cell_centroids = Shelves.of(context, cells.centres)
    return TwoLevelQuantizer(
        family_centroids,
        np.append(starts, len(cells)),
        cells.reach or len(family_centroids),
        cell_centroids,
    )


def default_cell_count(n_vectors: int) -> int:
    """Return ceil(sqrt(n_vectors)), which balances the cost of selecting cells and scanning one."""
    return math.isqrt(max(0, n_vectors - 1)) + 1


def cells_per_group(n_cells: int, max_group_rows: int) -> int:
    """Return how many adjacent cells form a group of up to `max_group_rows` entries.

    Assumes each cell holds about `n_cells` entries. A small index still gets several groups.
    """
    return max(1, min(max_group_rows // max(1, n_cells), math.isqrt(n_cells)))


def count_rows_by(df: DataFrame, column: str) -> dict[int, int]:
    """Collect row counts per cell or cell group. The result has at most sqrt(index size) keys."""
    return dict(df.groupBy(column).count().collect())


def nearest_cell(spark: SparkSession, cells: Cells) -> Column:
    """Return the cell where `vector` is stored and searched for first, or null if it is invalid."""
    configure_arrow_batch_size(spark)
    quantizer = shared_centres(spark.sparkContext, cells)

    @arrow_udf("int")
    @piecewise
    def find_cell_ids(vectors: pa.Array) -> pa.Array:
        valid_indices, matrix = extract_usable_vectors(vectors)
        return scatter(
            quantizer.cells_of(normalize_rows(matrix, np.float32)),
            valid_indices,
            len(vectors),
        )

    return find_cell_ids.asNondeterministic()("vector")


def assign_cells(entries: DataFrame, cells: Cells) -> DataFrame:
    """Add `cell_id`, the `nearest_cell` of each entry."""
    return entries.withColumn("cell_id", nearest_cell(entries.sparkSession, cells))


def compute_centroids(entries: DataFrame, n_cells: int) -> np.ndarray:
    """Compute each cell's unit-length centroid as the mean direction of its vectors."""

    def extract_unit_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        valid_indices, matrix = extract_usable_vectors(batch["vector"])
        return batch["cell_id"].take(valid_indices).to_numpy(), normalize_rows(matrix)

    cell_vectors = entries.select("cell_id", "vector")
    return normalize_rows(
        sum_by_cell(cell_vectors, (n_cells, VECTOR_WIDTH), extract_unit_vectors)
    )


def with_centroid_distance(entries: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `centre_distance`, each entry's cosine distance to its cell's unit-length centroid."""
    configure_arrow_batch_size(entries.sparkSession)
    broadcast_centroids = Shelves.of(entries.sparkSession.sparkContext, centroids)

    @arrow_udf("double")
    @piecewise
    def compute_distances(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        valid_indices, matrix = extract_usable_vectors(vectors)
        assigned_centroids = broadcast_centroids.take(
            cells.take(valid_indices).to_numpy()
        )
        similarities = row_dots(matrix, assigned_centroids) / row_norms(matrix)
        return scatter(1 - similarities, valid_indices, len(vectors))

    distance = compute_distances("vector", "cell_id")
    return entries.withColumn("centre_distance", F.round(distance, DISTANCE_DECIMALS))


def sum_by_cell(
    df: DataFrame, shape: tuple[int, int], aggregator: CellAggregator
) -> np.ndarray:
    """Sum the values from `aggregator` by cell. A task emits one partial sum per cell it sees."""

    def sum_batches(
        batches: Iterable[pa.RecordBatch], extract: CellAggregator
    ) -> dict[int, np.ndarray]:
        totals = defaultdict(float)
        for cells, values in map(extract, iter_chunks(batches)):
            for cell_id, row_indices in group_indices_by_value(cells).items():
                totals[cell_id] += values[row_indices].sum(axis=0)
        return totals

    def compute_partial_sums(input_df: DataFrame, extract: CellAggregator) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if totals := sum_batches(batches, extract):
                sums = to_vectors(np.array(list(totals.values())))
                yield pa.record_batch(
                    {"cell_id": np.fromiter(totals, np.int32), "totals": sums}
                )

        return input_df.mapInArrow(sum_partition, "cell_id int, totals array<double>")

    def extract_subtotals(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["cell_id"].to_numpy(), to_matrix(batch["totals"], shape[1])

    configure_arrow_batch_size(df.sparkSession)
    partial_sums = compute_partial_sums(df, aggregator)
    if df.rdd.getNumPartitions() * math.prod(shape) * 8 > MAX_COLLECTED_BYTES:
        partial_sums = compute_partial_sums(
            partial_sums.repartition("cell_id"), extract_subtotals
        )
    result = np.zeros(shape)
    for cell_id, total in sum_batches(
        partial_sums.toArrow().to_batches(), extract_subtotals
    ).items():
        result[cell_id] = total
    return result
