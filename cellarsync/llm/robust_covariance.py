"""Minimum covariance determinant (MCD) estimates for many cohorts of points at once.

Starting from the medians, each concentration step keeps the fraction of a cohort's points nearest
to its current estimate and computes their mean and covariance (Rousseeuw and Van Driessen, 1999).
A step is one aggregation over all points: moments are summed in narrow distance bins (shells), and
a cohort's few shells are then accumulated in order of distance. No task has to collect a cohort's
points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, expr, floor, log2, posexplode, sqrt

from cellarsync.session import checkpoint_df

# Broadcast the estimates for up to this many cohorts; above that, use a shuffle join.
MAX_BROADCAST_COHORTS = 100_000

# Number of shells per doubling of the squared distance.
_SHELLS_PER_DOUBLING = 16

# Histogram resolution: _BINS_PER_SPREAD bins per minimum spread near zero, and a relative bin width
# of 1 / _FINE_BINS for larger magnitudes.
_BINS_PER_SPREAD = 8
_FINE_BINS = 256

_QUARTILES = (0.25, 0.5, 0.75)
_NORMAL_QUARTILE_RANGE = 1.349

_ESTIMATE = "cohort long, centre array<double>, whitening array<double>, log_det double, settled boolean"


@dataclass(frozen=True)
class RobustEstimates:
    """A centre and scatter matrix for each of `count` cohorts of `width`-dimensional points."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        min_spreads: Sequence[float],
        support_fraction: float = 0.75,
        min_points: int = 30,
        tolerance: float = 0.01,
    ) -> "RobustEstimates":
        """Fit `points` (cohort: long, x: array<double>), skipping cohorts below `min_points`.

        Only the nearest `support_fraction` of each cohort is used, so the rest may be arbitrary
        outliers. `min_spreads` are squared and added to the variances as regularisation, so a
        coordinate that is constant within the support does not produce infinite distances. A cohort
        has converged once a step lowers its log determinant by less than `tolerance`.
        """
        n_dims = len(min_spreads)
        estimates = checkpoint_df(_start(points, min_spreads, min_points))
        n_cohorts = n_unconverged = estimates.count()
        correction = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, n_dims), n_dims + 2
        )

        def update_estimate(shells: pa.Table) -> pa.Table:
            return _concentration_step(
                shells, min_spreads, support_fraction, correction, tolerance
            )

        while n_unconverged:
            unconverged = cls(estimates.filter("NOT settled"), n_unconverged, n_dims)
            updated = (
                unconverged._shells(points)
                .groupBy("cohort")
                .applyInArrow(update_estimate, _ESTIMATE)
            )
            estimates = checkpoint_df(
                estimates.filter("settled").union(updated).hint("rebalance")
            )
            n_unconverged = estimates.filter("NOT settled").count()
        return cls(estimates, n_cohorts, n_dims)

    def with_distance(self, points: DataFrame, cohort: str, name: str) -> DataFrame:
        """Add the Mahalanobis distance of `x` as `name`; null where `cohort` has no estimate."""
        estimates = self._joinable().select(
            col("cohort").alias(cohort), "centre", "whitening"
        )
        joined = points.join(estimates, cohort, "left")
        return joined.withColumn(name, sqrt(self._squared_distance())).drop(
            "centre", "whitening"
        )

    def _joinable(self) -> DataFrame:
        return self.rows.hint(
            "broadcast" if self.count <= MAX_BROADCAST_COHORTS else "merge"
        )

    def _squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `x` from `centre`.

        `whitening` is the inverse of the scatter matrix's Cholesky factor, so it is triangular.
        """
        whitened_coords = (
            " + ".join(
                f"whitening[{i * self.width + j}] * {_centred_value_sql(j)}"
                for j in range(i + 1)
            )
            for i in range(self.width)
        )
        return expr(" + ".join(f"pow({coord}, 2)" for coord in whitened_coords))

    def _shells(self, points: DataFrame) -> DataFrame:
        """Aggregate each shell's count and first and second moments about the current centre."""
        shell = floor(log2(self._squared_distance() + 0.01) * _SHELLS_PER_DOUBLING)
        linear_terms = [_centred_value_sql(i) for i in range(self.width)]
        quadratic_terms = [
            f"{_centred_value_sql(i)} * {_centred_value_sql(j)}"
            for i, j in zip(*np.tril_indices(self.width))
        ]
        moments_sql = ", ".join(
            f"sum({term})" for term in ("1D", *linear_terms, *quadratic_terms)
        )
        return (
            points.join(self._joinable(), "cohort")
            .groupBy("cohort", shell.alias("shell"))
            .agg(expr(f"array({moments_sql})").alias("moments"))
            .join(self._joinable().select("cohort", "centre", "log_det"), "cohort")
        )


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    exponents = (shape + term for term in range(int(value) + 100))
    return sum(
        math.exp(a * math.log(half_value) - half_value - math.lgamma(a + 1))
        for a in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _centred_value_sql(axis: int) -> str:
    return f"(x[{axis}] - centre[{axis}])"


def _start(
    points: DataFrame, min_spreads: Sequence[float], min_points: int
) -> DataFrame:
    """Initialise estimates from per-axis histograms: medians and an IQR-based diagonal scatter."""
    bin_widths = np.array(min_spreads) / _BINS_PER_SPREAD
    scaled_coords = (
        asinh(col("x")[i] / (width * _FINE_BINS))
        for i, width in enumerate(bin_widths.tolist())
    )
    binned = posexplode(
        array(*(F.round(value * _FINE_BINS) for value in scaled_coords))
    )

    def estimate_from_quartiles(histograms: pa.Table) -> pa.Table:
        axis, bin_index, counts = map(
            np.asarray, histograms.sort_by("bin").drop_columns("cohort")
        )
        values = np.sinh(bin_index / _FINE_BINS) * _FINE_BINS * bin_widths[axis]
        q1, median, q3 = np.transpose(
            [
                np.quantile(
                    values[mask],
                    _QUARTILES,
                    weights=counts[mask],
                    method="inverted_cdf",
                )
                for mask in axis == np.arange(len(bin_widths))[:, None]
            ]
        )
        spreads = np.hypot((q3 - q1) / _NORMAL_QUARTILE_RANGE, min_spreads)
        estimate = _build_estimate_table(
            histograms["cohort"][0].as_py(), median, np.diag(spreads), np.inf
        )
        return (
            estimate if counts[axis == 0].sum() >= min_points else estimate.slice(0, 0)
        )

    grouped = points.select("cohort", binned.alias("axis", "bin")).groupBy(
        "cohort", "axis", "bin"
    )
    return (
        grouped.count()
        .groupBy("cohort")
        .applyInArrow(estimate_from_quartiles, _ESTIMATE)
    )


def _concentration_step(
    shells: pa.Table,
    min_spreads: Sequence[float],
    support_fraction: float,
    correction: float,
    tolerance: float,
) -> pa.Table:
    """Compute a cohort's next estimate. The shell at the support boundary gets a partial weight.

    `correction` is the consistency factor for the variance lost by trimming a normal distribution.
    """
    n_dims = len(min_spreads)
    [previous] = shells.slice(0, 1).to_pylist()
    moments = np.array(shells.sort_by("shell")["moments"].to_pylist())
    counts = moments[:, 0]
    support_size = support_fraction * counts.sum()
    means = (
        np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
        @ moments
        / support_size
    )
    shift = means[1 : n_dims + 1]
    second_moments = np.zeros((n_dims, n_dims))
    second_moments[np.tril_indices(n_dims)] = means[n_dims + 1 :]
    covariance = second_moments + np.tril(second_moments, -1).T - np.outer(shift, shift)
    cholesky_factor = np.linalg.cholesky(
        correction * covariance + np.diag(np.square(min_spreads))
    )
    log_det = float(2 * np.log(np.diag(cholesky_factor)).sum())
    converged = previous["log_det"] - log_det < tolerance
    return _build_estimate_table(
        previous["cohort"],
        shift + previous["centre"],
        cholesky_factor,
        log_det,
        converged,
    )


def _build_estimate_table(
    cohort: int,
    centre: np.ndarray,
    cholesky_factor: np.ndarray,
    log_det: float,
    settled: bool = False,
) -> pa.Table:
    row = {
        "cohort": cohort,
        "centre": centre.tolist(),
        "whitening": np.linalg.inv(cholesky_factor).ravel().tolist(),
        "log_det": log_det,
        "settled": settled,
    }
    return pa.Table.from_pylist([row])
