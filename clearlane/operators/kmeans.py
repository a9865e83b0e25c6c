"""One-dimensional k-means on a standardized value per street.

In one dimension, clusters are intervals. Spark aggregates the points into a fine-grained histogram, and
dynamic programming finds the optimal split of its bins. This takes one pass where random restarts take
hundreds, needs no seed, and avoids poor local optima. The within-bin sum of squared errors (SSE, stored
as `spread`) bounds the gap to the optimum over the raw points; bins are narrowed until it is within 2.1%.

Unit variance limits the histogram size: n points occupy at most about
(12 n / width^2)^(1/3) bins, a few thousand in practice and 80,000 for a billion streets.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from clearlane.functions.numbers import choose_nearest, sql_double_literal
from clearlane.sources.scratch import materialize_measuring

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 300
MAX_BINS = 1_000_000

_INITIAL_BIN_WIDTH = 0.005
# When the within-bin SSE is below this fraction of the cost, cost <= optimum * (1 + 1e-4) / (1 - 1e-2)^2.
_SPREAD_FRACTION = 1e-4

# Bins independent of the data range: 0.00025 wide near zero, wider in the tails, 96,001 at most.
FIXED_BIN_EXPR = "rint(4000 * greatest(-12, least(12, asinh(scaled_load))))"


@dataclass(frozen=True)
class Assignment:
    """Per-cluster point count, sum of values and sum of squared distances to the centroid."""

    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray


def bin_points(
    points: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Aggregate `scaled_load` by bin. Weighted points are meant for running totals, so their `spread` is 0."""
    return points.groupBy(*keys).agg(
        expr(f"sum({weight or 1}) AS size"),
        expr(f"sum(scaled_load * {weight or 1}) AS total"),
        expr("0D AS spread" if weight else "var_pop(scaled_load) * count(*) AS spread"),
        expr("min(scaled_load) AS low"),
        expr("max(scaled_load) AS high"),
    )


def _compute_next_dp_row(
    prev_costs: np.ndarray, segment_cost: Callable, first_end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost of each prefix of bins using one more segment, and that segment's start index.

    The optimal start is non-decreasing in the end index, which allows divide-and-conquer optimization.
    """
    min_costs = np.full_like(prev_costs, np.inf)
    best_starts = np.zeros(len(prev_costs), dtype=int)

    def solve(ends: range, first_start: int, last_start: int) -> None:
        if ends:
            end = ends[len(ends) // 2]
            starts = slice(first_start, min(last_start + 1, end))
            costs = prev_costs[starts] + segment_cost(starts, end)
            best_starts[end], min_costs[end] = first_start + costs.argmin(), costs.min()
            solve(range(ends.start, end), first_start, best_starts[end])
            solve(range(end + 1, ends.stop), best_starts[end], last_start)

    solve(range(first_end, len(prev_costs)), 0, len(prev_costs) - 1)
    return min_costs, best_starts


class Histogram:
    """The output of `bin_points` for one set of points, sorted in ascending order."""

    def __init__(self, bins: pa.Table):
        bins = bins.sort_by("low")
        columns = (
            bins[name].to_numpy() for name in ("size", "total", "spread", "low", "high")
        )
        self.sizes, self.totals, self.spreads, self.lows, self.highs = columns
        self.means = np.clip(self.totals / self.sizes, self.lows, self.highs)

    @classmethod
    def fetch(cls, bins: DataFrame) -> "Histogram":
        table = bins.limit(MAX_BINS + 1).toArrow()
        if len(table) > MAX_BINS:
            raise ValueError(
                f"the points fill more than {MAX_BINS} bins: are they standardized?"
            )
        return cls(table)

    def assign(self, centroids: Sequence[float]) -> Assignment | None:
        """Assign points exactly to their nearest centroid (the first on ties). Return None if a bin spans clusters."""
        labels, upper_labels = (
            np.abs(bounds[:, None] - centroids).argmin(axis=1)
            for bounds in (self.lows, self.highs)
        )
        if (labels != upper_labels).any():
            return None
        costs = (
            self.spreads + self.sizes * (self.means - np.take(centroids, labels)) ** 2
        )
        sizes, sums, costs = (
            np.bincount(labels, values, len(centroids))
            for values in (self.sizes, self.totals, costs)
        )
        return Assignment(sizes.astype(np.int64), sums, costs)

    def best_centroids(self, k: int) -> tuple[list[float], float]:
        """Return the ascending centroids of the optimal split into k segments, and its cost excluding within-bin SSE."""
        num_bins = len(self.means)
        if num_bins <= k:
            return self.means.tolist(), 0.0
        centered_means = self.means.astype(np.longdouble) - np.median(self.means)
        cum_size, cum_sum, cum_squares = (
            np.append(0, np.cumsum(self.sizes * centered_means**power))
            for power in range(3)
        )

        def segment_cost(start: int | slice, end: int | np.ndarray) -> np.ndarray:
            return (
                cum_squares[end]
                - cum_squares[start]
                - (cum_sum[end] - cum_sum[start]) ** 2
                / (cum_size[end] - cum_size[start])
            )

        min_costs = np.append(np.inf, segment_cost(0, np.arange(1, num_bins + 1)))
        backpointers = [np.zeros(num_bins + 1, dtype=int)]
        for num_segments in range(2, k + 1):
            min_costs, starts = _compute_next_dp_row(
                min_costs,
                segment_cost,
                first_end=num_bins if num_segments == k else num_segments,
            )
            backpointers.append(starts)

        boundaries = [num_bins]
        for starts in reversed(backpointers):
            boundaries.insert(0, starts[boundaries[0]])
        centroids = np.add.reduceat(self.totals, boundaries[:-1]) / np.add.reduceat(
            self.sizes, boundaries[:-1]
        )
        return centroids.tolist(), max(float(min_costs[num_bins]), 0.0)

    def fit(self, k: int, width: float) -> tuple[list[float], float | None]:
        """Return the optimal centroids and a smaller bin width to retry with, or None if the bins are fine enough."""
        centroids, cost = self.best_centroids(k)
        within_bin_sse = self.spreads[self.lows < self.highs].sum()
        if not within_bin_sse > _SPREAD_FRACTION * cost:
            return centroids, None
        return centroids, min(
            width / 2,
            math.sqrt(_SPREAD_FRACTION * (cost + within_bin_sse) / self.sizes.sum()),
        )


@dataclass(frozen=True)
class Fit:
    centroids: list[float]
    assignment: Assignment

    @property
    def cost(self) -> float:
        return float(self.assignment.costs.sum())


def assign_points(
    points: DataFrame, centroids: Sequence[float], weight: str | None = None
) -> Assignment:
    """Assign points to centroids with a full scan. This is the fallback when a histogram bin spans clusters."""
    indexes = [str(index) for index in range(len(centroids))]
    nearest_index = choose_nearest(
        "scaled_load", [sql_double_literal(centroid) for centroid in centroids], indexes
    )
    return Histogram.fetch(bin_points(points, nearest_index, weight=weight)).assign(
        centroids
    )


def fit_centroids(points: DataFrame, cluster_counts: Sequence[int]) -> dict[int, Fit]:
    """Fit k-means on `scaled_load` for each cluster count that does not exceed the number of distinct points."""
    fits, pending_widths = {}, dict.fromkeys(cluster_counts, _INITIAL_BIN_WIDTH)
    while pending_widths:
        width = min(pending_widths.values())
        histogram = Histogram.fetch(
            bin_points(points, expr(f"rint(scaled_load / {sql_double_literal(width)})"))
        )
        attempts = {k: histogram.fit(k, width) for k in pending_widths}
        pending_widths = {
            k: next_width for k, (_, next_width) in attempts.items() if next_width
        }
        for k, (centroids, _) in attempts.items():
            if k not in pending_widths and len(centroids) == k:
                fits[k] = Fit(
                    centroids,
                    histogram.assign(centroids) or assign_points(points, centroids),
                )
    return dict(sorted(fits.items()))


def fit_centroids_by(points: DataFrame, key: str, k: int) -> DataFrame:
    """Fit k-means on `scaled_load` for each non-null `key`, returning one row of ascending `centroids` per group.

    Each task receives a group's histogram, not its raw points. Groups with fewer than k distinct points are omitted.
    """

    def fit_group(bins: pa.Table) -> pa.Table:
        centroids, next_width = Histogram(bins).fit(k, bins["width"][0].as_py())
        return pa.table(
            {
                key: bins[key][:1],
                "centroids": [centroids],
                "width": pa.array([next_width], pa.float64()),
            }
        )

    schema = f"{key} {points.schema[key].dataType.simpleString()}, centroids array<double>, width double"
    pending_points = points.withColumn("width", lit(_INITIAL_BIN_WIDTH))
    result_df = None
    while True:
        bins = bin_points(
            pending_points, key, "width", expr("rint(scaled_load / width)").alias("bin")
        )
        fits, metrics = materialize_measuring(
            bins.groupBy(key).applyInArrow(fit_group, schema), open=count("width")
        )
        converged_df = fits.filter(f"width IS NULL AND size(centroids) = {k}").drop(
            "width"
        )
        result_df = converged_df if result_df is None else result_df.union(converged_df)
        if not metrics["open"]:
            return result_df
        pending_points = points.join(
            fits.filter("width IS NOT NULL").drop("centroids"), key
        )


def refine_fit(
    points: DataFrame, centroids: Sequence[float], max_iterations: int = MAX_ITERATIONS
) -> Fit:
    """Run Lloyd's algorithm from the given centroids until no point changes cluster.

    Empty clusters keep their centroid. Iterations that can be computed from the histogram trigger no Spark job.
    """
    histogram = Histogram.fetch(bin_points(points, expr(FIXED_BIN_EXPR)))
    centroids = np.array(centroids, dtype=float)
    prev_sizes = None
    for _ in range(max_iterations):
        assignment = histogram.assign(centroids) or assign_points(points, centroids)
        prev_centroids = centroids
        centroids = np.where(
            assignment.sizes, assignment.sums / assignment.sizes.clip(1), centroids
        )
        # Clusters are intervals, so unchanged sizes imply unchanged membership.
        if np.array_equal(assignment.sizes, prev_sizes):
            break
        prev_sizes = assignment.sizes
    costs = (
        assignment.costs - assignment.sizes * (centroids - prev_centroids) ** 2
    ).clip(0)
    return Fit(centroids.tolist(), Assignment(assignment.sizes, assignment.sums, costs))
