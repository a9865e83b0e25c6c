"""The congestion model: a scaler and a few labelled centroids on the scaled load axis.

The model has only a few parameters, so they are inlined into the query plan as literals.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clearlane.functions.numbers import choose_nearest, sql_double_literal

# Congestion levels in ascending order.
LEVELS = LOW, MEDIUM, HIGH = ("LOW", "MEDIUM", "HIGH")

ACTIVE_MODEL_NAME = "current"


@dataclass(frozen=True)
class Scaler:
    """Standardizes loads. Defaults to the identity transform."""

    mean: float = 0.0
    scale: float = 1.0

    @classmethod
    def or_identity(cls, mean: float | None, scale: float | None) -> "Scaler":
        """Create a scaler, defaulting a missing mean to 0 and a missing or zero scale to 1."""
        return cls(mean or 0.0, scale or 1.0)

    def sql(self, load: str) -> str:
        return f"(({load}) - {sql_double_literal(self.mean)}) / {sql_double_literal(self.scale)}"

    def transform(self, load: str) -> Column:
        return expr(self.sql(load))


@dataclass(frozen=True)
class Cluster:
    cluster_id: int
    centroid: float
    label: str | None = None

    @property
    def level(self) -> str:
        """The cluster's congestion level. Unknown labels default to LOW so that they never trigger an alert."""
        return self.label if self.label in LEVELS else LOW


@dataclass(frozen=True)
class Model:
    """A scaler and its clusters. Clusters are sorted by id, so ties resolve to the lowest id."""

    scaler: Scaler
    clusters: tuple[Cluster, ...]
    name: str = ACTIVE_MODEL_NAME

    def __post_init__(self) -> None:
        if not self.clusters:
            raise ValueError(f"model {self.name!r} has no clusters")
        object.__setattr__(
            self, "clusters", tuple(sorted(self.clusters, key=lambda c: c.cluster_id))
        )

    @classmethod
    def labelled(
        cls, scaler: Scaler, centroids: Sequence[float], name: str = ACTIVE_MODEL_NAME
    ) -> "Model":
        """Create a model from three centroids, labelled LOW, MEDIUM and HIGH in ascending order."""
        ranked = enumerate(zip(sorted(centroids), LEVELS, strict=True))
        return cls(
            scaler,
            tuple(Cluster(rank, centroid, label) for rank, (centroid, label) in ranked),
            name,
        )

    @property
    def centroids(self) -> list[float]:
        return [cluster.centroid for cluster in self.clusters]

    def moved_to(self, centroids: Sequence[float], name: str) -> "Model":
        """Return a model with updated centroids and the same ids, labels and scaler."""
        updated = (
            replace(cluster, centroid=centroid)
            for cluster, centroid in zip(self.clusters, centroids, strict=True)
        )
        return Model(self.scaler, tuple(updated), name)

    def nearest_id(self, load: str) -> Column:
        """Return the nearest cluster's id for an unscaled load."""
        return self._choose(
            load, [f"{cluster.cluster_id:d}L" for cluster in self.clusters]
        )

    def nearest_centroid(self, load: str) -> Column:
        """Return the nearest cluster's centroid for an unscaled load."""
        return self._choose(
            load, [sql_double_literal(centroid) for centroid in self.centroids]
        )

    def level(self, load: str) -> Column:
        """Return the congestion level for an unscaled load."""
        return self._choose(load, [f"'{cluster.level}'" for cluster in self.clusters])

    def _choose(self, load: str, choices: Sequence[str]) -> Column:
        return choose_nearest(
            self.scaler.sql(load),
            [sql_double_literal(centroid) for centroid in self.centroids],
            choices,
        )
