"""Configuration for windowing, spatially grouping and scoring the event feed."""

from dataclasses import dataclass

from clearlane.functions.geo import GRID_SIZE
from clearlane.functions.loads import LoadFormula, window_load


@dataclass(frozen=True)
class ScoringRules:
    """Parameters for turning events into rerouting decisions.

    Streets are compared within a *pane*: one time window in one area. An area is one of `buckets`
    hash buckets of grid cells, or a single cell if `buckets` is None. For each congested street,
    up to `alternatives` other streets in the same pane are suggested.
    """

    window_seconds: int = 10
    grid_size: float = GRID_SIZE
    buckets: int | None = 3
    alternatives: int = 2
    load: LoadFormula = window_load

    def __post_init__(self) -> None:
        for name in ("window_seconds", "grid_size", "buckets", "alternatives"):
            value = getattr(self, name)
            if value is not None and not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")

    @property
    def area(self) -> list[str]:
        """The key columns that identify an area."""
        return ["bucket"] if self.buckets else ["cell_x", "cell_y"]

    @property
    def area_schema(self) -> str:
        return "bucket int" if self.buckets else "cell_x bigint, cell_y bigint"

    @property
    def pane(self) -> list[str]:
        """The key columns that identify a pane."""
        return ["window_start", *self.area]

    @property
    def alternative_columns(self) -> list[str]:
        """The columns that hold a decision's alternatives, best first."""
        return [f"alternative_{rank}" for rank in range(1, self.alternatives + 1)]


DEFAULT_RULES = ScoringRules()
PER_CELL_RULES = ScoringRules(buckets=None)
