"""Street load formulas. Either can be used for both training and scoring."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

LoadFormula = Callable[[str, str], Column]


def window_load(severity_sum: str, reports: str) -> Column:
    """Return the load within one window: the severity sum, regardless of the report count."""
    return expr(severity_sum)


def training_load(severity_sum: str, reports: str) -> Column:
    """Return the long-term load: squared mean severity times ln(1 + reports).

    Squaring gives severe congestion more weight, and the logarithm keeps report volume from dominating.
    """
    return expr(f"pow(({severity_sum}) / ({reports}), 2) * ln(1 + ({reports}))")
