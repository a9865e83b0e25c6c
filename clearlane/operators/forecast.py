"""Forecast whether a street will be HIGH in the next window using logistic regression on its recent history."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    exp,
    expr,
    lit,
    rint,
    unix_seconds,
)

from clearlane.model import HIGH
from clearlane.operators.ranking import get_distinct_values_at
from clearlane.operators.regression import INTERCEPT, LinearTerms
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.scratch import materialize_measuring

# Number of preceding windows in each lookback period, excluding the current window.
_LOOKBACK_WINDOWS = {"before": 1, "recent": 3, "usual": 30}
_BLOCK_WINDOWS = 720

_CURRENT_FEATURES = {
    "events_now": "event_count",
    "load_now": "load",
    "high_now": "high",
}
_HISTORY_FEATURES = {
    f"{column}_{name}": (column, lookback)
    for name, lookback in _LOOKBACK_WINDOWS.items()
    for column in ("load", "high")
}

FEATURES = (*_CURRENT_FEATURES, *_HISTORY_FEATURES)
TRAINING_FRACTION = 0.8


def with_history_features(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute features as of the window end, and the `went_high` label, for each pane and street.

    Each street's history is partitioned and sorted in blocks of 720 windows, with the required boundary
    rows replicated from adjacent blocks. Features are quantized on a logarithmic scale so that most
    examples share a feature vector with another.
    """
    offsets = -1, 0, max(_LOOKBACK_WINDOWS.values())
    first_block, current_block, last_block = (
        f"floor((turn + {offset}) / {_BLOCK_WINDOWS})" for offset in offsets
    )
    window_spec = Window.partitionBy(*rules.area, "street", "block").orderBy("turn")

    raw_features = {name: col(column) for name, column in _CURRENT_FEATURES.items()}
    for name, (column, lookback) in _HISTORY_FEATURES.items():
        raw_features[name] = coalesce(
            F.sum(column).over(window_spec.rangeBetween(-lookback, -1)), lit(0)
        )
    features = (
        (rint(3 * asinh(value)) / 3).alias(name) for name, value in raw_features.items()
    )
    went_high = F.max("high").over(window_spec.rangeBetween(1, 1)).eqNullSafe(1)
    return (
        levels.withColumn(
            "turn", expr(f"unix_seconds(window_start) div {rules.window_seconds}")
        )
        .selectExpr(
            "*",
            f"int(level = '{HIGH}') AS high",
            f"explode(sequence({first_block}, {last_block})) AS block",
        )
        .select("*", *features, went_high.alias("went_high"))
        .filter(f"block = {current_block}")
        .select(*rules.pane, "street", *FEATURES, "went_high")
    )


def split_by_time(
    examples: DataFrame, training_fraction: float = TRAINING_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, using the earliest `training_fraction` of windows for training.

    The latest window is excluded from both sets because its label is not yet known.
    """
    start = unix_seconds("window_start")
    cutoff, latest = get_distinct_values_at(
        examples.select(start.alias("second")),
        "second",
        lambda num_windows: [
            math.floor(training_fraction * (num_windows - 1)),
            num_windows - 1,
        ],
    )
    return examples.filter(start < lit(cutoff)), examples.filter(
        (start >= lit(cutoff)) & (start < lit(latest))
    )


def fit_forecast(training_set: DataFrame) -> tuple[LinearTerms, float]:
    """Fit the forecast model and return it with the `went_high` base rate, which serves as the baseline forecast."""
    grouped = training_set.groupBy(*FEATURES).agg(
        expr("avg(double(went_high)) AS label"), expr("count(*) AS repeats")
    )
    grouped, metrics = materialize_measuring(
        grouped, share=expr("sum(label * repeats) / sum(repeats)")
    )
    base_rate = metrics["share"] or 0.0
    if base_rate in (0, 1):
        return LinearTerms({INTERCEPT: math.inf if base_rate else -math.inf}), base_rate
    return LinearTerms.fit(grouped, FEATURES, "binomial"), base_rate


def predict_high_probability(model: LinearTerms) -> Column:
    return 1 / (1 + exp(-model.total()))
