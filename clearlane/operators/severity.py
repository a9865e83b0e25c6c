"""Predict a report's severity from its street, location, time and visibility."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    weekday,
)

from clearlane.functions.clock import DAY, utc_date, utc_hour
from clearlane.functions.geo import grid_index
from clearlane.functions.numbers import sql_double_literal
from clearlane.operators.joins import join_group_aggregates
from clearlane.operators.patterns import VISIBILITY_BANDS, visibility_band
from clearlane.operators.regression import INTERCEPT, LinearTerms
from clearlane.sources.scratch import materialize_measuring, create_small_df

STORED_SCHEMA = "part string, name string, value double"

_GROUP_COLUMNS = ("street", "place")
# Smoothing weight: the number of pseudo-observations used to shrink each group mean toward the global mean.
_PRIOR_REPORTS = 10
_FOLDS = 5

_NUMERIC_FEATURES = ("street_effect", "place_effect", "trend")
_INDICATORS = {
    "on_weekend": "weekend",
    **{f"hour_{hour}": f"hour = {hour}" for hour in range(1, 24)},
    **{f"visibility_{band}": f"band = '{band}'" for band in VISIBILITY_BANDS},
}


def _with_group_columns(reports: DataFrame) -> DataFrame:
    """Add the grid cell (`place`), calendar fields, visibility band and fold.

    Reports from the same day share a fold because they often describe the same traffic jam.
    """
    return reports.withColumns(
        {
            "place": array(grid_index("start_lat"), grid_index("start_lng")).cast(
                "string"
            ),
            "hour": utc_hour("start_time"),
            "weekend": weekday(utc_date("start_time")) >= 5,
            "band": visibility_band(),
            "fold": expr(f"pmod(unix_seconds(start_time) div {DAY}, {_FOLDS})"),
        }
    )


@dataclass(frozen=True)
class SeverityModel:
    """A linear model over calendar and visibility features and target-encoded street and place.

    `effects` holds the smoothed deviation from the global mean as `value`, keyed by group column (`part`) and
    category (`name`). `limits` holds the training severity and time ranges, used to prevent extrapolation.
    """

    effects: DataFrame
    terms: LinearTerms
    limits: dict[str, float]

    @classmethod
    def fit(cls, reports: DataFrame) -> "SeverityModel | None":
        """Fit on reports that have a street, a start_time and a finite severity. Return None for empty input.

        Street and place effects are computed out of fold during training, so target leakage does not inflate
        their weights. Reports with nearly equal features are aggregated, so the size of the regression input
        grows very little with the archive.
        """
        train_df = _with_group_columns(reports)
        entries_sql = ", ".join(
            f"'{group_col}', {group_col}" for group_col in _GROUP_COLUMNS
        )
        fold_stats, limits = materialize_measuring(
            train_df.selectExpr(
                "*",
                f"explode(map({entries_sql})) AS (part, name)",
                "double(unix_seconds(start_time)) AS second",
            )
            .groupBy("part", "name", "fold")
            .agg(
                count("*").alias("size"),
                F.sum("severity").alias("total"),
                F.min("severity").alias("low"),
                F.max("severity").alias("high"),
                F.min("second").alias("since"),
                F.max("second").alias("until"),
            ),
            mean=expr("sum(total) / sum(size)"),
            low=F.min("low"),
            high=F.max("high"),
            since=F.min("since"),
            until=F.max("until"),
        )
        if limits["mean"] is None:
            return None

        fold_stats = fold_stats.withColumn(
            "excess", col("total") - col("size") * limits["mean"]
        )
        effects = fold_stats.groupBy("part", "name").agg(
            expr(f"sum(excess) / (sum(size) + {_PRIOR_REPORTS}) AS value")
        )
        group_window = Window.partitionBy("part", "name")
        oof_excess, oof_count = (
            F.sum(name).over(group_window) - col(name) for name in ("excess", "size")
        )
        oof_effects = fold_stats.select(
            "part",
            "name",
            "fold",
            (oof_excess / (oof_count + _PRIOR_REPORTS)).alias("value"),
        )
        rounded_cols = (
            expr(f"rint({feature} * 8) / 8").alias(feature)
            for feature in _NUMERIC_FEATURES
        )
        feature_bins = _with_numeric_features(train_df, oof_effects, limits).groupBy(
            *rounded_cols, "hour", "weekend", "band"
        )
        feature_bins, label_stats = materialize_measuring(
            feature_bins.agg(
                avg("severity").alias("label"), count("*").alias("repeats")
            ),
            vary=expr("min(label) < max(label)"),
        )
        if not label_stats["vary"]:
            return cls(effects, LinearTerms({INTERCEPT: limits["mean"]}), limits)
        return cls(
            effects,
            LinearTerms.fit(
                _with_indicators(feature_bins), [*_NUMERIC_FEATURES, *_INDICATORS]
            ),
            limits,
        )

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add expected_severity to reports that have a street and a start_time."""
        features = _with_indicators(
            _with_numeric_features(
                _with_group_columns(reports), self.effects, self.limits
            )
        )
        prediction = greatest(
            lit(self.limits["low"]), least(lit(self.limits["high"]), self.terms.total())
        )
        return features.select(*reports.columns, prediction.alias("expected_severity"))

    def to_rows(self) -> DataFrame:
        """Serialize the model to a single DataFrame so it can be saved in one write."""
        parts = {"term": self.terms.weights, "limit": self.limits}
        param_rows = (
            (part, name, value)
            for part, values in parts.items()
            for name, value in values.items()
        )
        return self.effects.union(
            create_small_df(self.effects.sparkSession, param_rows, STORED_SCHEMA)
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "SeverityModel":
        parts = {"term": {}, "limit": {}}
        for part, name, value in df.filter(col("part").isin(*parts)).collect():
            parts[part][name] = value
        return cls(
            df.filter(col("part").isin(*_GROUP_COLUMNS)),
            LinearTerms(parts["term"]),
            parts["limit"],
        )


def _with_numeric_features(
    df: DataFrame, effects: DataFrame, limits: dict[str, float]
) -> DataFrame:
    """Add the street and place effects (0 if unseen) and `trend`, in years relative to the end of training."""
    for group_col in _GROUP_COLUMNS:
        lookup_df = effects.filter(col("part") == group_col).drop("part")
        lookup_df = lookup_df.withColumnsRenamed(
            {"name": group_col, "value": f"{group_col}_effect"}
        )
        df = join_group_aggregates(df, lookup_df, lookup_df.columns[:-1]).fillna(
            {f"{group_col}_effect": 0}
        )
    min_time = sql_double_literal(limits["since"])
    max_time = sql_double_literal(limits["until"])
    clamped_time = f"greatest({min_time}, least({max_time}, unix_seconds(start_time)))"
    return df.withColumn("trend", expr(f"({clamped_time} - {max_time}) / {365 * DAY}"))


def _with_indicators(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"int({condition}) AS {name}" for name, condition in _INDICATORS.items())
    )
