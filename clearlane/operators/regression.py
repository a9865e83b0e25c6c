"""Linear and logistic regression models, fitted with MLlib and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from clearlane.functions.numbers import sql_double_literal
from clearlane.sources.scratch import cached, create_small_df

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, weight double"

# A small ridge penalty keeps the system solvable when features are constant or collinear.
_REG_PARAM = 1e-4
# Round weights so that floating-point summation order across tasks does not affect predictions.
_DECIMALS = 7
# Fits usually converge in about ten iterations, but never do when the labels are perfectly separable.
_MAX_ITERATIONS = 100
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class LinearTerms:
    """An intercept and one weight per feature column."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        feature_cols: Sequence[str],
        family: str = "gaussian",
    ) -> "LinearTerms":
        """Fit a model of `label` with `repeats` as the sample weight. Use the 'binomial' family for logistic regression."""
        feature_vector = array_to_vector(
            expr(f"CAST(array({', '.join(feature_cols)}) AS array<double>)")
        )
        estimator = GeneralizedLinearRegression(
            family=family,
            weightCol="repeats",
            regParam=_REG_PARAM,
            tol=10**-_DECIMALS,
            maxIter=_MAX_ITERATIONS,
        )
        with cached(
            training_df.select(feature_vector.alias("features"), "label", "repeats")
        ) as features_df:
            model = estimator.fit(
                features_df.coalesce(features_df.count() // _ROWS_PER_TASK + 1)
            )
        weights = zip(
            [INTERCEPT, *feature_cols],
            [model.intercept, *model.coefficients.toArray()],
            strict=True,
        )
        return cls({term: round(float(weight), _DECIMALS) for term, weight in weights})

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LinearTerms":
        return cls(dict(df.select("term", "weight").collect()))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.weights.items(), TERMS_SCHEMA)

    def total(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            f"{sql_double_literal(w)} * {1 if term == INTERCEPT else term}"
            for term, w in sorted(self.weights.items())
        )
        return expr(" + ".join(terms))
