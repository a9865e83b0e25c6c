"""Model persistence. A model table has one row per model and cluster."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from clearlane.model import ACTIVE_MODEL_NAME, Cluster, Model, Scaler
from clearlane.sources.folders import Location
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import read_table, replace_table
from clearlane.sources.tables import MODELS

# Models are embedded in the query plan as literals, so exceeding this row count is treated as an error.
MAX_MODEL_ROWS = 100_000


class MissingModelError(LookupError):
    """Raised when a required model is not in the model table."""


def models_from_rows(df: DataFrame) -> dict[str, Model]:
    """Build models keyed by name. The optional scaler is read from the row with each model's lowest cluster ID."""
    rows = df.coalesce(1).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"more than {MAX_MODEL_ROWS} model rows: load the models by name"
        )
    rows_by_model: dict[str, dict[int, Row]] = defaultdict(dict)
    for row in rows:
        rows_by_model[row.model_name][row.cluster_id] = row
    return {
        name: _build_model(name, rows_by_cluster)
        for name, rows_by_cluster in sorted(rows_by_model.items())
    }


def _build_model(name: str, rows_by_cluster: dict[int, Row]) -> Model:
    first_row = rows_by_cluster[min(rows_by_cluster)]
    clusters = tuple(
        Cluster(row.cluster_id, row.centroid, row.cluster_label)
        for row in rows_by_cluster.values()
    )
    return Model(
        Scaler.or_identity(first_row.scaler_mean, first_row.scaler_scale),
        clusters,
        name,
    )


def models_to_df(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    rows = (
        (
            model.name,
            cluster.cluster_id,
            cluster.centroid,
            cluster.label,
            model.scaler.mean,
            model.scaler.scale,
        )
        for model in models
        for cluster in model.clusters
    )
    return create_small_df(spark, rows, MODELS.schema)


def load_models(
    spark: SparkSession, table: str, names: Iterable[str] | None = None
) -> dict[str, Model]:
    """Load stored models, optionally filtered by `names`. Unknown names are ignored."""
    if not Location(spark, table).has_content():
        return {}
    df = read_table(spark, table, MODELS.schema)
    return models_from_rows(
        df if names is None else df.filter(col("model_name").isin(list(names)))
    )


def require_model(models: dict[str, Model], name: str = ACTIVE_MODEL_NAME) -> Model:
    if name not in models:
        raise MissingModelError(f"no model named {name!r} is stored")
    return models[name]


def load_model(spark: SparkSession, table: str, name: str = ACTIVE_MODEL_NAME) -> Model:
    return require_model(load_models(spark, table, [name]), name)


def load_production_model(spark: SparkSession, data_dir: str) -> Model:
    return load_model(spark, MODELS.path(data_dir))


def save_model(spark: SparkSession, model: Model, table: str) -> None:
    """Upsert a model by name, saving its centroids, scaler and labels in one write. Other models are preserved."""
    models = load_models(spark, table) | {model.name: model}
    replace_table(models_to_df(spark, models.values()), table)
