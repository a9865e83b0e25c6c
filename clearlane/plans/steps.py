"""Intermediate results of ingest, training and scoring, for tracing an output back to its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearlane.functions.clock import format_utc_timestamp
from clearlane.functions.text import format_decision, metrics_block
from clearlane.operators import cleaning, codec, features, scoring, spatial, training
from clearlane.plans.training import run_training
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES
from clearlane.sources.channels import MessageFolder
from clearlane.sources.exports import parse_exports
from clearlane.sources.models import load_model, load_production_model, save_model
from clearlane.sources.scratch import create_scratch_folder, create_small_df
from clearlane.sources.store import read_table
from clearlane.sources.tables import CSV_LINES, EVENTS, MESSAGES, MODELS, REPORTS

_PANE = DEFAULT_RULES.pane


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record into typed columns, keeping its source file and line number."""
    return parse_exports(CSV_LINES.read(spark, data_dir)).records.withColumnRenamed(
        "line_order", "line_no"
    )


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five columns that ingest uses from the archived reports."""
    return cleaning.select_report_columns(REPORTS.read(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports that are missing any of the five required values."""
    return cleaning.filter_complete_reports(project_events(spark, data_dir))


def rename_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete reports with message field names, which omit the unit suffix on visibility."""
    return codec.select_message_fields(drop_incomplete(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete report as JSON and return the payload along with its decoded values."""
    return codec.decode_reports(codec.encode_reports(drop_incomplete(spark, data_dir)))


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the encoded reports to a message folder, then read them back and decode them."""
    channel = MessageFolder(create_scratch_folder(spark, "messages"))
    channel.publish(codec.encode_reports(drop_incomplete(spark, data_dir)))
    return codec.decode_reports(channel.read(spark))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status and decoded values without writing them."""
    return codec.decode(
        MESSAGES.read(spark, data_dir).select("message_id", "payload")
    ).drop("payload")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid messages to typed events."""
    return codec.select_valid_events(codec.decode(MESSAGES.read(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street and severity of every report that has both."""
    return cleaning.training_reports(REPORTS.read(spark, data_dir)).select(
        "street", "severity"
    )


def _read_street_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.aggregate_loads(REPORTS.read(spark, data_dir), "street")


def street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean severity and report count per street."""
    return _read_street_loads(spark, data_dir).select(
        "street", "avg_severity", "vehicle_count"
    )


def training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's historical load."""
    return _read_street_loads(spark, data_dir).select("street", "traffic_load")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of the street loads."""
    return _read_street_loads(spark, data_dir).agg(*features.scaler_aggregates())


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each street's historical load with the production model's scaler."""
    scaler = load_production_model(spark, data_dir).scaler
    return training_load(spark, data_dir).withColumn(
        "scaled_load", scaler.transform("traffic_load")
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters to the standardized street loads and return each one's centroid, street count and cost."""
    fit = training.train(REPORTS.read(spark, data_dir)).fit
    rows = zip(
        fit.centroids, fit.assignment.sizes.tolist(), fit.assignment.costs.tolist()
    )
    return create_small_df(spark, rows, "centroid double, streets bigint, cost double")


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted cluster's congestion label and its minimum and maximum street load."""
    trained = training.train(REPORTS.read(spark, data_dir))
    cluster_columns = {
        "cluster_id": trained.model.nearest_id("traffic_load"),
        "label": trained.model.level("traffic_load"),
    }
    clusters = trained.points.features.withColumns(cluster_columns).groupBy(
        *cluster_columns
    )
    return clusters.agg(
        F.min("traffic_load").alias("min_load"), F.max("traffic_load").alias("max_load")
    )


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the archive, save it, and return the resulting model table rows."""
    table = create_scratch_folder(spark, "models")
    run_training(REPORTS.read(spark, data_dir), table)
    return read_table(spark, table, MODELS.schema)


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a copy of the production model, then use it to classify each street's historical load."""
    table = create_scratch_folder(spark, "models")
    save_model(spark, load_production_model(spark, data_dir), table)
    return training_load(spark, data_dir).withColumn(
        "level", load_model(spark, table).level("traffic_load")
    )


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's coordinates and grid cell."""
    cells = spatial.locate_events(EVENTS.read(spark, data_dir), PER_CELL_RULES)
    return cells.select("event_id", "lat", "lon", "cell_x", "cell_y")


def spatial_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket of every grid cell that has events."""
    return spatial.with_bucket(
        grid_cell(spark, data_dir).select("cell_x", "cell_y").distinct()
    )


def key_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid event to the window and bucket in which it is scored."""
    return scoring.assign_panes(EVENTS.read(spark, data_dir)).select(
        *_PANE, "event_id", "street", "severity"
    )


def window_street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's event count, severity sum and first event per pane."""
    return scoring.compute_street_totals(EVENTS.read(spark, data_dir)).drop("load")


def window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's load per pane."""
    return scoring.compute_street_totals(EVENTS.read(spark, data_dir)).select(
        *_PANE, "street", "load"
    )


def _read_street_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.compute_street_levels(
        EVENTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's scaled load and nearest cluster per pane."""
    return _read_street_levels(spark, data_dir).select(
        *_PANE, "street", "scaled_load", "cluster_id"
    )


def classify_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's cluster and corresponding congestion level per pane."""
    return _read_street_levels(spark, data_dir).select(
        *_PANE, "street", "cluster_id", "level"
    )


def rank_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pane's streets by ascending scaled load, the order in which alternatives are suggested."""
    ranked = scoring.with_load_rank(
        _read_street_levels(spark, data_dir).select(
            *_PANE, *scoring.LOAD_ORDER, "scaled_load"
        )
    )
    return ranked.select(*_PANE, "street", "scaled_load", "load_rank")


def reroute_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each congested street with its suggested alternatives."""
    decisions = scoring.with_alternatives(_read_street_levels(spark, data_dir))
    return decisions.filter("level = 'HIGH'").select(
        *_PANE, "street", *DEFAULT_RULES.alternative_columns
    )


def format_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each decision as a line of text without writing it."""
    return scoring.with_alternatives(_read_street_levels(spark, data_dir)).select(
        *_PANE, "street", format_decision().alias("line")
    )


def _read_pane_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.pane_metrics(
        scoring.compute_street_totals(EVENTS.read(spark, data_dir))
    )


def window_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per pane."""
    return _read_pane_metrics(spark, data_dir).select(*_PANE, "events")


def window_unique_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct streets per pane."""
    return _read_pane_metrics(spark, data_dir).select(*_PANE, "unique_roads")


def window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pane's throughput in events per second over its window."""
    return _read_pane_metrics(spark, data_dir).select(*_PANE, "throughput")


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pane's window start and end, formatted as in the report."""
    bounds = format_utc_timestamp("window_start").alias(
        "start_text"
    ), format_utc_timestamp("window_end").alias("end_text")
    return _read_pane_metrics(spark, data_dir).select(*_PANE, *bounds)


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pane's metrics as a block of text without writing it."""
    return _read_pane_metrics(spark, data_dir).select(
        *_PANE, metrics_block().alias("block")
    )
