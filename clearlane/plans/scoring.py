"""Batch scoring jobs that produce decisions, pane metrics and text reports, plus replay and train-then-score runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clearlane.functions.loads import training_load
from clearlane.functions.text import format_decision, metrics_block
from clearlane.model import ACTIVE_MODEL_NAME, Model
from clearlane.operators import codec, scoring
from clearlane.operators.pacing import LIVE_PACE, Pace, with_arrival_times
from clearlane.operators.spatial import locate_events
from clearlane.plans.ingest import report_missing_columns
from clearlane.plans.training import run_training
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES, ScoringRules
from clearlane.sources.channels import MessageFolder
from clearlane.sources.daily import DAY, with_day
from clearlane.sources.exports import with_sequence_number, read_exports
from clearlane.sources.models import load_model, load_production_model
from clearlane.sources.scratch import materialize, create_scratch_folder
from clearlane.sources.store import replace_table
from clearlane.sources.tables import EVENTS, MODELS, REPORTS


def run_scoring(
    events: DataFrame,
    model_table: str,
    output: str,
    rules: ScoringRules = DEFAULT_RULES,
    model_name: str = ACTIVE_MODEL_NAME,
) -> DataFrame:
    """Run batch scoring and overwrite the `decisions` table, partitioned by date."""
    model = load_model(events.sparkSession, model_table, model_name)
    return _write_decisions(scoring.score_events(events, model, rules), output)


def _write_decisions(decisions: DataFrame, output: str) -> DataFrame:
    return replace_table(
        with_day(decisions, "window_start"), f"{output}/decisions", partitionBy=DAY
    ).drop(DAY)


def run_decision_report(
    decisions: DataFrame, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Write one `line` of text per decision to the `decision_lines` folder."""
    lines = decisions.select(
        *rules.pane, "street", format_decision(rules).alias("line")
    )
    replace_table(lines.select("line"), f"{output}/decision_lines", file_format="text")
    return lines


def run_metrics_report(
    events: DataFrame, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Write the `metrics` table, and one `block` of text per pane to the `metrics_blocks` folder."""
    metrics = replace_table(
        scoring.pane_metrics(scoring.compute_street_totals(events, rules), rules),
        f"{output}/metrics",
    )
    blocks = metrics.withColumn("block", metrics_block(rules))
    replace_table(
        blocks.select("block"), f"{output}/metrics_blocks", file_format="text"
    )
    return blocks


def run_replay(
    spark: SparkSession,
    folder: str,
    model_table: str,
    output: str,
    rules: ScoringRules = DEFAULT_RULES,
    model_name: str = ACTIVE_MODEL_NAME,
    pace: Pace = LIVE_PACE,
    multiline: bool = False,
) -> DataFrame:
    """Backtest a model on CSV exports, simulating ingest arrival times without real delays.

    Publishes to a new folder under `messages`, scores those messages, and writes `decisions` and `metrics`.
    """
    model = load_model(spark, model_table, model_name)
    exports = read_exports(spark, folder, multiline)
    report_missing_columns(exports)
    publishable_records = exports.records.join(
        exports.files.filter("missing_columns IS NULL"), "file_path", "left_semi"
    )
    timestamped_records = with_arrival_times(
        with_sequence_number(publishable_records.drop("report_ref")), pace
    )

    channel = MessageFolder(f"{output}/messages/{uuid.uuid4().hex}")
    channel.publish(
        codec.encode_reports(
            timestamped_records.withColumnRenamed("seq", "message_id"),
            "message_id",
            "arrived_at",
        )
    )

    totals = materialize(
        scoring.compute_street_totals(
            codec.select_valid_events(codec.decode(channel.read(spark), "fail")), rules
        )
    )
    replace_table(scoring.pane_metrics(totals, rules), f"{output}/metrics")
    # Panes stay small because the rate limit allows only a few batches per window.
    decisions = scoring.build_decisions(totals, model, rules, small_panes=True).select(
        scoring.decision_columns(rules)
    )
    return _write_decisions(decisions, output)


def run_training_and_scoring(
    reports: DataFrame,
    events: DataFrame,
    output: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> tuple[Model, DataFrame]:
    """Fit a model, save it to `models`, then reload it to score the events and write `decisions`."""
    model_table = f"{output}/models"
    trained = run_training(reports, model_table)
    return trained.model, run_scoring(events, model_table, output, rules)


def reroute_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's congestion level per window and bucket, with up to two alternatives if congested."""
    return run_scoring(
        EVENTS.read(spark, data_dir),
        MODELS.path(data_dir),
        create_scratch_folder(spark, "scoring"),
    )


def train_then_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archive and return its decisions for the event feed, along with its centroids."""
    reports = REPORTS.read(spark, data_dir)
    events = EVENTS.read(spark, data_dir)
    model, decisions = run_training_and_scoring(
        reports, events, create_scratch_folder(spark, "scoring")
    )
    centroids = (
        lit(cluster.centroid).alias(f"{cluster.level.lower()}_centroid")
        for cluster in model.clusters
    )
    return decisions.select(
        *DEFAULT_RULES.pane,
        "street",
        "load",
        "scaled_load",
        *centroids,
        "level",
        *DEFAULT_RULES.alternative_columns,
    )


def local_reroute_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions per grid cell instead of per bucket, so that alternatives are near the congested street."""
    decisions = scoring.score_events(
        EVENTS.read(spark, data_dir),
        load_production_model(spark, data_dir),
        PER_CELL_RULES,
    )
    return decisions.drop("window_end", "cluster_id")


def reroute_with_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions based on the training load formula, with the severity-sum level for comparison."""
    model = load_production_model(spark, data_dir)
    rules = ScoringRules(load=training_load)
    decisions = scoring.build_decisions(
        scoring.compute_street_totals(EVENTS.read(spark, data_dir), rules), model, rules
    )
    level_columns = "level", model.level("severity_sum").alias("sum_level")
    return decisions.select(
        *rules.pane,
        "street",
        "load",
        "scaled_load",
        *level_columns,
        *rules.alternative_columns,
    )


def spatial_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's grid cell and the bucket that downstream results are grouped by."""
    return locate_events(EVENTS.read(spark, data_dir)).select(
        "event_id", "cell_x", "cell_y", "bucket"
    )


def rank_streets_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank streets by ascending load within each window and bucket."""
    totals = scoring.compute_street_totals(EVENTS.read(spark, data_dir))
    return scoring.with_load_rank(
        totals.select(
            *DEFAULT_RULES.pane, "street", "event_count", "load", "first_event_id"
        )
    )


def decision_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision formatted as a line of the operator report."""
    return run_decision_report(
        reroute_decisions(spark, data_dir), create_scratch_folder(spark, "report")
    )


def metrics_report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pane's metrics along with its text block in the operator report."""
    return run_metrics_report(
        EVENTS.read(spark, data_dir), create_scratch_folder(spark, "report")
    ).drop("window_end")
