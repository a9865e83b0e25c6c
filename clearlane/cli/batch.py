"""Commands that run a batch job or a query."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clearlane.catalog import all_queries
from clearlane.cli.options import (
    LOAD_FORMULAS,
    RETENTION_ARGS,
    RULE_ARGS,
    CommandRegistry,
    load_model_from_args,
    build_retention_policy,
    build_scoring_rules,
)
from clearlane.plans import (
    feed_reports,
    history,
    prediction,
    releasing,
    repair,
    scoring,
    training,
)
from clearlane.plans import ingest as ingest_jobs
from clearlane.plans.restatement import DecisionTable
from clearlane.sources.channels import MessageFolder, open_channel
from clearlane.sources.exports import read_exports
from clearlane.sources.store import read_table, replace_table
from clearlane.sources.tables import EVENTS, REPORTS
from clearlane.streaming import retention
from clearlane.streaming.runner import Run

commands = CommandRegistry()


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.events, EVENTS.schema)


def _read_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.reports, REPORTS.schema)


@commands.taking("folder", "destination", "--multiline", "--bad-files")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish complete records from CSV exports as JSON messages."""
    ingest_jobs.run_ingest(
        spark,
        args.folder,
        open_channel(args.destination),
        args.multiline,
        args.bad_files,
    )


@commands.taking("folder", "table", "--multiline")
def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into one typed table."""
    ingest_jobs.run_export_load(spark, args.folder, args.table, args.multiline)


@commands.taking("folder", "table", "--multiline")
def audit_exports(spark: SparkSession, args: Namespace) -> None:
    """Report which export files would be read, what data is missing, and what would be retained."""
    ingest_jobs.run_export_audit(spark, args.folder, args.table, args.multiline)


@commands.taking("reports", "output", "--max-metres", "--max-age")
def repair_reports(spark: SparkSession, args: Namespace) -> None:
    """Impute missing street and visibility values from nearby reports, and quarantine rows that remain incomplete."""
    repair.run_repair(
        _read_reports(spark, args), args.output, args.max_metres, args.max_age
    )


@commands.taking("messages", "output", "--on-invalid")
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode stored messages into an event table and a quarantine table."""
    ingest_jobs.run_decoding(
        MessageFolder(args.messages).read(spark), args.output, args.on_invalid
    )


@commands.taking(
    "folder",
    "models",
    "--model-name",
    "--fraction",
    "--cap",
    "--seed",
    "--load",
    "--multiline",
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a congestion model on a sample of CSV exports and save it."""
    sampling_args = (args.fraction, args.cap, args.seed)
    load_formula = LOAD_FORMULAS[args.load or "training"]
    io_args = args.folder, args.models, args.model_name
    training.run_sampled_training(
        spark, *io_args, *sampling_args, load_formula, args.multiline
    ).show()


@commands.taking("reports", "models", "--model-name", "--load")
def train_on_archive(spark: SparkSession, args: Namespace) -> None:
    """Train a congestion model on a full report table and save it."""
    training.run_training(
        _read_reports(spark, args),
        args.models,
        args.model_name,
        LOAD_FORMULAS[args.load or "training"],
    )


@commands.taking("reports", "table")
def train_per_city(spark: SparkSession, args: Namespace) -> None:
    """Train and save one congestion model per city."""
    training.run_city_training(_read_reports(spark, args), args.table)


@commands.taking("reports", "models", "new_name", "--model-name")
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Refine a saved model's centroids and save the result under a new name."""
    training.run_retraining(
        _read_reports(spark, args),
        args.models,
        args.new_name,
        load_model_from_args(spark, args),
    ).show()


@commands.taking("events", "models", "releases", "table", "--model-name", *RULE_ARGS)
def retrain_and_release(spark: SparkSession, args: Namespace) -> None:
    """Retrain on a feed's window loads, save the model comparison, and release the new model if it performs better."""
    tables = args.models, args.releases, args.table
    releasing.run_refit(
        _read_events(spark, args), *tables, build_scoring_rules(args), args.model_name
    ).show()


@commands.taking("decisions", *RULE_ARGS, "--file-bytes", "--grace")
def compact_decisions(spark: SparkSession, args: Namespace) -> None:
    """Compact a scoring stream's small output files into a daily history. Safe while the stream is running."""
    history.run_decision_compaction(
        spark, args.decisions, build_scoring_rules(args), args.file_bytes, args.grace
    )


@commands.taking("output", *RULE_ARGS, *RETENTION_ARGS)
def tidy_outputs(spark: SparkSession, args: Namespace) -> None:
    """Compact all of a scoring stream's outputs by day and expire old days. Safe while the stream is running."""
    retention.expire_and_compact_outputs(
        spark, Run(args.output), build_retention_policy(args), build_scoring_rules(args)
    )


@commands.taking("reports", "table")
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the street feature table."""
    training.run_feature_build(_read_reports(spark, args), args.table)


@commands.taking("folder", "table", "--delivery-id", "--multiline")
def merge_features(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge a delivery of CSV exports into the street feature table."""
    training.run_feature_merge(
        read_exports(spark, args.folder, args.multiline).records,
        args.table,
        args.delivery_id,
    )


@commands.taking("events", "models", "output", "--model-name", *RULE_ARGS, "--report")
def score(spark: SparkSession, args: Namespace) -> None:
    """Classify each street per window of stored events, and suggest alternative streets."""
    events = _read_events(spark, args)
    rules = build_scoring_rules(args)
    decisions = scoring.run_scoring(
        events, args.models, args.output, rules, args.model_name
    )
    if args.report:
        scoring.run_decision_report(decisions, args.output, rules)
        scoring.run_metrics_report(events, args.output, rules)


@commands.taking(
    "folder", "models", "output", "--model-name", *RULE_ARGS, "--multiline"
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Backtest a model on CSV exports, simulating the publish times of the ingest command."""
    paths = args.folder, args.models, args.output
    scoring.run_replay(
        spark,
        *paths,
        build_scoring_rules(args),
        args.model_name,
        multiline=args.multiline,
    )


@commands.taking("reports", "events", "output", *RULE_ARGS)
def train_and_score(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a report table, save it, and use it to score stored events."""
    scoring.run_training_and_scoring(
        _read_reports(spark, args),
        _read_events(spark, args),
        args.output,
        build_scoring_rules(args),
    )


@commands.taking("events", "models", "table", "--model-name", *RULE_ARGS)
def score_on_time(spark: SparkSession, args: Namespace) -> None:
    """Initialize a decision table from on-time events, allowing later restatement."""
    DecisionTable(spark, args.table, build_scoring_rules(args)).write_on_time(
        _read_events(spark, args), load_model_from_args(spark, args)
    )


@commands.taking("events", "models", "table", "--model-name", *RULE_ARGS)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate a decision table by merging in late events."""
    DecisionTable(spark, args.table, build_scoring_rules(args)).merge_late(
        _read_events(spark, args), load_model_from_args(spark, args)
    )


@commands.taking("events", "models", "output", "--model-name", *RULE_ARGS)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Train, save and evaluate a model that forecasts congestion in the next window."""
    prediction.run_forecast(
        _read_events(spark, args),
        load_model_from_args(spark, args),
        args.output,
        build_scoring_rules(args),
    )


@commands.taking("reports", "output")
def estimate_severity(spark: SparkSession, args: Namespace) -> None:
    """Train, save and evaluate a model that predicts report severity."""
    prediction.run_severity_model(_read_reports(spark, args), args.output)


@commands.taking("reports", "output")
def cluster_rhythms(spark: SparkSession, args: Namespace) -> None:
    """Cluster streets by their hourly congestion profiles."""
    prediction.run_rhythm_clustering(_read_reports(spark, args), args.output)


@commands.taking("events", "table")
def sketch_roads(spark: SparkSession, args: Namespace) -> None:
    """Save per-minute cardinality sketches of streets, and print distinct road counts for the latest days."""
    counts = feed_reports.run_road_sketching(_read_events(spark, args), args.table)
    counts.filter("grain = 'day'").orderBy("period_start", ascending=False).show()


@commands.taking()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """Print the name and description of every query."""
    for name, function in sorted(all_queries().items()):
        print(f"{name}: {function.__doc__}")


@commands.taking("name", "data_dir", "--to")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the standard tables in a data folder."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query named {args.name!r}; list-queries prints them all"
        )
    result = queries[args.name](spark, args.data_dir)
    if args.to:
        replace_table(result, args.to)
    else:
        result.show(truncate=False)
