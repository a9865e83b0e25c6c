"""Shared CLI arguments and helpers that build objects from their parsed values."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from clearlane.functions.loads import training_load, window_load
from clearlane.model import ACTIVE_MODEL_NAME, Model
from clearlane.operators import sampling
from clearlane.operators.pacing import LIVE_PACE
from clearlane.plans import repair
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.daily import TARGET_FILE_BYTES, READER_GRACE_SECONDS
from clearlane.sources.models import load_model
from clearlane.streaming.retention import Retention

Handler = Callable[[SparkSession, Namespace], None]

LOAD_FORMULAS = {"sum": window_load, "training": training_load}

# A window is emitted one micro-batch after it closes, so windowed jobs use a short trigger interval.
WINDOWED_INTERVAL_SECONDS = 1

_CHANNEL_HELP = "kafka://HOST:PORT/TOPIC, or a message folder"

ARGUMENTS: dict[str, dict[str, Any]] = {
    "folder": {"help": "folder with .csv exports at any depth"},
    "reports": {"help": "table of archived reports"},
    "events": {"help": "table of decoded events"},
    "messages": {"help": "message folder, or table of raw messages"},
    "models": {"help": "model table"},
    "releases": {"help": "table of model releases"},
    "decisions": {"help": "decision table of a scoring stream"},
    "table": {"help": "table to write"},
    "output": {"help": "folder for the job's tables and, for a stream, its checkpoint"},
    "source": {"help": _CHANNEL_HELP},
    "destination": {"help": _CHANNEL_HELP},
    "name": {"help": "name of a query, as list-queries prints it"},
    "new_name": {"help": "name for the new model"},
    "data_dir": {"help": "folder with the standard tables"},
    "--to": {
        "metavar": "TABLE",
        "help": "table to write, instead of printing the first rows",
    },
    "--model-name": {
        "default": ACTIVE_MODEL_NAME,
        "help": "name of the model in the model table",
    },
    "--window-seconds": {
        "type": int,
        "default": DEFAULT_RULES.window_seconds,
        "help": "window length",
    },
    "--grid-size": {
        "type": float,
        "default": DEFAULT_RULES.grid_size,
        "help": "side of a grid cell in degrees",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_RULES.buckets,
        "help": "number of buckets, or 0 to score per cell",
    },
    "--alternatives": {
        "type": int,
        "default": DEFAULT_RULES.alternatives,
        "help": "streets offered to a congested one",
    },
    "--load": {
        "choices": LOAD_FORMULAS,
        "help": "load formula; by default 'sum' in scoring and 'training' in training",
    },
    "--fraction": {
        "type": float,
        "default": sampling.FRACTION,
        "help": "share of the records to draw",
    },
    "--cap": {"type": int, "default": sampling.CAP, "help": "most records to train on"},
    "--seed": {"type": int, "default": sampling.SEED, "help": "seed of the draw"},
    "--multiline": {"action": "store_true", "help": "let quoted CSV fields span lines"},
    "--bad-files": {
        "metavar": "TABLE",
        "help": "table for the files that lack a required column",
    },
    "--max-metres": {
        "type": float,
        "default": repair.MAX_METRES,
        "help": "how far away a street may be taken from",
    },
    "--max-age": {
        "type": int,
        "default": repair.MAX_AGE_SECONDS,
        "help": "seconds for which a visibility holds",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size to aim for in merged files",
    },
    "--grace": {
        "type": float,
        "default": READER_GRACE_SECONDS,
        "help": "seconds that merged pieces stay readable",
    },
    "--keep-days": {
        "type": int,
        "help": "days of output to keep, up to the latest with a decision (default: all)",
    },
    "--delivery-id": {
        "help": "what to recognize this delivery by, instead of a checksum of its rows"
    },
    "--report": {
        "action": "store_true",
        "help": "also write pane metrics and the text report",
    },
    "--on-invalid": {
        "choices": ["quarantine", "fail"],
        "default": "quarantine",
        "help": "what a bad message does",
    },
    "--rows": {
        "type": int,
        "default": LIVE_PACE.batch_rows,
        "help": "most reports in a lot",
    },
    "--lots": {
        "type": int,
        "default": 1,
        "help": "lots to publish, in parallel, per interval",
    },
    "--console-lines": {
        "type": int,
        "default": 0,
        "help": "entries of each batch's report to print",
    },
    "--interval": {
        "type": float,
        "help": f"seconds between batches (default: {WINDOWED_INTERVAL_SECONDS} for a job with windows, "
        f"else {LIVE_PACE.interval_seconds})",
    },
    "--until": {
        "choices": ["stopped", "caught-up", "end"],
        "default": "stopped",
        "help": "run until stopped; until caught up, leaving windows open; or to the end of the feed, closing all",
    },
    "--start": {
        "choices": ["latest", "earliest"],
        "default": "latest",
        "help": "where a first start joins the source",
    },
    "--limit": {
        "type": int,
        "help": "most messages of a topic, or files of a folder, per batch",
    },
    "--disorder": {
        "type": int,
        "help": "seconds to hold a window for rows out of order (default: its length)",
    },
    "--idle": {
        "type": float,
        "help": "seconds without input after which open windows close (default: their length)",
    },
    "--stored": {
        "action": "store_true",
        "help": "replay a finished folder whole, in order of arrival, to its end",
    },
    "--batch-bytes": {
        "type": int,
        "help": "most bytes of Parquet in a batch of such a replay (default: 16 MB a core)",
    },
    "--wall-clock": {
        "action": "store_true",
        "help": "window by the time of processing instead of arrival",
    },
    "--decoded": {
        "action": "store_true",
        "help": "the source is a folder of decoded events, read from its start",
    },
}

RULE_ARGS = ("--window-seconds", "--grid-size", "--buckets", "--alternatives", "--load")
RETENTION_ARGS = ("--keep-days", "--grace", "--file-bytes")


class CommandRegistry:
    """Registry of CLI handlers and their arguments. Each handler's name and docstring become its command and help text."""

    def __init__(self) -> None:
        self._handlers: dict[Handler, tuple[str, ...]] = {}

    def taking(self, *arguments: str) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._handlers[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, arguments in self._handlers.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(handler=handler)
            for argument in arguments:
                action = parser.add_argument(argument, **ARGUMENTS[argument])
                if action.default:
                    action.help += " (default: %(default)s)"


def build_scoring_rules(args: Namespace) -> ScoringRules:
    load_formula = LOAD_FORMULAS[args.load or "sum"]
    return ScoringRules(
        args.window_seconds,
        args.grid_size,
        args.buckets or None,
        args.alternatives,
        load_formula,
    )


def build_retention_policy(args: Namespace) -> Retention:
    return Retention(args.keep_days, args.grace, args.file_bytes)


def load_model_from_args(spark: SparkSession, args: Namespace) -> Model:
    return load_model(spark, args.models, args.model_name)
