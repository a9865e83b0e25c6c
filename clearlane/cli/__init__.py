"""CLI entry point. Run `python -m clearlane COMMAND ...`, or pass the same arguments through `spark-submit`."""

import argparse
import logging
import signal
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clearlane.cli import batch, live
from clearlane.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clearlane", description="Road congestion analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets one"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    batch.commands.add_to(subparsers)
    live.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clearlane").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(args.master)
        # Restore the default SIGINT handler, since PySpark's turns Ctrl-C into an error in the interrupted call.
        signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        args.handler(spark, args)
    except KeyboardInterrupt:
        raise SystemExit(
            "interrupted; the same command resumes or redoes the job"
        ) from None
