"""Event-time windowing and late event detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from clearlane.functions.clock import plus_seconds
from clearlane.operators.scoring import assign_panes
from clearlane.rules import DEFAULT_RULES, ScoringRules

GRACE_SECONDS = 30


def assign_event_time_panes(
    events: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Assign valid events to panes by `event_time`, which is `sent_at`, falling back to `arrived_at` when null."""
    return assign_panes(
        events.withColumn("event_time", coalesce("sent_at", "arrived_at")),
        rules,
        "event_time",
    )


def is_late(
    rules: ScoringRules = DEFAULT_RULES, grace_seconds: int = GRACE_SECONDS
) -> Column:
    """Return a predicate for events that arrived `grace_seconds` or more after their window ended.

    Lateness depends only on the event itself, not on the order in which events are read.
    """
    return col("arrived_at") >= plus_seconds(
        "window_start", rules.window_seconds + grace_seconds
    )
