"""A decision table that incrementally restates the panes affected by late-arriving events.

The table stores each street's totals with its decision, so a pane can be recomputed from just its stored rows
and the late events. Each merge appends a numbered revision containing the restated panes and the applied
event ids. Existing rows are never rewritten; a pane's latest revision supersedes them on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, least, lit, unix_date

from clearlane.functions.clock import utc_date
from clearlane.model import Model
from clearlane.operators import scoring
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.lateness import GRACE_SECONDS, assign_event_time_panes, is_late
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.folders import commit_folder, literal_path
from clearlane.sources.models import load_production_model
from clearlane.sources.scratch import materialize_measuring, create_scratch_folder
from clearlane.sources.store import (
    BATCH_PREFIX,
    list_batch_ids,
    read_table,
    replace_table,
    list_versions,
)
from clearlane.sources.tables import EVENTS


class DecisionTable:
    """Decisions in event-time windows, stored at `path` and partitioned by UTC `day`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ScoringRules = DEFAULT_RULES,
        grace_seconds: int = GRACE_SECONDS,
    ):
        self.spark = spark
        self.path = path
        self.rules = rules
        self._on_time = f"{path}/on_time"
        self._is_late = is_late(rules, grace_seconds)

    def write_on_time(self, events: DataFrame, model: Model) -> None:
        """Overwrite the table with decisions computed from on-time events only."""
        totals = scoring.aggregate_by_street(
            assign_event_time_panes(events, self.rules).filter(~self._is_late),
            self.rules,
        )
        replace_table(self._decide(totals, model), self._on_time, partitionBy="day")

    def merge_late(self, events: DataFrame, model: Model) -> int:
        """Restate the panes affected by unapplied late events and return the number of events merged."""
        revision = len(list_batch_ids(self.spark, self._revisions())) + 1
        late_events = assign_event_time_panes(events, self.rules).filter(self._is_late)
        pending = late_events.groupBy(
            *self.rules.pane, "street", "event_id", "severity"
        ).agg(count("*").alias("copies"))
        if revision > 1:
            applied = self.spark.read.parquet(self._in_all_revisions("applied"))
            applied = applied.groupBy("event_id").agg(F.sum("copies").alias("applied"))
            pending = pending.join(applied, "event_id", "left").withColumn(
                "copies", expr("copies - coalesce(applied, 0)")
            )
        day = unix_date(utc_date("window_start"))
        pending, metrics = materialize_measuring(
            pending.filter("copies > 0"),
            events=F.sum("copies"),
            days=array(F.min(day), F.max(day)),
        )
        if not metrics["events"]:
            return 0

        def write_revision(folder: str) -> str:
            existing = self.read().filter(unix_date("day").between(*metrics["days"]))
            self._restate(existing, pending, model).withColumn(
                "revision", lit(revision)
            ).write.parquet(f"{folder}/panes")
            pending.select("event_id", "copies").write.parquet(f"{folder}/applied")
            return f"{BATCH_PREFIX}{revision}"

        commit_folder(self.spark, self._revisions(), write_revision)
        return metrics["events"]

    def read(self) -> DataFrame:
        """Return the current decisions. `earlier_level` and `change` reflect the latest restatement of each row's pane."""
        totals_schema = "event_count bigint, severity_sum double, first_event_id bigint"
        on_time = read_table(
            self.spark,
            self._on_time,
            f"{scoring.decision_schema(self.rules)}, {totals_schema}, day date",
        )
        on_time = on_time.selectExpr(
            "*", "level AS earlier_level", "'unchanged' AS change", "0 AS revision"
        )
        if not list_batch_ids(self.spark, self._revisions()):
            return on_time
        revised = self.spark.read.schema(on_time.schema).parquet(
            self._in_all_revisions("panes")
        )
        latest_revisions = revised.groupBy(*self.rules.pane).agg(
            F.max("revision").alias("newest")
        )
        current = join_group_aggregates(
            on_time.union(revised), latest_revisions, self.rules.pane
        ).filter("revision = coalesce(newest, 0)")
        return current.drop("newest")

    def _revisions(self) -> str:
        """Return the revisions directory for the current version of the on-time table."""
        versions = list_versions(self.spark, self._on_time)
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no on-time decisions yet")
        return f"{self.path}/revisions/{versions[-1]}"

    def _in_all_revisions(self, subdir: str) -> str:
        return f"{literal_path(self._revisions())}/{BATCH_PREFIX}*/{subdir}"

    def _decide(self, totals: DataFrame, model: Model) -> DataFrame:
        return scoring.build_decisions(totals, model, self.rules).withColumn(
            "day", utc_date("window_start")
        )

    def _restate(
        self, existing: DataFrame, late_events: DataFrame, model: Model
    ) -> DataFrame:
        pane_keys = self.rules.pane
        outcome_expr = f"struct(load, {', '.join(self.rules.alternative_columns)})"
        existing = join_group_aggregates(
            existing, late_events.select(pane_keys).distinct(), pane_keys, "left_semi"
        ).selectExpr(
            *pane_keys,
            "street",
            *scoring.TOTAL_AGGREGATES,
            "level AS earlier_level",
            f"{outcome_expr} AS earlier_outcome",
        )
        late_totals = late_events.groupBy(*pane_keys, "street").agg(
            expr("sum(copies) AS late_count"),
            expr("sum(severity * copies) AS late_sum"),
            expr("min(event_id) AS late_id"),
        )
        merged_columns = {
            "event_count": expr("zeroifnull(event_count) + zeroifnull(late_count)"),
            "severity_sum": expr("zeroifnull(severity_sum) + zeroifnull(late_sum)"),
            "first_event_id": least("first_event_id", "late_id"),
        }
        totals = (
            existing.join(late_totals, [*pane_keys, "street"], "full")
            .withColumns(merged_columns)
            .select(existing.columns)
        )
        totals = shared(totals, "earlier_level", "earlier_outcome")
        change_expr = f"if(earlier_level IS NULL, 'inserted', if({outcome_expr} = earlier_outcome, 'unchanged', 'updated'))"
        restated = self._decide(scoring.with_load(totals, self.rules), model)
        return restated.withColumn("change", expr(change_expr)).drop("earlier_outcome")


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's late events into its on-time decisions and return each decision with its change type."""
    events = EVENTS.read(spark, data_dir)
    model = load_production_model(spark, data_dir)
    table = DecisionTable(spark, create_scratch_folder(spark, "decisions"))
    table.write_on_time(events, model)
    table.merge_late(events, model)
    return table.read().select(
        *DEFAULT_RULES.pane,
        "street",
        "load",
        "level",
        *DEFAULT_RULES.alternative_columns,
        "earlier_level",
        "change",
    )
