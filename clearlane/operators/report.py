"""Operator report formatting: each pane's decision lines, followed by a metrics block between blank lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    inline_outer,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    when,
)

from clearlane.functions.text import (
    LATENCY_TEMPLATE,
    format_decision,
    line_count,
    metrics_block,
)
from clearlane.operators.scoring import throughput
from clearlane.rules import DEFAULT_RULES, ScoringRules


def sort_for_report(
    decisions: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Partition and sort decisions, which must include their totals, so that no output needs another shuffle.

    Rows are range-partitioned by pane, so panes stay whole and in order. Within a pane, streets are sorted by
    their first event. Adds the formatted `text`, its line count `lines`, the 1-based `position`, the per-pane
    running totals `lines_so_far` and `events`, and an `is_last` flag. Text is formatted after the
    shuffle to keep it out of both the shuffle and the range sampling.
    """
    pane_window = Window.partitionBy(*rules.pane).orderBy("first_event_id", "street")
    running_window = pane_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_df = decisions.repartitionByRange(*rules.pane).withColumn(
        "text", format_decision(rules)
    )
    return formatted_df.withColumn("lines", line_count("text")).withColumns(
        {
            "position": row_number().over(pane_window),
            "lines_so_far": F.sum("lines").over(running_window),
            "events": F.sum("event_count").over(running_window),
            "is_last": lead("lines").over(pane_window).isNull(),
        }
    )


def build_report_entries(
    sorted_decisions: DataFrame,
    latency_seconds: float,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Build report entries from the output of `sort_for_report`.

    Each entry has its pane, `position`, `kind`, `text`, `first_line` within the pane and `lines`. The metrics
    block is emitted right after a pane's last decision, so every entry stays in its pane's partition.
    """

    def build_entry(
        position: Column, kind: str, text: Column, first_line: Column, lines: Column
    ) -> Column:
        fields = {
            "position": position,
            "kind": lit(kind),
            "text": text,
            "first_line": first_line,
            "lines": lines,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    position, lines, cumulative_lines = map(col, ("position", "lines", "lines_so_far"))
    metrics_text = concat(
        lit("\n"), metrics_block(rules, f"{latency_seconds:.6f}D"), lit("\n")
    )
    decision_entry = build_entry(
        position, "decision", col("text"), cumulative_lines - lines, lines
    )
    metrics_entry = build_entry(
        position + 1, "metrics", col("block"), cumulative_lines, line_count("block")
    )
    metrics_df = sorted_decisions.withColumns(
        {"unique_roads": position, "throughput": throughput(rules)}
    )
    entries = when(col("is_last"), array(decision_entry, metrics_entry)).otherwise(
        array(decision_entry)
    )
    return metrics_df.withColumn("block", when(col("is_last"), metrics_text)).select(
        *rules.pane, inline_outer(entries)
    )


def extract_latency(entries: DataFrame) -> DataFrame:
    """Extract `latency_seconds` from metrics blocks and replace the `text` column with `entry`.

    In `entry`, metrics blocks have their surrounding blank lines trimmed and the latency masked with '#'.
    """
    prefix, suffix = LATENCY_TEMPLATE.split("%s")
    latency_pattern = f"(?<={prefix})[0-9.]+(?={suffix})"
    is_metrics = col("kind") == "metrics"
    masked_text = regexp_replace(btrim("text", lit("\n")), latency_pattern, "#")
    columns = {
        "entry": when(is_metrics, masked_text).otherwise(col("text")),
        "latency_seconds": when(
            is_metrics, regexp_extract("text", latency_pattern, 0).cast("double")
        ),
    }
    return entries.withColumns(columns).drop("text")
