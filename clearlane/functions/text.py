"""Column expressions for formatting operator reports and normalizing street names."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    reflect,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from clearlane.functions.clock import format_utc_timestamp
from clearlane.functions.numbers import format_fixed_point
from clearlane.model import HIGH, LOW, MEDIUM
from clearlane.rules import DEFAULT_RULES, ScoringRules

# Icons and templates for the operator report.
LEVEL_ICONS = {LOW: "🟢", MEDIUM: "⚠️", HIGH: "🚨"}
DECISION_TEMPLATE = "[%s] %s %s | %s | Load=%s"
ADVICE_TEMPLATE = " | Reroute → %s"
METRICS_TEMPLATE = "📊 METRICS | %s | Window=%s → %s"
EVENTS_TEMPLATE = "   Events Processed   : %s"
ROADS_TEMPLATE = "   Unique Roads       : %s"
LATENCY_TEMPLATE = "   Processing Latency : %s sec"
THROUGHPUT_TEMPLATE = "   Throughput         : %s events/sec"


def _fill_template(template: str, *values: Column | str) -> Column:
    """Fill `%s` placeholders with non-null values. Avoids `format_string`, which reparses the template for each row."""
    prefix, *fragments = template.split("%s")
    return concat(
        lit(prefix), *chain.from_iterable(zip(values, map(lit, fragments), strict=True))
    )


def _format_area_name(rules: ScoringRules) -> Column:
    return _fill_template("Bucket-%s" if rules.buckets else "Cell-%s/%s", *rules.area)


def format_decision(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Format a decision row as a single report line showing the scaled load."""
    level = col("level")
    icon = map_from_arrays(lit(list(LEVEL_ICONS)), lit(list(LEVEL_ICONS.values())))[
        level
    ]
    load = format_fixed_point("scaled_load", 2)
    advice = _fill_template(
        ADVICE_TEMPLATE, concat_ws(", ", *rules.alternative_columns)
    )
    decision_line = _fill_template(
        DECISION_TEMPLATE, _format_area_name(rules), icon, level, "street", load
    )
    return concat_ws("", decision_line, when(level == HIGH, advice))


def metrics_block(
    rules: ScoringRules = DEFAULT_RULES, latency_seconds: str | None = None
) -> Column:
    """Format a pane's metrics row as multiline text, including latency only if `latency_seconds` is provided."""
    window_bounds = format_utc_timestamp("window_start"), format_utc_timestamp(
        "window_end"
    )
    lines = [
        _fill_template(METRICS_TEMPLATE, _format_area_name(rules), *window_bounds),
        _fill_template(EVENTS_TEMPLATE, "events"),
        _fill_template(ROADS_TEMPLATE, "unique_roads"),
    ]
    if latency_seconds is not None:
        lines.append(
            _fill_template(LATENCY_TEMPLATE, format_fixed_point(latency_seconds, 3))
        )
    lines.append(
        _fill_template(THROUGHPUT_TEMPLATE, format_fixed_point("throughput", 2))
    )
    return concat_ws("\n", *lines)


def line_count(text: str) -> Column:
    return size(split(text, "\n"))


def normalize_name(name: Column) -> Column:
    """Normalize a non-null name to Unicode NFC, lowercase it, and trim and collapse whitespace.

    Spark SQL has no normalization function, so this calls the ICU library that Spark ships for its
    collations. The UNICODE collation keeps lowercasing independent of the JVM's locale.
    """
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    lowercase_name = collate(lower(collate(nfc_name, "UNICODE")), "UTF8_BINARY")
    return trim(regexp_replace(lowercase_name, r"\p{IsWhite_Space}+", " "))
