"""Numeric validation, parsing, comparison and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, monotonically_increasing_id

# Match decimal notation only. A cast alone would also accept "inf", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
TASK_ROW_BITS = 33


def row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << TASK_ROW_BITS) - 1)


def sql_double_literal(value: float) -> str:
    """Format a float as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def is_finite(*numbers: str) -> Column:
    """Return true if no value is null, NaN or infinite. Never null, and supports Parquet predicate pushdown."""
    return expr(
        " AND ".join(
            f"{n} IS NOT NULL AND {n} > double('-inf') AND {n} < double('inf')"
            for n in numbers
        )
    )


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Return null if invalid or not finite."""
    number = f"try_cast(CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {text} END AS double)"
    # x + x * 0 converts infinities to NaN and leaves all other values unchanged.
    return expr(f"nanvl({number} + {number} * 0, NULL)")


def choose_nearest(
    value: str, targets: Sequence[str], choices: Sequence[str]
) -> Column:
    """Return the choice for the target nearest to `value`. Ties resolve to the first; null targets rank last."""
    if len(targets) == 1:
        return expr(choices[0])
    distances = [f"abs({value} - {target})" for target in targets]
    cases = " ".join(
        f"WHEN {distance} THEN {choice}"
        for distance, choice in zip(distances[:-1], choices)
    )
    return expr(f"CASE least({', '.join(distances)}) {cases} ELSE {choices[-1]} END")


def format_fixed_point(value: str, decimal_places: int) -> Column:
    """Format a number without thousands separators, rounding half to even. -0.001 formats as "-0.00"."""
    return expr(f"format_number({value}, '0.{'0' * decimal_places}')")
