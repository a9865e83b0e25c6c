"""Document column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    struct,
    transform,
)

WHITESPACE = r"\x20\x09-\x0D"

# Composite document key. `variant` is a text hash that distinguishes different texts with the same id.
DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("bytes")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    return [document_id(), F.hash(text_or_empty()).alias("variant")]


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Split text into non-empty words. `separators` is a regex character class without the brackets."""
    return array_remove(split(text, f"[{separators}]+"), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def join_by_document_key(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join on `DOCUMENT_KEY_COLUMNS`, matching null ids. Document columns are nested in `row` to avoid name collisions."""
    left = documents.select(struct("*").alias("row"), *document_key())
    right = results.withColumnsRenamed(
        {"doc_id": "found_id", "variant": "found_variant"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("variant") == col("found_variant")
    )
    return left.join(right, join_condition, how).drop("found_id", "found_variant")
