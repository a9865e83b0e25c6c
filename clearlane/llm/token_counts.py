"""Count the tokens in a corpus and how many remain after truncation to each context limit.

Texts are tokenized once to build an exact length histogram. All other statistics are derived from the
histogram's suffix sums. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    make_valid_utf8,
    when,
)

from clearlane.llm.columns import text_or_empty
from clearlane.llm.encoding import encode_batches, read_vocabulary
from clearlane.llm.steps import materialize_with_metrics

_LENGTHS_PER_BAND = 4096


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents (`n_docs`) by encoded length (`n_tokens`), without adding special tokens.

    Every row counts, including duplicates and regardless of id. Null or empty text has length 0. Extra columns
    are ignored, and empty input returns no rows. Each text is held fully in memory with its words and token ids.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, offsets in encode_batches(batches, vocabulary):
            yield pa.record_batch(
                list(np.unique(np.diff(offsets), return_counts=True)),
                ["n_tokens", "n_docs"],
            )

    texts = documents.select(make_valid_utf8(text_or_empty()).alias("bytes"))
    partial_counts = texts.mapInArrow(count_lengths, "n_tokens long, n_docs long")
    return partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to each length in a histogram.

    `docs_longer` and `tokens_longer` cover the documents above that length, and `quantile` is the fraction
    of documents at or below it. `truncated_tokens` is the corpus size after truncating to that length; up
    to the next length, it grows by `docs_longer` for each additional token of context.
    """
    token_count = col("n_tokens") * col("n_docs")
    banded = histogram.select(
        "n_tokens", "n_docs", floor(col("n_tokens") / _LENGTHS_PER_BAND).alias("band")
    )
    banded, totals = materialize_with_metrics(
        banded, docs=F.sum("n_docs"), tokens=F.sum(token_count)
    )
    total_docs, total_tokens = (
        lit(totals[name]).cast("long") for name in ("docs", "tokens")
    )

    # Compute cumulative sums within each length band and across bands, so no task sorts the whole histogram.
    cross_band_window = Window.orderBy(desc("band"))
    band_offsets = banded.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum(token_count).alias("tokens")
    )
    band_offsets = band_offsets.select(
        "band",
        *(
            (F.sum(name).over(cross_band_window) - col(name)).alias(name)
            for name in ("docs", "tokens")
        )
    )
    within_band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = banded.join(band_offsets, "band").select(
        "n_tokens",
        "n_docs",
        (col("docs") + F.sum("n_docs").over(within_band_window) - col("n_docs")).alias(
            "docs_longer"
        ),
        (
            col("tokens") + F.sum(token_count).over(within_band_window) - token_count
        ).alias("tokens_longer"),
    )
    return suffix_sums.withColumns(
        {
            "quantile": (total_docs - col("docs_longer")) / total_docs,
            "truncated_tokens": total_tokens
            - col("tokens_longer")
            + col("n_tokens") * col("docs_longer"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and remaining tokens for each context limit."""
    with_limits = profile.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    is_truncated = col("n_tokens") > col("context_limit")
    docs_at_or_above = col("docs_longer") + col("n_docs")
    tokens_at_or_above = col("tokens_longer") + col("n_tokens") * col("n_docs")
    long_docs, long_doc_tokens = (
        F.max(when(is_truncated, suffix_sum).otherwise(0))
        for suffix_sum in (docs_at_or_above, tokens_at_or_above)
    )
    return with_limits.groupBy("context_limit").agg(
        long_docs.alias("docs_cut"),
        (
            F.max("total_tokens") - long_doc_tokens + col("context_limit") * long_docs
        ).alias("truncated_tokens"),
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability, return the smallest length with at least that fraction of documents at or below it."""
    with_probabilities = profile.withColumn(
        "share", explode(array(*(lit(Decimal(str(p))) for p in probabilities)))
    )
    candidates = with_probabilities.filter(
        col("total_docs") - col("docs_longer") >= col("share") * col("total_docs")
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
