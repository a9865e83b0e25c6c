"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for stronger models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, signum

from clearlane.llm.batches import (
    LOWERCASE_TABLE,
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
)
from clearlane.llm.block_scoring import Blocks
from clearlane.llm.columns import DOCUMENT_KEY_COLUMNS
from clearlane.llm.steps import materialize_with_metrics


def score_with_unigrams(blocks: Blocks) -> DataFrame:
    """Return each input row's key, `held_out`, `n_tokens`, `n_known`, `train_tokens` and `log10_probability`.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. A token seen c times
    among N training tokens with vocabulary size V has probability (c + 1) / (N + V + 1), and is known if
    c > 0. Null or empty text yields only the end token. Duplicate rows each count in training and scoring.
    """
    block_counts = blocks.item_counts(_tokenize, "binary")
    token_counts, totals = materialize_with_metrics(
        block_counts.groupBy("item").agg(F.sum("count").alias("count")),
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count_if(col("count") > 0),
    )
    model = token_counts.select(
        "item",
        signum("count").alias("known"),
        log10((col("count") + 1) / (totals["tokens"] + totals["distinct"] + 1)).alias(
            "log10_probability"
        ),
    )
    return blocks.sum_over_items(_tokenize, block_counts, model).select(
        *DOCUMENT_KEY_COLUMNS,
        "held_out",
        col("n_items").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(totals["tokens"]).cast("long").alias("train_tokens"),
        "log10_probability",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercased words and append the empty string as its end token."""
    data, offsets = flatten_binary_array(texts)
    delimited = np.insert(data, offsets[1:], ord(" "))
    in_word = (delimited != 0x20) & ((delimited < 0x09) | (delimited > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    text_indices = np.arange(len(offsets))
    word_offsets = np.searchsorted(starts, offsets + text_indices)
    sizes = np.insert(ends - starts, word_offsets[1:], 0)
    return (
        build_binary_array(
            LOWERCASE_TABLE[delimited[in_word]], sizes_to_offsets(sizes)
        ),
        word_offsets + text_indices,
    )
