"""Text scoring with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a tree whose
nodes are contexts of the preceding 0, 1, 2, ... bytes. A node computes a Krichevsky-Trofimov (KT) estimate
from its own counts and mixes it with its child's prediction, weighting each by its likelihood on the node's
training bits. The result is the Bayesian mixture over all prunings of the tree.

Trees are stored as DataFrames with one row per node. They are aggregated bottom-up and mixed top-down,
one level at a time. A node has at most 256 children, which prevents key skew.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, log2, when

from clearlane.llm.batches import LOWERCASE_TABLE, flatten_binary_array
from clearlane.llm.block_scoring import Blocks
from clearlane.llm.columns import DOCUMENT_KEY_COLUMNS
from clearlane.llm.steps import store_step

# Never occurs in valid UTF-8. Pads the start of each text and is encoded once as the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_LOG_GAMMA_TABLE_SIZE = 16


def score_with_context_tree(blocks: Blocks, depth: int = 4) -> DataFrame:
    """Return the document key, `held_out`, `n_bytes`, `log10_probability` and `bits_per_byte` for each input row.

    The model reads ASCII-lowercased UTF-8, uses `depth` bytes of context, and is not updated during scoring.
    The probability and code length include the end-of-text marker as one extra byte, so null or empty text
    gets the probability of that marker alone. Duplicate rows are trained on and scored each time. Without
    training data, every byte costs 8 bits. Extra columns are ignored, and empty input produces no rows.
    Each text is loaded fully into memory, using several numeric values per input byte.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be 0 to 6")
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    block_counts = blocks.item_counts(extract_ngrams, "long")
    counts = store_step(block_counts.groupBy("item").agg(F.sum("count").alias("count")))
    return blocks.sum_over_items(
        extract_ngrams, block_counts, compute_code_lengths(counts, depth)
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "held_out",
        (col("n_items") - 1).alias("n_bytes"),
        (-col("bits") * math.log10(2)).alias("log10_probability"),
        (col("bits") / col("n_items")).alias("bits_per_byte"),
    )


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of the last byte of each `item` from the training `count` values.

    An item is an n-gram of `depth` + 1 bytes packed into a big-endian integer. To score an unseen item,
    include it with a count of 0.
    """
    decisions = counts.selectExpr(
        "*", "explode(sequence(0, 7)) AS bits_left"
    ).selectExpr(
        "item",
        "count",
        "shiftright(item, 8) AS context",
        "shiftright(item & 255 | 256, bits_left + 1) AS decision",
        "bit_get(item, bits_left) = 1 AS is_one",
    )
    levels = [_weighted_leaves(decisions)]
    for context_length in reversed(range(depth)):
        levels.append(_weighted_parents(levels[-1], context_length))
    predictions = _mix_leaf_probabilities(levels[::-1])
    probability = when(col("is_one"), col("one")).otherwise(col("zero"))
    scored_decisions = decisions.join(predictions, ["context", "decision"])
    return scored_decisions.groupBy("item").agg(F.sum(-log2(probability)).alias("bits"))


def _weighted_leaves(decisions: DataFrame) -> DataFrame:
    """Build the leaf nodes with their bit counts, `weighted` log probability and mixture weight `own_share`."""
    ones = F.sum(when(col("is_one"), col("count")).otherwise(0))
    leaves = decisions.groupBy("context", "decision").agg(
        (F.sum("count") - ones).alias("zeros"), ones.alias("ones")
    )
    return store_step(
        leaves.withColumns({"weighted": _log_kt_estimate(), "own_share": lit(1.0)})
    )


def _weighted_parents(children: DataFrame, context_length: int) -> DataFrame:
    """Build the parent level, averaging each node's KT estimate with the product of its children's probabilities."""
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
    parents = children.groupBy(
        _context_suffix(context_length).alias("context"), "decision"
    ).agg(*sums)
    log_kt = col("own")
    log_children = col("weighted")
    log_sum = greatest(log_kt, log_children) + log1p(exp(-F.abs(log_kt - log_children)))
    mixture_columns = {
        "weighted": log_sum - math.log(2),
        "own_share": 1 / (1 + exp(log_children - log_kt)),
    }
    return store_step(
        parents.withColumn("own", _log_kt_estimate())
        .withColumns(mixture_columns)
        .drop("own")
    )


def _mix_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the `zero` and `one` probabilities at each leaf. `left` is the remaining weight passed to a child."""
    node_weight = col("left") * col("own_share")
    weight_per_count = node_weight / (col("zeros") + col("ones") + 1)
    updated_columns = (
        (col("zero") + weight_per_count * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight_per_count * (col("ones") + 0.5)).alias("one"),
        (col("left") - node_weight).alias("left"),
    )
    initial_columns = {"zero": lit(0.0), "one": lit(0.0), "left": lit(1.0)}
    mixed = (
        levels[0]
        .withColumns(initial_columns)
        .select("context", "decision", *updated_columns)
    )
    for context_length, nodes in enumerate(levels[1:]):
        parents = mixed.withColumnRenamed("context", "parent")
        children = nodes.withColumn("parent", _context_suffix(context_length)).join(
            parents, ["parent", "decision"]
        )
        mixed = children.select("context", "decision", *updated_columns)
    return mixed


def _context_suffix(length: int) -> Column:
    return col("context").bitwiseAND((1 << 8 * length) - 1)


def _log_kt_estimate() -> Column:
    """Compute the Krichevsky-Trofimov log probability from a node's bit counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1.0)
        - math.log(math.pi)
    )


def _log_gamma(count: Column, shift: float) -> Column:
    """Compute lgamma(count + shift) using a lookup table for small counts and Stirling's series otherwise."""
    x = count + shift
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    lookup_table = lit([math.lgamma(n + shift) for n in range(_LOG_GAMMA_TABLE_SIZE)])
    stirling = (x - 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + series
    return when(count < _LOG_GAMMA_TABLE_SIZE, lookup_table[count]).otherwise(stirling)


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end-of-text marker with its `depth` preceding bytes. Return the n-grams and text offsets."""
    data, offsets = flatten_binary_array(texts)
    offsets = offsets + np.arange(len(offsets))
    symbols = np.full(7 + offsets[-1], _BOUNDARY_BYTE, np.uint8)
    is_text_byte = np.ones(offsets[-1], bool)
    is_text_byte[offsets[1:] - 1] = False
    symbols[7:][is_text_byte] = LOWERCASE_TABLE[data]
    ngrams = np.ndarray(offsets[-1], ">i8", symbols, strides=1).astype(np.int64)
    for position in range(depth):
        indices_to_pad = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices_to_pad] |= -1 << 8 * (position + 1)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.array(ngrams), offsets
