"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram with at
most `capacity` rows. A single plan therefore covers the whole corpus, regardless of size. Spark then ranks
the pieces within each length and joins each one to the placement planned for its rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clearlane.llm.batches import build_binary_array, enumerate_parts, sizes_to_offsets
from clearlane.llm.columns import document_id, text_or_empty
from clearlane.llm.encoding import encode_batches, read_vocabulary
from clearlane.llm.steps import store_step
from clearlane.sources.scratch import create_small_df

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
_NUM_SALTS = 1024


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Every piece after the first has exactly `capacity` tokens. `start` is the piece's token offset in the
    document, and `ids` holds its token ids as little-endian 32-bit integers. Null or empty text yields one
    piece containing only `end_id`. Rows are split independently, including duplicates and rows with a null
    id. Extra columns are ignored, and empty input returns no rows. Each text is loaded in full, along with
    its words and token ids.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encode_batches(batches, vocabulary):
            full_piece_counts, remainders = np.divmod(np.diff(offsets), capacity)
            row_indices, piece_indices = enumerate_parts(full_piece_counts + 1)
            ends = remainders[row_indices] + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": build_binary_array(
                        terminated_ids, 4 * sizes_to_offsets(lengths)
                    ),
                }
            )

    return documents.select(
        document_id(), make_valid_utf8(text_or_empty()).alias("bytes")
    ).mapInArrow(split_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, replacing those columns if present.

    Pieces of equal length are ordered by a hash of `doc_id` and `piece`, so the result is deterministic.
    Raises ValueError if any `length` is not between 1 and `capacity`.
    """
    salt = pmod(xxhash64("doc_id", "piece"), lit(_NUM_SALTS)).alias("salt")
    salted_pieces = store_step(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", salt
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(salted_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces are not 1 to {capacity} tokens long"
        )

    placements = create_small_df(
        pieces.sparkSession,
        _iter_placements(plan_sequences(length_counts, capacity)),
        _PLACEMENT_SCHEMA,
    )
    in_rank_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    assigned_pieces = (
        _rank_within_length(salted_pieces)
        .join(broadcast(placements), "length")
        .filter(in_rank_range)
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (pattern, repeats) pairs that cover a length histogram. A pattern counts one sequence's pieces by length.

    A pattern remains the best fit while enough pieces are left, so it is repeated as often as possible. This
    at least halves how many pieces of one of its lengths can go in a sequence, so the plan size is bounded
    by the capacity alone.
    """
    remaining_counts = dict(sorted(length_counts.items(), reverse=True))
    plan = []
    while remaining_counts:
        pattern = _find_best_fit(remaining_counts, capacity)
        repeats = min(
            remaining_counts[length] // count for length, count in pattern.items()
        )
        plan.append((pattern, repeats))
        for length, count in pattern.items():
            remaining_counts[length] -= repeats * count
            if not remaining_counts[length]:
                del remaining_counts[length]
    return plan


def _find_best_fit(length_counts: dict[int, int], capacity: int) -> Counter:
    """Return the minimum-slack pattern that includes the longest piece.

    `length_counts` must be sorted by descending length. Solves subset sum with a bitset: bit s of
    `reachable_sums` is set if a subset of the pieces seen so far sums to s. Stopping at the first exact
    fit saves the short pieces for sequences that need them.
    """
    max_length = next(iter(length_counts))
    remaining_capacity = capacity - max_length
    capacity_mask = (2 << remaining_capacity) - 1
    reachable_sums, steps = 1, []
    for length, count in length_counts.items():
        if length > remaining_capacity:
            continue
        for _ in range(
            min(count - (length == max_length), remaining_capacity // length)
        ):
            steps.append((length, reachable_sums))
            reachable_sums = (reachable_sums | reachable_sums << length) & capacity_mask
        if reachable_sums >> remaining_capacity:
            break
    pattern = Counter([max_length])
    target_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def _iter_placements(plan: list[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each length in each pattern, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, sequence_id, count, offset
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats


def _rank_within_length(salted_pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length. Salting spreads common lengths across tasks to avoid skew."""
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    salt_buckets = salted_pieces.groupBy("length", "salt").count()
    salt_buckets = salt_buckets.select(
        "length",
        "salt",
        (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = salted_pieces.withColumn(
        "number", row_number().over(bucket_window)
    ).join(salt_buckets, ["length", "salt"])
    return numbered.select(
        "row", "length", (col("before") + col("number") - 1).alias("rank")
    )
