import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clearlane.llm import queries
from clearlane.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_sequences,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, edge_case_texts, read_texts
from tests.llm.test_token_counts import reference_token_ids


def reference_chunks(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        token_ids = [*token_ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validated_sequence_lengths(packed):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_packs_all_chunks_with_near_optimal_sequence_count(spark, corpus_dir):
    packed = queries.packed_pieces(spark, corpus_dir).toArrow()
    assert packed.column_names == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    expected = sorted(
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_texts(corpus_dir), 2048)
    )
    assert [row[:5] for row in collect_sorted_rows(packed)] == expected
    sequence_lengths = validated_sequence_lengths(packed)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )


def test_sequences_preserve_tokens_for_duplicate_rows_and_null_ids(spark):
    rows = [
        *enumerate(edge_case_texts()[:-1]),
        *[(7, "said twice")] * 2,
        *[(None, "no id")] * 3,
    ]
    sequences_df = assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, rows), 16), 16)
    )
    actual = Counter()
    for sequence in sequences_df.collect():
        token_bytes = bytes(sequence.ids)
        assert len(token_bytes) == 4 * sum(sequence.lengths) <= 4 * 16
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            actual[doc_id, token_bytes[: 4 * length]] += 1
            token_bytes = token_bytes[4 * length :]
    assert actual == Counter(
        (chunk[0], chunk[4]) for chunk in reference_chunks(rows, 16)
    )


@pytest.mark.parametrize("seed", range(30))
def test_each_sequence_maximizes_fill_given_longest_remaining_chunk(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.randint(1, 30) for _ in range(12))
    for lengths, repeats in plan_sequences(dict(remaining), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert lengths <= remaining and longest in lengths
            assert sum(lengths.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= lengths
    assert not remaining


def test_plan_size_is_bounded_for_large_chunk_counts():
    rng = random.Random(0)
    length_counts = {length: rng.randrange(1, 10**10) for length in range(1, 513)}
    plan = plan_sequences(length_counts, 512)
    assert len(plan) < 4 * 512
    assert sum(repeats * lengths.total() for lengths, repeats in plan) == sum(
        length_counts.values()
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    chunks_df = chunks_df.selectExpr(
        "*", "'kept' AS salt", "'kept' AS rank", "'replaced' AS offset"
    )
    packed = pack_pieces(chunks_df, 64).toArrow()
    assert max(validated_sequence_lengths(packed)) <= 64 and set(
        packed["rank"].to_pylist()
    ) == {"kept"}
    assert_same_rows(packed, pack_pieces(chunks_df.repartition(5), 64))


@pytest.mark.parametrize("length", ["0", "65", "bigint(NULL)"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 64"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            ),
            64,
        )
