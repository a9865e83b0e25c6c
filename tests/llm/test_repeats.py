"""Check repeat removal against a sliding-window reference, and the run index against a naive suffix array."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clearlane.llm import queries
from clearlane.llm.batches import flatten_binary_array
from clearlane.llm.repeats import deduplicate_substrings, remove_repeats
from clearlane.llm.run_index import RunIndex
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, documents_table, generate_text, read_texts


def reference_repeat_removal(rows, window_bytes):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each document."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                removed[start : start + window_bytes] = True
            seen.add(data[start : start + window_bytes])
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(data), [*map(tuple, spans.tolist())], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


def run_repeat_removal(spark, rows, **options):
    result_rows = remove_repeats(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], bytes(row.kept))
        for row in result_rows
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_agree_with_suffix_array(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\x00a\xff"[: seed % 3 + 1], k=rng.randint(1, 40)))
        for _ in range(rng.randint(1, 6))
    ]
    index = RunIndex.build(*flatten_binary_array(pa.array(strings * 2)))
    pointers, lengths = index.matching_statistics(12)
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        lcp_length = min(
            len(os.path.commonprefix([text[prev_start:], text[start:]])), 12
        )
        assert lengths[start] == lcp_length and (
            pointers[start] == prev_start or not lcp_length
        )


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(random.Random(0), 300).encode()
    base_runs, duplicated_runs = (
        len(RunIndex.build(*flatten_binary_array(pa.array([text] * copies))).heads)
        for copies in (1, 50)
    )
    assert duplicated_runs <= base_runs + 50


def test_query_matches_brute_force(spark, corpus_dir):
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_repeat_removal(
            read_texts(corpus_dir), 100
        )
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(100, 1 << 20), (100, 1_500), (13, 300), (1, 50)]
)
def test_handles_shared_passages_near_duplicates_and_periodic_texts(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    base = generate_text(rng, 150, "bb")
    passage = generate_text(rng, 60, "cc")
    excerpts = [
        *(passage[rng.randrange(60) : rng.randrange(90, 300)] for _ in range(300)),
        "q" * 101,
        "wz" * 52,
    ]
    texts = [
        f"{generate_text(rng, 20)}{excerpt}{generate_text(rng, 20)}"
        for excerpt in excerpts
    ]
    texts += [
        f"{base[:pos]}#{base[pos + 1 :]}" for pos in rng.choices(range(len(base)), k=60)
    ] + [base] * 30
    texts += [
        "".join(rng.choices("ab", weights=[30, 1], k=rng.randrange(400)))
        for _ in range(40)
    ]
    texts += ["y" * size for size in (99, 100, 100, 101)] + [
        "z" * 101,
        "0123456789" * 500,
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 1_000, text) for i, text in enumerate(texts)]
    assert sorted(
        run_repeat_removal(spark, rows, min_bytes=window, shard_bytes=shard_bytes)
    ) == list(reference_repeat_removal(rows, window))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(1), 90)[:300]
    rows = [(1, text[:150]), (2, text[150:]), (3, text[60:240])]
    assert [spans for _, _, spans, _ in run_repeat_removal(spark, rows)] == [[], [], []]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first, second = (generate_text(random.Random(seed), 60) for seed in (1, 2))
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (2, first),
        (2, first),
        (3, f"{second}!"),
        (3, f"{second}?"),
    ]
    actual = Counter(
        (doc_id, len(retained_bytes))
        for doc_id, _, _, retained_bytes in run_repeat_removal(spark, rows)
    )
    assert actual == {
        (None, len(first)): 1,
        (1, len(first)): 2,
        (2, 0): 2,
        (3, len(second) + 1): 1,
        (3, 1): 1,
    }


def test_deduplication_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(random.Random(3), 60)
    input_df = documents(
        spark,
        [
            (1, f"é{passage}ä"),
            (2, f"ũ{passage}ö end"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    result_df = deduplicate_substrings(input_df)
    assert result_df.columns == input_df.columns
    assert dict(collect_sorted_rows(result_df.select("doc_id", "text"))) == {
        1: f"é{passage}ä",
        2: "ũ end",
        4: None,
        5: "",
    }


def test_duplicate_periodic_rows_with_different_neighbors_count_once(spark):
    periodic_row = (1, "ab " * 700)
    rows = [
        periodic_row,
        (2, "ab " * 20 + generate_text(random.Random(21), 300)),
        periodic_row,
    ]
    result_df = remove_repeats(
        spark.createDataFrame(documents_table(rows)).coalesce(1)
    ).select("doc_id", "kept")
    assert set(collect_sorted_rows(result_df)) == {
        (doc_id, retained_bytes)
        for doc_id, _, _, retained_bytes in reference_repeat_removal(set(rows), 100)
    }
