"""Test texts that exceed the slice size used to process a batch, mixed with short texts."""

import random

import pytest
from pyspark.sql.functions import col, inline

from clearlane.llm.block_scoring import Blocks
from clearlane.llm.context_tree import score_with_context_tree
from clearlane.llm.packing import tokenize_and_split
from clearlane.llm.repeats import remove_repeats
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text
from tests.llm.test_packing import reference_chunks

PASSAGE = f"<{generate_text(random.Random(19), 60, 'bb')}>"


@pytest.fixture(scope="module")
def long_text():
    return generate_text(random.Random(20), 750_000)


def test_chunks_match_full_text_tokenization(spark, long_text):
    rows = [(0, "before"), (1, long_text), (2, "after")]
    chunks_df = tokenize_and_split(documents(spark, rows).coalesce(1)).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert len(long_text) > 4 << 20 and collect_sorted_rows(chunks_df) == list(
        reference_chunks(rows, 2048)
    )


def test_detects_repeats_involving_end_of_long_text(spark, long_text):
    rows = [(0, PASSAGE), (1, long_text + PASSAGE), (2, long_text[-500:])]
    removed_df = remove_repeats(documents(spark, rows).coalesce(1)).select(
        "doc_id", inline("removed")
    )
    assert collect_sorted_rows(removed_df) == [
        (1, len(long_text), len(long_text) + len(PASSAGE.encode())),
        (2, 0, 500),
    ]


def test_log_probability_is_linear_in_repeat_count(spark):
    rows = [(n_repeats, PASSAGE * n_repeats) for n_repeats in (1, 2, 10_000)]
    scores_df = score_with_context_tree(
        Blocks.of(documents(spark, rows), col("doc_id") == 1)
    )
    (_, score_1x), (_, score_2x), (_, score_10000x) = collect_sorted_rows(
        scores_df.select("doc_id", "log10_probability")
    )
    assert len(rows[2][1]) > 4 << 20 and score_10000x == pytest.approx(
        score_1x + 9_999 * (score_2x - score_1x), rel=1e-6
    )
