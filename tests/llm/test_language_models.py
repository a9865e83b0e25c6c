"""Check context tree scores against weighted probability ratios, and unigram scores against token counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from clearlane.llm import queries
from clearlane.llm.block_scoring import Blocks
from clearlane.llm.context_tree import compute_code_lengths, score_with_context_tree
from clearlane.llm.unigrams import score_with_unigrams
from clearlane.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_match_sql,
    documents,
    generate_text,
    read_texts,
)


def decisions(text, depth):
    """Yield (bit prefix, context bytes with the most recent first, bit) for each bit of the text and its terminator."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def log_weighted(seen):
    """Return the context tree weighting (CTW) log probability for counts of (context, bit) pairs."""
    zeros, ones = (
        sum(count for (_, bit), count in seen.items() if bit == value) for value in "01"
    )
    kt_log_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    children = defaultdict(Counter)
    for (context, bit), count in seen.items():
        if context:
            children[context[0]][context[1:], bit] += count
    return (
        np.logaddexp(kt_log_prob, sum(map(log_weighted, children.values())))
        - math.log(2)
        if children
        else kt_log_prob
    )


@pytest.mark.parametrize("depth", [0, 3, 4])
def test_context_tree_scores_match_weighted_probability_ratios(spark, depth):
    rng = random.Random(7)
    train_texts = [generate_text(rng, 25) for _ in range(6)] + ["", "k", "a" * 200]
    texts = [*train_texts, None, "KA ka", "zq é\x00", generate_text(rng, 8)]
    trees = defaultdict(Counter)
    for prefix, context, bit in (
        step for text in train_texts for step in decisions(text, depth)
    ):
        trees[prefix][context, bit] += 1
    log_ratios = {
        (prefix, *event): log_weighted(trees[prefix] + Counter([tuple(event)]))
        - log_weighted(trees[prefix])
        for prefix, *event in {
            step for text in texts for step in decisions(text, depth)
        }
    }
    blocks = Blocks.of(
        documents(spark, enumerate(texts)),
        col("doc_id") < len(train_texts),
        block_bytes=50,
    )
    for row, text in zip(
        score_with_context_tree(blocks, depth).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        log_probability = sum(log_ratios[step] for step in decisions(text, depth))
        assert row.log10_probability == pytest.approx(
            log_probability / math.log(10), rel=1e-8
        )
        assert row.bits_per_byte == pytest.approx(
            -log_probability / math.log(2) / (len((text or "").encode()) + 1)
        )


def test_byte_probabilities_sum_to_one(spark):
    rng = random.Random(8)
    contexts = [0x6161, 0x6261, 0x6162, 0x0000]
    counts = [
        (c << 8 | byte, rng.choice([0, 0, 3, 10**12]) * bool(c))
        for c in contexts
        for byte in range(256)
    ]
    code_lengths_df = compute_code_lengths(
        create_small_df(spark, counts, "item long, count long"), 2
    )
    totals_df = code_lengths_df.groupBy(shiftright("item", 8)).agg(
        F.sum(F.pow(lit(2), -col("bits")))
    )
    assert dict(collect_sorted_rows(totals_df)) == dict.fromkeys(
        contexts, pytest.approx(1)
    )


def test_query_matches_unigram_sql_and_compresses_held_out_text(spark, corpus_dir):
    ids = [doc_id for doc_id, _ in read_texts(corpus_dir)]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
        }
    )
    scores = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_columns_match_sql(scores, "unigram_scores", corpus_dir, folds=folds)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    held_out_bpb = [
        row["bits_per_byte"]
        for row in scores.to_pylist()
        if row["held_out"] and row["n_tokens"] > 50
    ]
    assert np.median(held_out_bpb) < 3


def test_unigram_scores_match_python_reference(spark, odd_corpus):
    rows = sorted(read_texts(odd_corpus))
    tokens_by_doc = {
        doc_id: [*(text or "").encode().lower().split(), None] for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id % 2 == 0
        for token in tokens
    )
    scores_df = score_with_unigrams(
        Blocks.of(documents(spark, rows), col("doc_id") % 2 == 0)
    ).orderBy("doc_id")
    for row, tokens in zip(scores_df.collect(), tokens_by_doc.values(), strict=True):
        expected = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.train_tokens, row.log10_probability) == (
            counts.total(),
            pytest.approx(expected),
        )


def test_scores_duplicate_rows_and_null_ids_with_empty_training_set(spark):
    blocks = Blocks.of(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), col("doc_id") > 5
    )
    assert [
        row.bits_per_byte for row in score_with_context_tree(blocks, 1).collect()
    ] == [8] * 3
    scores_df = score_with_unigrams(blocks).drop("variant")
    assert collect_sorted_rows(scores_df) == [
        (1, True, 3, 0, 0, 0),
        (1, True, 3, 0, 0, 0),
        (None, True, 1, 0, 0, 0),
    ]
