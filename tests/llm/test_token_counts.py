"""Test encoding and token length histograms against tokenizing each full text directly."""

import json
import math
import os
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clearlane.llm import encoding, queries
from clearlane.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_texts, read_texts


def reference_token_ids(texts, vocabulary=None):
    tokenizer = Tokenizer.from_str(vocabulary or encoding.read_vocabulary())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def with_runs_of_spaces(vocabulary):
    """Add tokens for consecutive whitespace to the vocabulary so that incorrect splits change the token IDs."""
    config = json.loads(vocabulary)
    model = config["model"]
    for index, pair in enumerate([("Ġ", "Ġ"), ("Ċ", "Ġ"), ("Ġ", "Ċ")]):
        model["vocab"].setdefault("".join(pair), 60_000 + index)
        model["merges"].insert(
            0, " ".join(pair) if isinstance(model["merges"][0], str) else list(pair)
        )
    return json.dumps(config)


@pytest.mark.parametrize("adapt", [str, with_runs_of_spaces])
def test_per_word_encoding_matches_full_text_encoding(adapt, monkeypatch):
    monkeypatch.setattr(encoding, "_SLICE_BYTES", 5_000)
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "'",
        "1",
        ".",
        "é",
        "🚧",
        "\x00",
        "<|endoftext|>",
        "<",
    ]
    fragments += [" ", "\u0085", " ", " ", "　", "\x1c", "—", "あ"]
    rng = random.Random(5)
    vocabulary = adapt(encoding.read_vocabulary())
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6_000)]
    batch = pa.record_batch({"bytes": [text.encode() for text in texts]})
    encoded = [
        ids[start:end].tolist()
        for _, ids, offsets in encoding.encode_batches([batch], vocabulary)
        for start, end in pairwise(offsets)
    ]
    assert encoded == reference_token_ids(texts, vocabulary)


def test_length_profile_matches_reference_for_every_length(spark, corpus_dir):
    lengths = [
        len(ids)
        for ids in reference_token_ids(text for _, text in read_texts(corpus_dir))
    ]
    expected = [
        (
            limit,
            count,
            sum(length > limit for length in lengths),
            sum(length for length in lengths if length > limit),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit, count in sorted(Counter(lengths).items())
    ]
    assert (
        collect_sorted_rows(queries.token_length_profile(spark, corpus_dir)) == expected
    )


def test_truncation_totals_and_quantiles_with_duplicate_rows_and_null_ids(spark):
    texts = edge_case_texts()[:10] * 2
    lengths = sorted(len(ids) for ids in reference_token_ids(texts))
    profile_df = compute_length_profile(
        compute_length_histogram(documents(spark, [(None, text) for text in texts]))
    )
    limits = [0, 1, 2, 7, 100, 10**9]
    quantiles = [0.0, 0.1, 0.3, 0.55, 0.7, 1.0]
    assert collect_sorted_rows(compute_truncation_totals(profile_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]
    assert dict(
        collect_sorted_rows(compute_length_quantiles(profile_df, quantiles))
    ) == {
        quantile: lengths[max(math.ceil(Fraction(str(quantile)) * len(lengths)) - 1, 0)]
        for quantile in quantiles
    }


def test_length_histogram_supports_non_byte_level_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Counter(
        len(ids)
        for ids in reference_token_ids(
            edge_case_texts(), encoding.read_vocabulary(path)
        )
    )
    assert (
        dict(
            collect_sorted_rows(
                compute_length_histogram(
                    documents(spark, enumerate(edge_case_texts())), path
                )
            )
        )
        == expected
    )
