import random
import zlib
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clearlane.llm import queries
from clearlane.llm.byte_network import (
    FILTER_WIDTHS,
    RECEPTIVE_FIELD_BYTES,
    ByteNetwork,
    train_network,
)
from clearlane.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_texts,
    generate_text,
    read_documents,
)

RNG = random.Random(3)
LABELLED = [
    (doc_id, generate_text(RNG, 40, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*LABELLED, (100, "unlabelled", None), (101, None, "zz")]),
        steps=200,
    )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(
                f"{sample_data}/documents.parquet", columns=["doc_id", "lang"]
            )
        )
    )
    rows = collect_sorted_rows(queries.document_languages(spark, sample_data))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in rows
                if held_out
            ]
        )
        > 0.97
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (6, RECEPTIVE_FIELD_BYTES))
    classes = np.arange(6) % 3
    weights = [
        values.astype(float)
        for values in astuple(train_network(windows, classes, 2, 0))
    ]
    network = ByteNetwork(*weights)

    def compute_perturbed_loss(values, index, delta):
        values[index] += delta
        loss = -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()
        values[index] -= delta
        return loss

    for values, gradient in zip(weights, network.gradients(windows, classes)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        numerical_grad = (
            compute_perturbed_loss(values, index, 1e-6)
            - compute_perturbed_loss(values, index, -1e-6)
        ) / 2e-6
        assert gradient[index] == pytest.approx(numerical_grad, rel=1e-4)


def reference_votes(network, text):
    """Compute language scores with explicit loops for windowing, convolution, pooling, softmax and voting."""
    data, votes = text.encode().lower(), 0
    embeddings = [
        network.embedding[byte] for byte in [*data, *[256] * RECEPTIVE_FIELD_BYTES]
    ]
    widths = np.repeat(FILTER_WIDTHS, len(network.filter_bias) // len(FILTER_WIDTHS))
    for start in range(0, len(data), 64):
        features = []
        for weights, bias, width in zip(network.filters.T, network.filter_bias, widths):
            patches = (
                np.concatenate(embeddings[pos : pos + width])
                for pos in range(start, start + 64)
            )
            features.append(
                max(0, bias + max(patch @ weights[: len(patch)] for patch in patches))
            )
        exp_logits = np.exp(
            np.array(features, float) @ network.output + network.output_bias
        )
        votes += (
            exp_logits / exp_logits.sum() * len(data[start : start + 64]) / len(data)
        )
    return votes


def test_predictions_match_reference(spark, model):
    rng = random.Random(14)
    texts = [
        "K",
        "ka" * 32,
        "ka" * 32 + "ö",
        *(
            f"{generate_text(rng, 9 * n, 'cc')} {generate_text(rng, 25, 'bb')}"
            for n in range(5)
        ),
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for (_, language, score), text in zip(predictions, texts, strict=True):
        votes = reference_votes(model.network, text)
        assert (language, score) == (
            model.languages[votes.argmax()],
            pytest.approx(votes.max(), rel=1e-4),
        )


def test_breaks_ties_by_language_sort_order(model):
    tied_network = replace(
        model.network,
        output=model.network.output * 0,
        output_bias=np.array([-1.0, 0, 0]),
    )
    assert (
        LanguageModel(model.languages, tied_network)
        .predict(pa.array([b"any"]))[0]["lang_pred"]
        .as_py()
        == "bb"
    )


def test_recognizes_language_with_five_labelled_documents(spark, sample_data):
    rng = random.Random(15)
    syllables = "en ge ij aa oe sch ver te de uw ui lijk".split()
    rare_texts = [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)
        )
        for _ in range(105)
    ]
    common_rows = [row for row in read_documents(sample_data) if len(row[1]) > 300]
    model = train_language_model(
        documents(
            spark, [*common_rows[300:], *((0, text, "xx") for text in rare_texts[:5])]
        )
    )
    test_set = [
        *(row[1:3] for row in common_rows[:300]),
        *((text, "xx") for text in rare_texts[5:]),
    ]
    texts, labels = zip(*test_set)
    is_correct = np.array(model.predict(pa.array(texts)).field("lang_pred")) == labels
    assert (
        min(
            is_correct[np.array(labels) == language].mean()
            for language in model.languages
        )
        >= 0.9
    )


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    text = f"{generate_text(RNG, 3_000, 'aa')} {generate_text(RNG, 9_000, 'bb')}"
    ((_, language, score),) = collect_sorted_rows(
        identify_languages(documents(spark, [(1, text, "cc")]), model)
    )
    assert language == "bb" and 0.7 < score < 0.85


def test_returns_prediction_for_every_edge_case_row(spark, model):
    texts = edge_case_texts() * 2
    assert model.languages == tuple(SYLLABLES)
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, [*enumerate(texts), (None, "x")]), model)
    )
    for (_, language, score), text in zip(predictions, [*texts, "x"], strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in SYLLABLES and 1 / 3 <= score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_rejects_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = " ".join(
        generate_text(RNG, 600, language).encode()[:1_500].decode(errors="ignore")
        for language in SYLLABLES
    )
    input_df = documents(
        spark,
        [
            (1, generate_text(RNG, 50, "cc")),
            (2, mixed_text),
            (3, "1 2 3"),
            (4, None),
            (None, generate_text(RNG, 50)),
        ],
    )
    result_df = filter_by_language_score(input_df, model)
    assert result_df.schema == input_df.schema and collect_sorted_rows(
        result_df.select("doc_id")
    ) == [(1,), (None,)]


def test_rejects_only_non_alphabetic_texts_when_trained_without_labels(spark):
    input_df = documents(spark, [(1, "some text"), (2, "...")])
    model = train_language_model(input_df)
    assert collect_sorted_rows(identify_languages(input_df, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        filter_by_language_score(input_df, model).select("doc_id")
    ) == [(1,)]


def test_training_sample_is_independent_of_ids_and_row_order(spark):
    renumbered = [
        (-doc_id, text, language) for doc_id, text, language in reversed(LABELLED)
    ]
    first, second = (
        train_language_model(documents(spark, rows), 50, steps=5)
        for rows in (LABELLED, renumbered)
    )
    assert np.array_equal(first.network.filters, second.network.filters)


def test_training_includes_language_with_only_duplicate_texts(spark):
    duplicates = [(1_000 + i, "xyzzy", "dd") for i in range(2_000)]
    assert train_language_model(
        documents(spark, LABELLED + duplicates), 100, steps=1
    ).languages == (*SYLLABLES, "dd")
