"""Test pipeline stages individually and end to end, and run every query on empty tables."""

import inspect
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from clearlane.llm import queries
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_texts,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.llm.test_decontamination import reference_contaminated_pairs
from tests.llm.test_packing import reference_chunks, validated_sequence_lengths
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_simhash import reference_fingerprint, reference_duplicate_groups

STAGES = dict(corpus_pipeline.STAGES)
QUERIES = {"pipeline": corpus_pipeline.run} | {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    clean_rows = [
        (doc_id, generate_text(rng, 900, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 6)
    ]
    short_item = generate_text(rng, 20)
    unique_text = generate_text(rng, 400)
    long_item = generate_text(rng, 60)
    clean_rows.append(
        (
            50,
            f"{generate_text(rng, 300)}: {' '.join(long_item.split()[:25])}; {generate_text(rng, 300)}",
            "aa",
        )
    )
    dirty_rows = [
        (100, "12 34 56", "aa"),
        (101, clean_rows[0][1].upper().replace(" ", "\n"), "aa"),
        (102, f"{unique_text}|{clean_rows[3][1][500:1000]}", "aa"),
        (
            103,
            f"{generate_text(rng, 300)} {short_item} {generate_text(rng, 300)}",
            "aa",
        ),
        (104, f"{generate_text(rng, 300)} {long_item} {generate_text(rng, 300)}", "aa"),
    ]
    packed = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, clean_rows + dirty_rows, [(0, short_item), (1, long_item)]
        ),
    ).toArrow()
    expected = reference_chunks(
        [*(row[:2] for row in clean_rows), (102, f"{unique_text}|")], 2048
    )
    assert collect_sorted_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids"])
    ) == list(expected)
    assert max(validated_sequence_lengths(packed)) <= 2048


def with_a_letter(rows, data_dir):
    return [row for row in rows if any(map(str.isalpha, row[1] or ""))]


def one_of_each_group(rows, data_dir):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    return [
        rows[index]
        for index in set(reference_duplicate_groups(fingerprints, range(len(rows)), 3))
    ]


def without_repeats(rows, data_dir):
    rows_with_id = {row for row in rows if row[0] is not None}
    spans = {
        doc_id: removed
        for doc_id, _, removed, _ in reference_repeat_removal(rows_with_id, 100)
    }
    for doc_id, text in rows:
        if not spans.get(doc_id):
            yield doc_id, text
        else:
            starts = np.cumsum([0, *(len(character.encode()) for character in text)])
            removed_offsets = {
                offset for span in spans[doc_id] for offset in range(*span)
            }
            yield doc_id, "".join(
                character
                for character, start in zip(text, starts)
                if start not in removed_offsets
            )


def without_leaks(rows, data_dir):
    return [
        row
        for row in rows
        if not any(
            reference_contaminated_pairs([row], read_texts(data_dir, "benchmark"))
        )
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        *zip(
            STAGES,
            [with_a_letter, one_of_each_group, without_repeats, without_leaks, None],
        )
    ],
)
def test_stage_matches_reference_on_edge_case_rows(spark, odd_corpus, name, expected):
    text, (_, item) = (
        generate_text(random.Random(10), 200),
        read_texts(odd_corpus, "benchmark")[0],
    )
    rows = [
        *enumerate(edge_case_texts()),
        *enumerate(edge_case_texts()),
        (None, "no id"),
        (None, None),
        (None, item),
        (50, text),
    ]
    input_df = documents(spark, [*rows[:-1], (50, text, "aa")])
    result = STAGES[name](spark, input_df, odd_corpus).toArrow()
    (clean_row,) = (row for row in result.to_pylist() if row["doc_id"] == 50)
    if expected:
        assert result.column_names == input_df.columns
        assert clean_row == input_df.filter("doc_id = 50").first().asDict()
        assert Counter(
            collect_sorted_rows(result.select(["doc_id", "text"]))
        ) == Counter(expected(rows, odd_corpus))
    else:
        chunks = result.select(["doc_id", "piece", "start", "length", "ids"])
        assert Counter(collect_sorted_rows(chunks)) == Counter(
            reference_chunks(rows, 2048)
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []
