import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clearlane.llm import divergence, queries
from clearlane.llm.divergence import audit_sources
from clearlane.llm.skyband import compute_skybands
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_texts, generate_text, read_documents


def reference_divergence_audit(rows, min_documents=10, top_terms=10):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_freqs = reference_smoothed_frequencies(
            sum(sources.values(), Counter()), vocabulary
        )
        source_freqs = {
            source: reference_smoothed_frequencies(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, freqs in source_freqs.items():
            pairs = [
                (name, sum(map(distance, freqs, other)))
                for name, other in source_freqs.items()
                if name != source
            ]
            term_freqs = zip(vocabulary, freqs, lang_freqs)
            terms = [
                (term.decode(), distance(p, q))
                for term, p, q in term_freqs
                if sources[source][term] and p > q
            ]
            for part, items in {
                "pair": sort_by_score(pairs),
                "term": sort_by_score(terms)[:top_terms],
            }.items():
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(items, 1)
                )


def reference_smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary)
    return [
        1 + 10**9 * (counts[term] + 2) // (total + 2 * len(vocabulary))
        for term in vocabulary
    ]


def distance(p, q):
    return (p - q) ** 2 // (p + q)


def sort_by_score(items):
    return sorted(items, key=lambda item: (-item[1], item[0].encode()))


@pytest.fixture(scope="module")
def rows():
    """Build rows with skewed source sizes, identical sources, sources without terms, and tied terms."""
    rng = random.Random(12)
    sources = ["hot"] * 8 + ["b", "B", "é", "🚧", "￿", "", None]
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(90)),
            rng.choice(["aa", "", None]),
            rng.choice(sources),
        )
        for n in range(500)
    ]
    tied_text = "🚧 ￿ É é Z-z a_b " + " ".join(
        f"{letter}x" for letter in "abcdefghijklmnop"
    )
    rows += [
        (None, tied_text, "aa", source)
        for source in ("twin", "other twin")
        for _ in range(10)
    ]
    rows += [(1, text, "aa", "odd") for text in edge_case_texts()]
    rows += [
        (2, None, "aa", "silent"),
        (3, "12 34", "aa", "digits"),
        *[(4, "only source", "lone", "a")] * 10,
    ]
    return [*rows, (5, "too rare", "bare", "a"), (6, None, "bare", "b")]


@pytest.mark.parametrize(
    ("rules", "tiles"),
    [
        ({}, {}),
        ({"min_documents": 2, "top_terms": 3}, {"tile_sources": 4, "tile_terms": 300}),
    ],
)
def test_audit_matches_brute_force(spark, rows, rules, tiles):
    assert collect_sorted_rows(
        audit_sources(documents(spark, rows), **rules, **tiles)
    ) == sorted(reference_divergence_audit(rows, **rules))


def test_query_matches_brute_force(spark, corpus_dir):
    result_df = queries.source_divergence(spark, corpus_dir)
    assert (
        result_df.schema.toDDL()
        .replace(" NOT NULL", "")
        .endswith("item STRING,value BIGINT,rank INT")
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_divergence_audit(read_documents(corpus_dir))
    )


def test_text_exceeding_scan_size_is_fully_counted_as_one_document(spark):
    long_text = "early " + "filler words " * (divergence._SCAN_BYTES // 12) + "late"
    rows = [
        (0, long_text, "aa", "long"),
        (1, "early late", "aa", "short"),
        (2, "words", "aa", "short"),
    ]
    assert collect_sorted_rows(
        audit_sources(documents(spark, rows).coalesce(1), 2)
    ) == sorted(reference_divergence_audit(rows, 2))


def test_relative_frequency_avoids_int64_overflow(spark):
    count = 3 * 10**13 + 1
    total = 7 * 10**13
    n_terms = 10**8
    counts_df = spark.range(1).selectExpr(
        f"{count} AS count", f"{total} AS total", f"{n_terms}L AS terms"
    )
    (frequency,) = counts_df.select(
        divergence._relative_frequency("count", "total")
    ).first()
    assert frequency == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


@pytest.mark.parametrize("k", [1, 4])
def test_merged_skybands_match_terms_with_fewer_than_k_dominators(spark, k):
    rng = np.random.default_rng(k)
    group = rng.choice(3, 4_000, p=[0.8, 0.199, 0.001])
    count = rng.geometric(0.05, 4_000)
    term = np.arange(4_000)
    lang_count = count + rng.geometric(0.03, 4_000)
    dominates = (
        (group == group[:, None])
        & (count >= count[:, None])
        & (lang_count <= lang_count[:, None])
    )
    expected = term[np.tril(dominates, -1).sum(axis=1) < k]

    table = pa.table(
        {
            "group": group,
            "term": [f"{n:04d}" for n in term],
            "count": count,
            "lang_count": lang_count,
        }
    )
    result_df = compute_skybands(
        spark.createDataFrame(table).repartition(5), k, fan_in=2
    )
    assert [
        int(name) for (name,) in collect_sorted_rows(result_df.select("term"))
    ] == expected.tolist()
    assert len(expected) < 1_500
