import random
import re
from collections import Counter, defaultdict

import pytest

from clearlane.llm import queries, stripes
from clearlane.llm.collocations import score_split, mine_collocations
from clearlane.llm.columns import text_bytes
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_texts, generate_text, read_documents


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(n)))
                )
    return counts


def reference_collocations(
    rows, max_words=3, min_count=10, subsumed_percent=50, top=2000
):
    for lang, counts in reference_ngram_counts(rows, max_words).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for subphrase in (
                phrase[start:end]
                for end in range(len(phrase) + 1)
                for start in range(end)
            )
            if subphrase != phrase
            and 100 * count >= subsumed_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count, splits = counts[phrase], (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, *weakest_split = min(
                (10**6 * count**2 // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -count, b" ".join(phrase), weakest_split))
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, weakest_split) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -count, *weakest_split, total_words, -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "🚧",
        "￿",
        "x\x00y",
        "no break",
        "new york",
        "new york city",
        "ad hoc",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
        "!?",
        ";",
        ":",
    ]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )
        for _ in range(400)
    )
    rows = [
        (doc_id, text, rng.choice(["aa", "aa", "", "und", None, "a\nb"]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, text, "odd") for text in edge_case_texts()]
    rows += [
        (
            1,
            "at half here. at half. just under it. just under. one two three. four five",
            "edges",
        )
    ] * 10
    return [*rows, (2, "just under", "edges"), (3, "nothing repeats", "bare")]


@pytest.mark.parametrize(
    ("rules", "shard_entries"),
    [
        ({}, 1 << 20),
        ({"max_words": 2}, 900),
        ({"max_words": 4, "min_count": 3, "subsumed_percent": 70, "top": 150}, 500),
    ],
)
def test_collocations_match_brute_force(spark, rows, rules, shard_entries):
    actual = mine_collocations(
        documents(spark, rows), **rules, shard_entries=shard_entries
    )
    assert collect_sorted_rows(actual) == sorted(reference_collocations(rows, **rules))


def test_subsumption_threshold_is_inclusive_and_ties_break_by_split_and_phrase_order(
    rows,
):
    boundary_rows = [
        row[2:7] for row in reference_collocations(rows) if row[0] == "edges"
    ]
    assert boundary_rows == [
        ("just under", 21, 1, 21, 21),
        ("four five", 10, 1, 10, 10),
        ("one two three", 10, 1, 10, 10),
        ("at half here", 10, 1, 20, 10),
        ("just under it", 10, 1, 21, 10),
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    actual = queries.phrase_collocations(spark, corpus_dir)
    assert [name for name, dtype in actual.dtypes if dtype == "bigint"] == [
        "rank",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
    assert (
        collect_sorted_rows(actual)
        == sorted(
            row[:4] + row[5:]
            for row in reference_collocations(read_documents(corpus_dir))
        )
        != []
    )


def test_text_longer_than_scan_size_is_fully_counted(spark):
    repeats = stripes._SCAN_BYTES // 19
    rows = [
        (0, "wholly unremarkable " * repeats, "aa"),
        (1, "wholly unremarkable", "aa"),
    ]
    actual = mine_collocations(documents(spark, rows).coalesce(1), max_words=2).select(
        "phrase", "count", "lang_words"
    )
    total_words = 2 * repeats + 2
    assert collect_sorted_rows(actual) == [
        ("unremarkable wholly", repeats - 1, total_words),
        ("wholly unremarkable", repeats + 1, total_words),
    ]


def test_high_frequency_word_stripe_is_split_into_small_shards(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, ". ".join(f"the {generate_text(rng, 1)}" for _ in range(100)), "aa")
        for doc_id in range(100)
    ]
    merged = stripes.build_merged_stripes(
        documents(spark, rows).select("lang", text_bytes()), 1, 1, shard_entries=400
    )
    shards = merged.filter("prefix = 'the'").collect()
    expected = {
        ngram[1].decode(): count
        for ngram, count in reference_ngram_counts(rows, 2)["aa"].items()
        if len(ngram) == 2
    }
    assert sum(shard.total for shard in shards) == 10_000
    assert sorted(
        entry for shard in shards for entry in shard.extensions.items()
    ) == sorted(expected.items())
    assert max(len(shard.extensions) for shard in shards) < len(expected) / 10


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 10**15
    left = 10**15 + 1
    right = 4 * 10**15
    counts = spark.range(1).selectExpr(f"{count} AS a", f"{left} AS l", f"{right} AS r")
    assert (
        counts.select(score_split("a", "l", "r")).first()[0]
        == 10**6 * count**2 // (left * right)
        == 249_999
    )
