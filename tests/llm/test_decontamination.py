import random
import re

import pyarrow as pa
import pytest
import regex

from clearlane.llm import queries
from clearlane.llm.decontamination import (
    _Search,
    drop_contaminated,
    find_contamination,
    signature_length,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_texts,
    add_conflicting_columns,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def reference_contaminated_pairs(rows, items):
    items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, doc_ngrams in ((doc_id, shingles(text)) for doc_id, text in set(rows)):
        for item_id, item_ngrams in items:
            if item_ngrams and len(doc_ngrams & item_ngrams) / len(item_ngrams) >= 0.8:
                yield doc_id, item_id, len(doc_ngrams & item_ngrams), len(
                    item_ngrams
                ), len(doc_ngrams & item_ngrams) / len(item_ngrams)


def benchmark(spark, items):
    ids = pa.array([item[0] for item in items], pa.int64())
    texts = pa.array([item[1] for item in items], pa.string())
    return spark.createDataFrame(
        add_conflicting_columns(pa.table({"item_id": ids, "text": texts}))
    )


@pytest.fixture(scope="module")
def planted():
    """Build documents and benchmark items of varying length, with overlaps near the contamination threshold."""
    rng = random.Random(4)
    items = [
        (item_id, generate_text(rng, n_words))
        for item_id, n_words in enumerate([4, 5, 6, 9, 14, 24, 54, 104, 400] * 2)
    ]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        prefix = words[
            : 4 + round((len(words) - 4) * rng.choice([0.5, 0.75, 0.8, 0.8, 0.9, 1]))
        ]
        excerpt = rng.choice([" ", ",\n"]).join(prefix)
        padding = (
            generate_text(rng, rng.choice([0, 10, 300, 4_000])) for _ in range(2)
        )
        rows.append(
            (doc_id, f" {rng.choice([excerpt, excerpt.upper()])}. ".join(padding))
        )
    rows += [
        (None, items[4][1]),
        (None, "clean"),
        (900, None),
        *[(901, items[5][1])] * 2,
        (901, "clean"),
    ]
    return rows, [*items, items[5], (None, items[6][1]), (99, None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_all_pairs_at_or_above_threshold(spark, planted, broadcast_bytes):
    rows, items = planted
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    expected = sorted(reference_contaminated_pairs(rows, items), key=str)
    assert sorted(collect_sorted_rows(result_df), key=str) == expected
    assert sum(pair[4] == 0.8 for pair in expected) > 10


def test_drops_only_contaminated_rows(spark, planted):
    rows, items = planted
    input_df = documents(spark, rows)
    result_df = drop_contaminated(input_df, benchmark(spark, items))
    clean_rows = [
        row for row in rows if not any(reference_contaminated_pairs([row], items))
    ]
    assert result_df.columns == input_df.columns
    assert sorted(
        collect_sorted_rows(result_df.select("doc_id", "text")), key=str
    ) == sorted(clean_rows, key=str)
    assert drop_contaminated(input_df, benchmark(spark, [])).count() == len(rows)


@pytest.mark.parametrize("size", [200, 400])
def test_common_prefix_does_not_generate_candidates(spark, size):
    rng = random.Random(size)
    prefix = "which of the following statements is most accurate"

    def generate_question(n_words):
        return " ".join([prefix, *(f"w{rng.randrange(10**9)}" for _ in range(n_words))])

    items = [
        (item_id, generate_question(rng.choice([3, 8, 30]))) for item_id in range(size)
    ]
    rows = [
        (i, generate_question(40) if i % 10 else f"so {items[i // 2][1]}?")
        for i in range(2 * size)
    ]
    search = _Search.of(benchmark(spark, items), 5, 0.8, 1e-6, 0)
    input_df = documents(spark, rows)
    assert search.candidates(input_df).count() == size // 5
    assert collect_sorted_rows(
        search.contained_in(input_df).drop("variant", "item")
    ) == sorted(reference_contaminated_pairs(rows, items))


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir, capsys):
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert (
        collect_sorted_rows(result_df)
        == sorted(
            reference_contaminated_pairs(
                read_texts(corpus_dir), read_texts(corpus_dir, "benchmark")
            )
        )
        != []
    )
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_signatures_are_longer_for_long_documents_and_short_items():
    assert (
        signature_length(256, 200, 1e-6)
        < signature_length(65_536, 200, 1e-6)
        < signature_length(65_536, 8, 1e-6)
    )
