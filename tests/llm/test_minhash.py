import random
from itertools import combinations

import numpy as np
import pytest

from clearlane.llm import jaccard, minhash, queries
from clearlane.llm.circulant import UNIVERSE_SIZE, Banding, CirculantMinHash
from clearlane.llm.minhash import minhash_groups
from clearlane.session import configured
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_texts, generate_text, read_texts


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def reference_duplicate_groups(rows, width=2, percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and groups[i] is not groups[j]:
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                for index in (merged := groups[i] | groups[j]):
                    groups[index] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), component_id, doc_id == component_id


def apply_random_edits(rng, text, n_edits, positions=None):
    words = text.split()
    for pos in rng.sample(positions or range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assert_matches_brute_force(result_df, rows, **rules):
    assert sorted(collect_sorted_rows(result_df), key=str) == sorted(
        reference_duplicate_groups(rows, **rules), key=str
    )


@pytest.fixture(scope="module")
def rows():
    """Build near-duplicate chains, groups near the similarity threshold, shared boilerplate and edge cases."""
    rng = random.Random(11)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([3, 4, 5, 6])))
    base = generate_text(rng, 100)
    footer = generate_text(rng, 100)
    variants = [apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(200)]
    with_footer = [
        f"{generate_text(rng, rng.randrange(8, 40))} {footer}" for _ in range(100)
    ]
    tokens = [f"n{i}" for i in range(101)]
    at_threshold = [" ".join(part) for part in (tokens, tokens[:81], tokens[21:])]
    texts = [
        *chain,
        *variants,
        *with_footer,
        *(
            apply_random_edits(rng, text, 1)
            for text in variants[:20] + with_footer[:20]
        ),
        *at_threshold,
    ]
    texts += [*edge_case_texts(), *edge_case_texts(), "X", "TWO \n WORDS", "é é"]
    rng.shuffle(texts)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:5],
        (rows[9][0], "another text under one id"),
        (None, base),
        (None, "no id"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (2, 80, {}),
        (2, 80, {"crowd": 1, "block_bytes": 30_000}),
        (5, 60, {"band_rows": 4}),
    ],
)
def test_groups_match_brute_force(spark, rows, monkeypatch, width, percent, sizes):
    monkeypatch.setattr(minhash, "_TILE_ENTRIES", 7)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = minhash_groups(documents(spark, rows), width, percent, **sizes)
    assert_matches_brute_force(result_df, rows, width=width, percent=percent)


def test_query_matches_brute_force(spark, sample_data):
    assert_matches_brute_force(
        queries.minhash_duplicates(spark, sample_data), read_texts(sample_data)
    )


@pytest.fixture
def tried(monkeypatch):
    """Record the number of candidate pairs compared in each pass."""
    original, counts = minhash.confirmed_links, []
    monkeypatch.setattr(
        minhash,
        "confirmed_links",
        lambda *args: counts.append(args[0].count()) or original(*args),
    )
    return counts


def test_sparsely_connected_group_avoids_all_pairs_comparison(spark, tried):
    rng = random.Random(3)
    base = generate_text(rng, 100)
    # Two variants meet the similarity threshold only if they share an edit position.
    rows = [
        (doc_id, apply_random_edits(rng, base, 3, range(1, 99, 2)))
        for doc_id in range(2_000)
    ]
    assert_matches_brute_force(minhash_groups(documents(spark, rows), 2), rows)
    assert sum(tried) < 100 * len(rows)


def test_texts_just_below_threshold_generate_few_candidate_pairs(spark, tried):
    rng = random.Random(4)
    short_text = generate_text(rng, 100)
    long_text = generate_text(rng, 600)
    texts = [
        apply_random_edits(rng, short_text, 4, range(1, 99, 2)) for _ in range(1_000)
    ]
    texts += [
        apply_random_edits(rng, long_text, 22, range(1, 599, 2)) for _ in range(200)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(minhash_groups(documents(spark, rows), 2), rows)
    assert sum(tried) < 10 * len(rows)


def test_sketches_never_underestimate_shingle_overlap(spark):
    rng = random.Random(5)
    config = jaccard.SimilarityConfig(2, 80)
    bases = [generate_text(rng, n_words) for n_words in (10, 100, 5_000)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(len(base.split()) // 3))
        for base in bases
        for _ in range(8)
    ]
    nodes_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS node", "binary(text) AS bytes"
    )
    sketches_df = jaccard.build_parity_sketches(
        jaccard.shared_shingles(nodes_df, config)
    )
    pairs_df = sketches_df.join(
        sketches_df.toDF(*(f"other_{name}" for name in sketches_df.columns))
    ).filter("node < other_node")
    bounds = collect_sorted_rows(
        pairs_df.select("node", "other_node", jaccard.overlap_upper_bound("other_"))
    )
    shingle_sets = [shingles(text, 2) for text in texts]
    assert [pair for *pair, _ in bounds] == [
        list(pair) for pair in combinations(range(len(texts)), 2)
    ]
    assert all(
        bound >= len(shingle_sets[node] & shingle_sets[other_node])
        for node, other_node, bound in bounds
    )


def test_large_groups_and_boilerplate_require_few_comparisons(spark, tried):
    rng = random.Random(2)
    duplicate = generate_text(rng, 100)
    base = generate_text(rng, 100)
    footer = generate_text(rng, 100)
    long_text = generate_text(rng, 800_000)
    texts = [duplicate] * 1_000 + [
        apply_random_edits(rng, base, 2) for _ in range(1_000)
    ]
    texts += [
        f"{apply_random_edits(rng, generate_text(rng, 20), 20)} {footer}"
        for _ in range(1_000)
    ] + [long_text, f"{long_text} end"]
    actual = collect_sorted_rows(
        minhash_groups(documents(spark, enumerate(texts)), 2).select("component_id")
    )
    assert [group for (group,) in actual] == [0] * 1_000 + [1_000] * 1_000 + [
        *range(2_000, 3_000),
        3_000,
        3_000,
    ]
    assert sum(tried) < 5_000


def test_signature_matches_minima_over_circular_shifts_of_second_permutation():
    hasher = CirculantMinHash(Banding(rows=3, bands=5))
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300)
    hashes[0] = np.argmax(hasher.scatter)
    assert (
        np.array_equal(np.sort(hasher.scatter), np.sort(hasher.values))
        and len(set(hasher.values)) == UNIVERSE_SIZE
    )
    for elements in (hashes[:1], hashes):
        positions = hasher.scatter[elements % UNIVERSE_SIZE]
        expected = [
            np.roll(hasher.values, -shift)[positions].min() for shift in range(15)
        ]
        assert hasher.signature(elements).tolist() == expected


def test_band_collision_rate_matches_independent_permutations():
    banding = Banding.reaching(0.8, rows=7, miss_rate=1e-6)
    rng = np.random.default_rng(1)
    hasher = CirculantMinHash(banding)
    unions = rng.integers(2**62, size=(2_000, 50))
    collisions = np.array(
        [hasher.buckets(union[5:]) == hasher.buckets(union[:-5]) for union in unions]
    )
    assert (1 - 0.8**7) ** banding.bands <= 1e-6
    assert (
        collisions.mean() == pytest.approx(0.8**7, rel=0.03)
        and collisions.any(axis=1).all()
    )
