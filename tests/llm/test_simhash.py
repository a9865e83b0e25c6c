"""Test SimHash fingerprints, edges and duplicate groups against a brute-force all-pairs reference."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clearlane.llm import queries
from clearlane.llm.components import connected_components
from clearlane.llm.hamming import (
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
    join_probes_to_tiles,
)
from clearlane.llm.simhash import drop_near_duplicates, near_duplicate_groups
from clearlane.session import configured
from clearlane.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, read_texts


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_duplicate_groups(fingerprints, ids, max_distance):
    """Return the minimum ID in each fingerprint's connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    ids, texts = zip(*sorted(read_texts(corpus_dir)))
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_duplicate_groups(np.array(fingerprints, np.uint64), ids, 3),
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus_dir)) == list(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 5), (6, 4), (0, None)]
)
def test_hamming_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, distance, partitions
):
    rng = random.Random(distance)
    values = {0, 1, 2**63, 2**64 - 1} | {rng.getrandbits(22) << 20 for _ in range(500)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max(distance - 1, 1), distance + 1)
                )
            )
            values.add(value)
    unsigned = np.array(sorted(values), np.uint64)
    signed = unsigned.view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed], "fingerprint long"
    ).repartition(3)
    roots = dict(
        collect_sorted_rows(
            connected_components(
                find_hamming_edges(fingerprints_df, distance, partitions, tile_size=16)
            )
        )
    )
    assert [roots.get(value, value) for value in signed] == reference_duplicate_groups(
        unsigned, signed, distance
    )


def test_skewed_bucket_comparisons_are_distributed_across_tasks(spark):
    skewed_df = create_small_df(
        spark, [(7, value) for value in range(2_000)], "bucket long, fingerprint long"
    ).repartition(3)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        joined_df = join_probes_to_tiles(skewed_df, skewed_df, tile_size=32).selectExpr(
            "spark_partition_id() AS task", "size(members) AS work"
        )
        task_comparisons = [
            comparisons
            for _, comparisons in collect_sorted_rows(
                joined_df.groupBy("task").sum("work")
            )
        ]
    assert (
        sum(task_comparisons) == 2_000**2
        and max(task_comparisons) < sum(task_comparisons) / 5
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    for index, thresholds in enumerate(allocate_thresholds(list(costs)).T):
        valid_allocations = (
            units for units in product(range(5), repeat=3) if sum(units) == 4
        )
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, index].sum()
        )


def test_correlated_bits_share_a_partition():
    bit_cluster = np.arange(64) % 4
    groups = group_bits(np.where(bit_cluster[:, None] == bit_cluster, -0.9, 0.1), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [(node + 1, node) for node in range(300)] + [
        (2_000, node) for node in range(1_000, 1_400)
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(create_small_df(spark, edges, "high long, low long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 301), 0) | dict.fromkeys(
        [*range(1_001, 1_400), 2_000], 1_000
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 4_000) for seed in range(4))
    docs = [
        (5, a),
        (3, a.upper()),
        (None, a),
        (4, f"{a} more"),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
    ]
    docs = documents(spark, [*docs, (9, None), (8, " ")])
    groups_df = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert collect_sorted_rows(groups_df) == [
        (3, 3),
        (4, 3),
        (5, 3),
        *[(7, 7)] * 3,
        (8, 8),
        (9, 8),
        (None, 3),
        *[(None, None)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, a.upper()), (7, b), (7, c), (8, " "), (None, d)]
    assert sorted(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text")), key=str
    ) == sorted(expected, key=str)
