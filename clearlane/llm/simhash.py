"""Cluster near-duplicate documents by SimHash fingerprint.

Fingerprints are deduplicated before clustering, so any number of exact copies counts as one node.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct
from xxhash import xxh64_intdigest

from clearlane.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_by_document_key,
    text_bytes,
)
from clearlane.llm.components import connected_components
from clearlane.llm.hamming import find_hamming_edges
from clearlane.llm.steps import store_step

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words forms one shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its cluster).

    Clusters are the connected components of fingerprints within Hamming distance `max_distance`. Null
    texts and texts with no words share fingerprint 0. Rows with a null id are clustered normally; a cluster
    with only null ids has a null `component_id`. Extra columns are ignored, and empty input returns no
    rows. Each text is held fully in memory, using about 10 times its size.
    """
    fingerprints, clusters = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    component_id = col("leader.doc_id").alias("component_id")
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one with the smallest id, with nulls ordered last.

    Ties between different texts are broken by hash. Among rows with the same id and text, any one is kept.
    """
    fingerprints, clusters = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("variant") == col("leader.variant")
    )
    representatives = store_step(
        fingerprints.join(clusters, "fingerprint")
        .filter(is_representative)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .count()
    )
    unique_rows = join_by_document_key(
        documents, representatives.filter("count = 1"), "left_semi"
    )
    duplicate_rows = join_by_document_key(
        documents, store_step(representatives.filter("count > 1")), "left_semi"
    )
    duplicate_rows = duplicate_rows.withColumn(
        "copy",
        row_number().over(Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("variant")),
    )
    return unique_rows.select("row.*").union(
        duplicate_rows.filter("copy = 1").select("row.*")
    )


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and a mapping from fingerprint to cluster representative (`leader`)."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["bytes"]],
                pa.int64(),
            )
            yield batch.drop_columns("bytes").append_column("fingerprint", values)

    texts = documents.select(*document_key(), text_bytes())
    fingerprints = store_step(
        texts.mapInArrow(add_fingerprints, "doc_id long, variant int, fingerprint long")
    )
    min_key = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    )
    distinct_fingerprints = store_step(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    clustered = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    )
    clustered = clustered.select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
    representatives = store_step(
        clustered.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return fingerprints, clustered.join(representatives, "root").select(
        "fingerprint", "leader"
    )
