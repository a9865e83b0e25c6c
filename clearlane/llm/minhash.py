"""Cluster near-duplicate documents with circulant MinHash LSH, verifying every edge on the full shingle sets.

Only the clusters are needed, so pairs that are already connected through other edges are skipped:

1. Deduplicate identical texts into one *node*, and assign it to LSH buckets by banding its signature.
2. Compare each node with the most central nodes in its buckets. This resolves most clusters, regardless of
   size, with two comparisons per member.
3. Resolve the buckets that still span multiple clusters. In small buckets, verify all cross-cluster pairs.
   In large buckets, first prune those pairs with two exact filters.

The prefix filter uses a set's rarest shingles to prune shared boilerplate and near misses around a large
cluster. The bitmap filter compares small sketches inside the join, so texts just below the threshold do not
become candidates. If many candidates remain, they are verified in progressively larger passes. Each pass
skips pairs whose clusters have already been merged, and the final pass is exhaustive.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from clearlane.llm.circulant import Banding, CirculantMinHash
from clearlane.llm.columns import document_id, text_bytes
from clearlane.llm.components import connected_components
from clearlane.llm.jaccard import (
    SKETCH_COLUMNS,
    SimilarityConfig,
    confirmed_links,
    hash_shingles,
    overlap_upper_bound,
    build_parity_sketches,
    select_prefix_shingles,
    shared_shingles,
    with_sketches,
)
from clearlane.llm.steps import (
    materialize_with_cleanup,
    store_step,
    materialize_with_metrics,
)
from clearlane.operators.ranking import top_n_per_group
from clearlane.session import configured

_INITIAL_CANDIDATES = 2
_FIRST_PARTNERS, _GROWTH = 32, 4
_TILE_ENTRIES = 1024
# Sums of set sizes cannot overflow, and ANSI overflow checks would cost more than comparing the sketches.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


def minhash_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    band_rows: int = 7,
    miss_rate: float = 1e-6,
    crowd: int = 16,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the cluster's smallest id, and `kept` is true for rows with that id. Clusters are the
    connected components of documents whose shingle sets have a Jaccard similarity of at least `percent`
    percent. There are no false positives. LSH misses a pair at the threshold with probability `miss_rate`,
    and more similar pairs far less often. Buckets with more than `crowd` nodes use prefix filtering, and
    each task compares about twice `block_bytes` of text at a time.

    A text with fewer than `shingle_words` words has one shingle. A null text or one without words has none
    and matches nothing. Rows with a null id form edges like any other row, but are `kept` only if every id in
    the cluster is null, in which case `component_id` is null. Duplicate rows get identical results, extra
    columns are ignored, and empty input returns no rows. Each text is loaded in full, using about 25 bytes
    of memory per input byte.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    similarity = SimilarityConfig(shingle_words, percent)
    banding = Banding.reaching(percent / 100, band_rows, miss_rate)
    hashed_docs = documents.select(document_id(), text_bytes()).withColumn(
        "digest", unhex(sha2("bytes", 256))
    )
    signatures = store_step(_compute_signatures(hashed_docs, similarity, banding))
    agg_exprs = (
        F.min("doc_id").alias("least_id"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    )
    nodes = store_step(
        signatures.groupBy("digest")
        .agg(*agg_exprs)
        .withColumn("node", monotonically_increasing_id())
    )
    roots = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_cluster_roots(nodes, hashed_docs, similarity, crowd, block_bytes),
    )

    clustered_nodes = _with_root(nodes.select("digest", "node", "least_id"), roots)
    representatives = store_step(
        clustered_nodes.groupBy("root").agg(F.min("least_id").alias("leader"))
    )
    component_id = when(col("size") > 0, col("leader")).otherwise(col("doc_id"))
    return signatures.join(
        clustered_nodes.join(representatives, "root"), "digest"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _compute_signatures(
    hashed_docs: DataFrame, similarity: SimilarityConfig, banding: Banding
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(banding)
        for batch in batches:
            sizes, buckets = [], []
            for text in batch["bytes"]:
                hashes = hash_shingles(similarity.shingles(text.as_py()))
                sizes.append(len(hashes))
                buckets.append(minhash.buckets(hashes))
            output_batch = batch.drop_columns("bytes").append_column(
                "size", pa.array(sizes, pa.int64())
            )
            yield output_batch.append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int64()))
            )

    return hashed_docs.mapInArrow(
        hash_batches, "doc_id long, digest binary, size long, buckets array<long>"
    )


def _find_cluster_roots(
    nodes: DataFrame,
    hashed_docs: DataFrame,
    similarity: SimilarityConfig,
    crowd: int,
    block_bytes: int,
) -> DataFrame:
    """Return the cluster `root` of each `node` that is connected to a node with a smaller id."""
    entries = nodes.select(explode("buckets").alias("key"), "node", "size")
    members = store_step(
        entries.join(
            store_step(entries.groupBy("key").count().filter("count > 1")), "key"
        )
    )

    candidate_nodes = store_step(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "least_id", "digest"
        )
    )
    is_first_copy = hashed_docs["doc_id"].eqNullSafe(candidate_nodes["least_id"]) & (
        hashed_docs["digest"] == candidate_nodes["digest"]
    )
    texts = (
        hashed_docs.join(candidate_nodes, is_first_copy)
        .select("node", "bytes")
        .dropDuplicates(["node"])
    )
    texts, metrics = materialize_with_metrics(texts, bytes=F.sum(length("bytes")))
    num_blocks = (metrics["bytes"] or 0) // block_bytes + 1

    roots = connected_components(
        confirmed_links(
            store_step(_pair_with_central_nodes(members)), texts, similarity, num_blocks
        )
    )
    entries, shingles = _find_unresolved_entries(
        _with_root(members, roots), texts, similarity, crowd
    )
    candidates, max_outside_main = _find_cross_cluster_entries(entries, similarity)
    sketches = store_step(
        build_parity_sketches(
            shingles.join(candidates.select("node").distinct(), "node", "left_semi")
        )
    )
    pairs_per_entry = _FIRST_PARTNERS
    while True:
        with configured(nodes.sparkSession, _ANSI_DISABLED_CONF):
            pairs = store_step(
                _generate_cross_cluster_pairs(
                    with_sketches(candidates, sketches), similarity, pairs_per_entry
                )
            )
        edges = confirmed_links(pairs, texts, similarity, num_blocks)
        roots = connected_components(edges.union(roots.select("node", "root")))
        if max_outside_main <= pairs_per_entry:
            return roots
        entries = _with_root(candidates.select("key", "node", "size", "rest"), roots)
        pairs_per_entry = pairs_per_entry * _GROWTH
        candidates, max_outside_main = _find_cross_cluster_entries(entries, similarity)


def _pair_with_central_nodes(members: DataFrame) -> DataFrame:
    """Pair each node with the most central nodes in its buckets. Centrality is a node's total bucket collisions."""
    centrality = store_step(
        members.groupBy("node").agg(F.sum(col("count") - 1).alias("centrality"))
    )
    centres = (
        members.join(centrality, "node")
        .groupBy("key")
        .agg(F.max(struct("centrality", "node")).alias("centre"))
    )
    candidates = (
        members.join(store_step(centres), "key")
        .filter("node != centre.node")
        .select("node", "centre")
        .distinct()
    )
    return _to_canonical_pairs(
        top_n_per_group(candidates, ["node"], [desc("centre")], _INITIAL_CANDIDATES),
        col("centre.node"),
    )


def _find_unresolved_entries(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return entries for buckets that span multiple clusters, and the shared shingles of large-bucket members.

    Entries have `key`, `node`, `root`, `size` and `rest`, and both endpoints of each remaining edge share a
    join key. Members of small buckets keep the bucket key; members of large ones are keyed by their rarest shingles.
    """
    mixed_buckets = (
        members.groupBy("key")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = store_step(
        members.join(store_step(mixed_buckets.select("key")), "key")
    )
    small_bucket_entries = unresolved.filter(col("count") <= crowd).selectExpr(
        "key", "node", "root", "size", "size AS rest"
    )
    large_bucket_nodes = store_step(
        unresolved.filter(col("count") > crowd).select("node", "root").distinct()
    )
    shingles = shared_shingles(
        texts.join(large_bucket_nodes, "node", "left_semi"), similarity
    )
    return (
        small_bucket_entries.unionByName(
            select_prefix_shingles(shingles, similarity).join(
                large_bucket_nodes, "node"
            )
        ),
        shingles,
    )


def _find_cross_cluster_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the entries that could connect two clusters, and the maximum `rivals` count across keys.

    A pair's overlap is bounded by its smaller `rest`. The smaller set of a viable pair is a *leading* entry
    (`leads`): an overlap of `rest` would meet the threshold against a set of equal size. A key's main
    cluster is the one with the most leading entries, and `rivals` counts the entries outside it.
    """
    size, max_overlap = col("size"), col("rest")
    entries = store_step(
        entries.withColumn("leads", similarity.is_reached(max_overlap, size, size))
    )
    min_sizes = store_step(
        entries.filter("leads").groupBy("key").agg(F.min(size).alias("least_size"))
    )
    candidates = store_step(
        entries.join(min_sizes, "key").filter(
            similarity.is_reached(max_overlap, size, col("least_size"))
        )
    )

    cluster_counts = candidates.groupBy("key", "root").agg(
        count_if("leads").alias("leading"), count("*").alias("entries")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("leading", "entries"))
    key_stats = cluster_counts.groupBy("key").agg(
        F.max(struct("leading", "entries", "root")).alias("main"), *sum_exprs
    )
    key_stats = key_stats.withColumn(
        "rivals", col("entries") - col("main.entries")
    ).filter("rivals > 0")
    key_stats, metrics = materialize_with_metrics(key_stats, rivals=F.max("rivals"))
    return store_step(candidates.join(key_stats, "key")), metrics["rivals"] or 0


def _generate_cross_cluster_pairs(
    candidates: DataFrame, similarity: SimilarityConfig, pairs_per_entry: int
) -> DataFrame:
    """Pair each entry with about `pairs_per_entry` entries outside its key's main cluster.

    Pairing is exhaustive for keys with at most that many such entries. Each key's entries are hash-partitioned
    by `lot`. Each partition is split into tiles, with tiles of leading entries first, and each tile is joined
    independently. Non-leading entries are never compared with each other.
    """
    # With a power-of-two partition count, nodes that share several keys mostly form the same pairs under each.
    partitioned = candidates.withColumn(
        "lots",
        expr(f"shiftleft(1L, int(ceil(log2(ceil(rivals / {pairs_per_entry})))))"),
    )
    partitioned = partitioned.selectExpr(
        "*",
        f"pmod(xxhash64({pairs_per_entry}, node), lots) AS lot",
        f"ceil(leading / lots / {_TILE_ENTRIES}) AS leading_tiles",
        f"ceil((entries - leading) / lots / {_TILE_ENTRIES}) AS other_tiles",
    )
    tile_expr = "if(leads, pmod(xxhash64(node), leading_tiles), leading_tiles + pmod(xxhash64(node), other_tiles))"
    comparison_cols = "node", "root", "size", "rest", *SKETCH_COLUMNS
    tiles = partitioned.selectExpr(
        "key",
        "lot",
        f"{tile_expr} AS tile",
        *(f"{name} AS other_{name}" for name in comparison_cols),
    )
    probe_tiles_expr = (
        "explode(sequence(0, leading_tiles + if(leads, other_tiles, 0) - 1)) AS tile"
    )
    probes = partitioned.filter("root != main.root").selectExpr(
        "key", "lot", probe_tiles_expr, *comparison_cols
    )
    # Repartition explicitly: AQE sizes partitions by bytes, so it would compare these small rows in only a few tasks.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined = probes.repartition(num_partitions, "key", "lot", "tile").join(
        tiles, ["key", "lot", "tile"]
    )
    max_overlap = least("rest", "other_rest", overlap_upper_bound("other_"))
    could_match = similarity.is_reached(max_overlap, col("size"), col("other_size"))
    return _to_canonical_pairs(
        joined.filter((col("root") != col("other_root")) & could_match),
        col("other_node"),
    )


def _to_canonical_pairs(rows: DataFrame, other_node: Column) -> DataFrame:
    return rows.select(
        greatest("node", other_node).alias("high"),
        least("node", other_node).alias("low"),
    ).distinct()


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
