"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A document contains a benchmark item if it has most of the item's word shingles. Their Jaccard similarity,
which MinHash estimates, can still be tiny and shrinks as the document grows. Documents and items are
therefore partitioned by shingle count, and each pair of partitions uses a signature length suited to
their sizes (Zhu et al., "LSH Ensemble", 2016).

Signatures use one-permutation hashing: the hash range is split into equal bins, and each bin's minimum
is a band. Bins are halved from one signature length to the next, so a short signature's minima also appear
in all longer ones, and a single item index serves every partition. Items are indexed only by their rarest
minima, so boilerplate shared by many items, such as a question stem, generates no candidates. Candidates
are then verified against the actual shingles. Everything runs as Spark SQL expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    posexplode_outer,
    rank,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from clearlane.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    bind_once,
    document_key,
    join_by_document_key,
    split_words,
    text_or_empty,
)
from clearlane.llm.steps import store_step, materialize_with_metrics

_HASH_BITS = 62
# Partition p holds sets with a shingle count in [2**p, 2**(p + 1)).
_NUM_SIZE_PARTITIONS = 31
# Maximum size of the Bloom filter over item shingles, in 64-bit words (16 MB).
_FILTER_WORDS = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with `containment` of at least `threshold`.

    Containment is `shared_shingles` / `item_shingles`, both exact distinct counts. Words are lowercased runs
    of letters and digits. The false negative rate for a pair at the threshold is about `miss_rate`.
    The item index is broadcast if the item texts total at most `broadcast_bytes`. Otherwise it is
    shuffle-joined with the document minima that pass a bounded-size Bloom filter.

    Text that is null or shorter than one shingle never matches. Both inputs are deduplicated by id and text,
    and null ids are reported like any other. Extra columns are ignored, and empty input produces no rows.
    Each text is loaded fully into memory, using about 20 bytes per input byte.
    """
    search = _Search.of(benchmark, shingle_words, threshold, miss_rate, broadcast_bytes)
    return search.contained_in(documents).drop("variant", "item")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    broadcast_bytes: int = 4 << 20,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged.

    Removing passages from a text can leave too little of an item to detect. If the original documents are
    passed as `uncut`, a row is also dropped if it retains any shingle of an item contained in the original
    text with the same id.
    """
    search = _Search.of(benchmark, shingle_words, threshold, miss_rate, broadcast_bytes)
    matches = search.contained_in(documents)
    if uncut is not None:
        matches = matches.union(search.left_over_in(documents, uncut))
    return join_by_document_key(
        documents,
        store_step(matches.select(*DOCUMENT_KEY_COLUMNS).distinct()),
        "left_anti",
    ).select("row.*")


@dataclass(frozen=True)
class _Search:
    """Deduplicated benchmark items, keyed by the hash column `item`, with their index and Bloom filter."""

    items: DataFrame
    index: DataFrame
    least_partition: int
    is_small: bool
    known: "_BloomFilter"
    width: int
    threshold: float
    miss_rate: float

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        width: int,
        threshold: float,
        miss_rate: float,
        broadcast_bytes: int,
    ) -> "_Search":
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
        items = items.select(
            "*",
            xxhash64("item_id", "text").alias("item"),
            _sorted_shingle_hashes(width).alias("hashes"),
        )
        items, item_metrics = materialize_with_metrics(
            items, bytes=F.sum(octet_length("text")), hashes=F.sum(F.size("hashes"))
        )
        index, index_metrics = materialize_with_metrics(
            _build_prefix_index(items, threshold), least=F.min("item_partition")
        )
        bloom_filter = _BloomFilter.of(
            items.select(explode("hashes").alias("hash")), item_metrics["hashes"] or 0
        )
        can_broadcast = (item_metrics["bytes"] or 0) <= broadcast_bytes
        return cls(
            items,
            index,
            index_metrics["least"] or 0,
            can_broadcast,
            bloom_filter,
            width,
            threshold,
            miss_rate,
        )

    def contained_in(self, documents: DataFrame) -> DataFrame:
        return self.overlaps(documents, self.candidates(documents)).filter(
            col("containment") >= self.threshold
        )

    def left_over_in(self, documents: DataFrame, uncut: DataFrame) -> DataFrame:
        """Return each modified document's residual overlap with the items contained in its original text."""
        new_keys, old_keys = (
            store_step(df.select(*document_key()).distinct())
            for df in (documents, uncut)
        )
        changed = store_step(
            old_keys.subtract(new_keys).join(
                new_keys.subtract(old_keys).toDF("doc_id", "became"), "doc_id"
            )
        )
        originals = join_by_document_key(
            uncut.select("doc_id", "text"), changed, "left_semi"
        ).select("row.*")
        original_matches = self.contained_in(store_step(originals)).join(
            changed, DOCUMENT_KEY_COLUMNS
        )
        return self.overlaps(
            documents,
            original_matches.selectExpr(
                "doc_id", "became AS variant", "item"
            ).distinct(),
        )

    def candidates(self, documents: DataFrame) -> DataFrame:
        """Return the candidate (document key, `item`) pairs that share an indexed MinHash value."""
        bin_widths = ", ".join(
            f"{width}L" for width in _compute_bin_widths(self.threshold, self.miss_rate)
        )

        def is_bin_minimum(gap_col: str, item_partition: Column) -> Column:
            """Check whether a hash is its bin's minimum at the signature length for this pair of partitions."""
            return (
                col(gap_col)
                >= expr(f"array({bin_widths})")[
                    col("partition") * _NUM_SIZE_PARTITIONS + item_partition
                ]
            )

        probes = _build_signatures(
            documents.select(
                *document_key(), _sorted_shingle_hashes(self.width).alias("hashes")
            ),
            *DOCUMENT_KEY_COLUMNS,
        )
        probes = probes.filter(is_bin_minimum("gap", lit(self.least_partition)))
        if self.is_small:
            collisions = probes.join(broadcast(self.index), "hash")
        else:
            collisions = self.known.sift(probes).join(self.index, "hash")
        in_both_signatures = is_bin_minimum(
            "gap", col("item_partition")
        ) & is_bin_minimum("item_gap", col("item_partition"))
        return (
            collisions.filter(in_both_signatures)
            .select(*DOCUMENT_KEY_COLUMNS, "item")
            .distinct()
        )

    def overlaps(self, documents: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compute the exact shingle overlap of the given (document key, `item`) pairs, omitting those with none."""
        pairs = store_step(pairs)
        key_struct = struct(*DOCUMENT_KEY_COLUMNS).alias("document")
        items = self.items.select(
            "item", "item_id", _shingles(self.width).alias("shingles")
        )
        size = F.size("shingles").cast("long").alias("item_shingles")
        shingle = explode("shingles").alias("shingle")
        item_shingles = pairs.join(items, "item").select(
            key_struct, "item", "item_id", size, shingle
        )

        candidate_docs = join_by_document_key(
            documents.select("doc_id", "text"),
            pairs.select(*DOCUMENT_KEY_COLUMNS),
            "left_semi",
        )
        candidate_docs = candidate_docs.select(key_struct, "row.text")
        doc_shingles = candidate_docs.select(
            "document", explode(_shingles(self.width)).alias("shingle")
        )
        doc_shingles = doc_shingles.withColumn("words", split("shingle", " "))
        doc_shingles = self.known.sift(
            doc_shingles.withColumn(
                "hash", _hash_shingle(*(col("words")[i] for i in range(self.width)))
            )
        )

        shared = item_shingles.join(doc_shingles, ["document", "shingle"], "left_semi")
        shared = shared.groupBy(item_shingles.drop("shingle").columns).agg(
            count("*").alias("shared_shingles")
        )
        containment = (col("shared_shingles") / col("item_shingles")).alias(
            "containment"
        )
        return shared.select(
            "document.*",
            "item",
            "item_id",
            "shared_shingles",
            "item_shingles",
            containment,
        )


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter materialized as at most `size` 64-bit words. Each `hash` sets three bits in one word."""

    words: DataFrame
    size: int

    _MASK = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (44, 50, 56)
    )

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> "_BloomFilter":
        size = min(n_hashes // 2 + 1, _FILTER_WORDS)
        words = hashes.groupBy((col("hash") % size).alias("word")).agg(
            expr(f"bit_or({cls._MASK}) AS bits")
        )
        return cls(store_step(words), size)

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose `hash` may be in the filter, without a shuffle. False positives are possible."""
        might_contain = expr(
            f"word = hash % {self.size} AND (bits | {self._MASK}) = bits"
        )
        return df.join(broadcast(self.words), might_contain, "left_semi")


def _build_prefix_index(items: DataFrame, threshold: float) -> DataFrame:
    """Build the prefix-filter index with columns `item`, `hash`, `item_gap` and `item_partition`.

    If a match can miss at most k of an item's shingles, the k + 1 that occur in the fewest items are indexed.
    Ties are included too, since each extra hash shortens the signatures. `item_partition` is based on the
    number of indexed hashes that a match must contain.
    """
    item_hashes = _build_signatures(
        items.withColumn("size", F.size("hashes")), "item", "size"
    ).filter("hash IS NOT NULL")
    item_window = Window.partitionBy("item")
    max_missing = col("size") - greatest(ceil(col("size") * threshold - 1e-6), lit(1))
    ranked = item_hashes.join(item_hashes.groupBy("hash").count(), "hash").withColumn(
        "place", rank().over(item_window.orderBy("count"))
    )
    partition = _size_partition(count("*").over(item_window) - max_missing).alias(
        "item_partition"
    )
    return ranked.filter(col("place") <= max_missing + 1).select(
        "item", "hash", col("gap").alias("item_gap"), partition
    )


def _map_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each shingle of `width` consecutive words and return the distinct results."""

    def build_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(F.size(words) - (width - 1), lit(0)))
        return transform(
            start_words,
            lambda word, i: combine(
                word, *(words[i + offset] for offset in range(1, width))
            ),
        )

    return array_distinct(
        bind_once(
            split_words(lower(text_or_empty()), r"^\p{L}\p{N}\p{M}"), build_shingles
        )
    )


def _shingles(width: int) -> Column:
    return _map_shingles(width, lambda *words: concat_ws(" ", *words))


def _hash_shingle(*words: Column) -> Column:
    return shiftrightunsigned(xxhash64(*words), 64 - _HASH_BITS)


def _sorted_shingle_hashes(width: int) -> Column:
    return sort_array(_map_shingles(width, _hash_shingle))


def _size_partition(size: Column) -> Column:
    return floor(log2(size + 0.5)).cast("int")


def _build_signatures(hash_sets: DataFrame, *key_columns: str) -> DataFrame:
    """Explode each set into one row per hash, with the set's size `partition` and the hash's `gap`.

    The gap is the XOR of a hash and its predecessor in sorted order. It is at least the bin width
    if and only if the hash is the minimum of its bin.
    """
    with_partition = hash_sets.select(
        *key_columns, "hashes", _size_partition(F.size("hashes")).alias("partition")
    )
    # An outer explode keeps Spark from hashing every text a second time to filter out empty sets.
    hashes = with_partition.select(
        "*", posexplode_outer("hashes").alias("rank", "hash")
    )
    gap = coalesce(
        col("hash").bitwiseXOR(get("hashes", col("rank") - 1)), lit(1 << _HASH_BITS)
    )
    return hashes.select(
        *key_columns,
        greatest("partition", lit(0)).alias("partition"),
        "hash",
        gap.alias("gap"),
    )


@cache
def _compute_bin_widths(threshold: float, miss_rate: float) -> tuple[int, ...]:
    """Return the largest bin width meeting `miss_rate` for each (document, item) partition pair, in row-major order.

    A document that contains an item covers at least a `threshold` fraction of their union, which bounds its size.
    """
    return tuple(
        (1 << _HASH_BITS)
        // signature_length(
            math.ceil((2 << doc_partition) / threshold), 1 << item_partition, miss_rate
        )
        for doc_partition in range(_NUM_SIZE_PARTITIONS)
        for item_partition in range(_NUM_SIZE_PARTITIONS)
    )


def signature_length(
    union_size: int, intersection_size: float, miss_rate: float
) -> int:
    """Return the smallest power-of-two bin count for which P(no shared shingle is a bin minimum) <= `miss_rate`."""
    for bits in range(_HASH_BITS):
        shingles_per_bin = union_size / (1 << bits)
        shingle_miss_rate = 1 + math.expm1(-shingles_per_bin) / shingles_per_bin
        if shingle_miss_rate ** math.ceil(intersection_size) <= miss_rate:
            return 1 << bits
    return 1 << _HASH_BITS
