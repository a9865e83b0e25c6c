"""Exact substring deduplication: remove every long passage that occurs earlier in the corpus.

A *window* is a substring of the minimum length. It is a duplicate if it also starts earlier, either in a
document with a smaller id or at a lower offset in the same document. A whole corpus does not fit in one
index, so Spark first co-locates the windows that could match:

1. Compute an anchor for each window from its bytes alone. A window with a unique anchor is not a duplicate.
2. Assign each remaining anchor to a *shard*, keeping adjacent anchors together where possible. Shuffle the
   text segments they cover to that shard, deduplicating identical segments.
3. Reshard oversized shards using longer anchors, and ultimately whole windows.
4. In each task, build run-length indexes of the now highly repetitive shards and use their matching
   statistics to find the first occurrence of each window. All other occurrences are duplicates.

Hashes only decide where bytes are compared, so a collision costs time but never changes the result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    floor,
    lag,
    lead,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clearlane.llm.batches import (
    enumerate_parts,
    flatten_binary_array,
    find_run_starts,
    slice_batches,
)
from clearlane.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    bind_once,
    document_key,
    join_by_document_key,
    text_bytes,
)
from clearlane.llm.components import find_roots
from clearlane.llm.phrases import MAX_WINDOWS, find_phrases
from clearlane.llm.run_index import RunIndex
from clearlane.llm.steps import (
    materialize_with_cleanup,
    store_step,
    materialize_with_metrics,
)

_RANGE_SCHEMA = "doc_id long, variant int, start long, windows long"
_SEGMENT_SCHEMA = "doc_id long, variant int, start long, shard long, bytes binary"

_SCAN_BYTES = 2 << 20
_INDEX_BYTES = 128 << 10
_NEIGHBOURHOOD_BYTES = 512
# Anchors above this frequency get a dedicated shard, where most of their phrases turn out to be identical.
_FREQUENT_ANCHOR_THRESHOLD = 256


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes of each input row's UTF-8 text.

    A byte is removed if a duplicate window of `min_bytes` covers it. Windows never cross documents, may
    overlap their earlier occurrence, and are matched against the original input. Spans (`start`, `end`) are
    maximal and sorted. A task indexes at most slightly more than `shard_bytes` at a time.

    Rows with the same id and text count as one document and all get its result. Different texts with the
    same id are ordered by hash. Rows with a null id cannot be ordered, so they are excluded from matching.
    Null text is treated as empty. Extra columns are ignored, and empty input returns no rows. Computing
    anchors holds each text fully in memory, along with several numbers per byte.
    """
    spans_df = _with_removed_spans(
        documents.select("doc_id", "text"), min_bytes, shard_bytes
    )
    kept_bytes = bind_once(
        col("bytes"), lambda text: _remove_spans(text, col("removed"))
    ).cast("binary")
    return spans_df.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans found by `remove_repeats` from `text`, dropping documents that are entirely duplicated.

    A character is removed if its first byte is, so text stays valid UTF-8. Rows without spans are unchanged.
    """

    def remove_char_aligned_spans(text: Column) -> Column:
        def align(span: Column, name: str) -> Column:
            return _next_char_boundary(text, span[name]).alias(name)

        return _remove_spans(
            text,
            transform(
                "removed", lambda span: struct(align(span, "start"), align(span, "end"))
            ),
        )

    spans_df = _with_removed_spans(documents, min_bytes, shard_bytes)
    spans_df = spans_df.filter(
        ~exists(
            "removed",
            lambda span: span["end"] - span["start"] == octet_length("row.text"),
        )
    )
    text = when(
        size("removed") > 0, bind_once(col("bytes"), remove_char_aligned_spans)
    ).otherwise(col("row.text"))
    return spans_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_removed_spans(
    documents: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("min_bytes must be at least 1")
    spans = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_spans(documents, window_size, shard_bytes),
    )
    return join_by_document_key(documents, spans, "left").withColumns(
        {
            "removed": coalesce("removed", array()),
            "bytes": coalesce("row.text", lit("")).cast("binary"),
        }
    )


def _find_duplicate_spans(
    documents: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    gram_size = -(-window_size // 3)
    texts = documents.select(*document_key(), text_bytes())
    texts = texts.filter(col("doc_id").isNotNull() & (length("bytes") >= window_size))
    candidates = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_candidate_ranges(texts, window_size, gram_size),
    )
    segments = _deduplicate_and_reshard(
        _extract_segments(texts, candidates, window_size),
        window_size,
        gram_size,
        shard_bytes,
    )
    return _compute_removed_spans(
        candidates, _find_first_occurrence_ranges(segments, window_size), window_size
    )


def _find_candidate_ranges(
    texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return the ranges of windows that may have duplicates, each with the `shard` that would contain them."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SCAN_BYTES):
            row_indices, starts, window_counts, anchors, occurrences = find_phrases(
                batch["bytes"], window_size, gram_size
            )
            yield _build_keyed_batch(
                batch,
                row_indices,
                start=starts,
                windows=window_counts,
                anchor=anchors,
                occurrences=occurrences,
            )

    phrases = store_step(
        texts.mapInArrow(
            compute_anchors, f"{_RANGE_SCHEMA}, anchor long, occurrences long"
        )
    )
    neighbourhood_hash = xxhash64(
        *DOCUMENT_KEY_COLUMNS, floor(col("start") / _NEIGHBOURHOOD_BYTES)
    )
    anchors = phrases.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"), F.min(neighbourhood_hash).alias("home")
    )
    shard = when(col("count") > _FREQUENT_ANCHOR_THRESHOLD, col("anchor")).otherwise(
        col("home")
    )
    anchor_shards = store_step(
        anchors.filter("count > 1").select("anchor", shard.alias("shard"))
    )

    # Gaps and islands: adjacent phrases in a shard share the same `start - before`, so grouping on it merges them.
    preceding_windows = F.sum("windows").over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "shard").orderBy("start")
    ) - col("windows")
    # Duplicate rows yield the same phrases but can differ in `occurrences`, which depends on the rest of the batch.
    candidates = (
        phrases.join(anchor_shards, "anchor")
        .drop("anchor", "occurrences")
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    candidates = candidates.withColumn("before", preceding_windows)
    grouped = candidates.groupBy(
        *DOCUMENT_KEY_COLUMNS,
        "shard",
        col("start") - col("before"),
        floor(col("before") / MAX_WINDOWS),
    )
    ranges = grouped.agg(
        F.min("start").alias("start"), F.sum("windows").alias("windows")
    )
    return ranges.select(*DOCUMENT_KEY_COLUMNS, "start", "windows", "shard")


def _extract_segments(
    texts: DataFrame, ranges: DataFrame, window_size: int
) -> DataFrame:
    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SCAN_BYTES):
            row_indices = pc.list_parent_indices(batch["ranges"]).to_numpy()
            starts, window_counts, shards = (
                field.to_numpy() for field in batch["ranges"].flatten().flatten()
            )
            segments = _extract_substrings(
                batch["bytes"], row_indices, starts, window_counts + window_size - 1
            )
            yield _build_keyed_batch(
                batch, row_indices, start=starts, shard=shards, bytes=segments
            )

    ranges_by_doc = ranges.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_list(struct("start", "windows", "shard")).alias("ranges")
    )
    return texts.join(ranges_by_doc, DOCUMENT_KEY_COLUMNS).mapInArrow(
        slice_texts, _SEGMENT_SCHEMA
    )


def _deduplicate_and_reshard(
    segments: DataFrame, window_size: int, gram_size: int, shard_bytes: int
) -> DataFrame:
    """Keep the first occurrence of each distinct segment and recursively split oversized shards by longer anchors."""
    deduplicated = segments.groupBy("shard", "bytes").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("earliest")
    )
    deduplicated = store_step(
        deduplicated.select(
            "earliest.*", "shard", "bytes", length("bytes").alias("size")
        )
    )
    oversized_shards = (
        deduplicated.groupBy("shard")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > shard_bytes)
    )
    oversized_shards, metrics = materialize_with_metrics(
        oversized_shards.select("shard"), shards=count("*")
    )
    if not metrics["shards"] or gram_size == window_size:
        return deduplicated
    next_gram_size = window_size - (window_size - gram_size) // 9

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _INDEX_BYTES):
            row_indices, starts, window_counts, anchors, _ = find_phrases(
                batch["bytes"], window_size, next_gram_size
            )
            phrases = _extract_substrings(
                batch["bytes"], row_indices, starts, window_counts + window_size - 1
            )
            yield _build_keyed_batch(
                batch,
                row_indices,
                start=batch["start"].to_numpy()[row_indices] + starts,
                shard=anchors,
                bytes=phrases,
            )

    resharded = deduplicated.join(oversized_shards, "shard", "left_semi").mapInArrow(
        reshard, _SEGMENT_SCHEMA
    )
    within_limit = deduplicated.join(oversized_shards, "shard", "left_anti")
    return within_limit.unionByName(
        _deduplicate_and_reshard(resharded, window_size, next_gram_size, shard_bytes)
    )


def _find_first_occurrence_ranges(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the ranges of windows that are first occurrences within their shard."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_first_occurrences_in_batch(batch, window_size)
            for batch in _rebatch_by_shard(batches)
        )

    by_shard = (
        segments.select(*DOCUMENT_KEY_COLUMNS, "start", "shard", "bytes")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return by_shard.mapInArrow(search_shards, _RANGE_SCHEMA)


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by shard into batches sized for indexing, without splitting a shard."""
    buffered = []
    for batch in slice_batches(batches, _INDEX_BYTES):
        last_shard_start = find_run_starts(batch["shard"].to_numpy())[-1]
        if (
            last_shard_start
            or buffered
            and buffered[-1]["shard"][0] != batch["shard"][0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_shard_start]])
            buffered = []
        buffered.append(batch[last_shard_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_first_occurrences_in_batch(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    # Segments cover disjoint window ranges, so after this sort, positions in the index follow corpus order.
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = flatten_binary_array(segments["bytes"])
    index = RunIndex.build(data, offsets)
    pointers, lengths = index.matching_statistics(window_size)
    positions = np.arange(len(pointers))
    roots = find_roots(np.where(lengths >= window_size, pointers, positions))
    first_positions = positions.copy()
    np.minimum.at(first_positions, roots, positions)

    row_indices, local_offsets = enumerate_parts(np.diff(offsets) + 1)
    is_first_occurrence = (first_positions[roots] == positions) & (
        positions + window_size <= index.ends[row_indices]
    )
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_first_occurrence, prepend=False)).reshape(-1, 2).T
    )
    doc_offsets = (
        segments["start"].to_numpy()[row_indices[range_starts]]
        + local_offsets[range_starts]
    )
    return _build_keyed_batch(
        segments,
        row_indices[range_starts],
        start=doc_offsets,
        windows=range_ends - range_starts,
    )


def _compute_removed_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's maximal byte spans covered by candidate windows that are not first occurrences."""

    def to_boundary_events(ranges: DataFrame, sign: int) -> DataFrame:
        return ranges.selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (at, change)",
        )

    events = (
        to_boundary_events(candidates, 1)
        .union(to_boundary_events(first_occurrences, -1))
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    events = (
        events.groupBy(*DOCUMENT_KEY_COLUMNS, "at")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    # The remaining events alternately open and close ranges of duplicate windows.
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("at")
    intervals = events.withColumn(
        "end", lead("at").over(window_spec) + window_size - 1
    ).filter("change > 0")
    starts_new_span = coalesce(col("at") > lag("end").over(window_spec), lit(True))
    with_span_ids = intervals.withColumn("is_apart", starts_new_span).withColumn(
        "span", count_if("is_apart").over(window_spec)
    )
    bounds = struct(
        F.min("at").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    spans = with_span_ids.groupBy(*DOCUMENT_KEY_COLUMNS, "span").agg(
        bounds.alias("bounds")
    )
    return spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list("bounds")).alias("removed")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from binary text and return the rest as a string, without UTF-8 validation."""
    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array(length(text)))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps)


def _next_char_boundary(text: Column, offset: Column) -> Column:
    """Return the first UTF-8 character boundary at or after `offset`."""

    def is_boundary(lookahead: int) -> Column:
        return ~substring(text, offset + lookahead + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )

    return coalesce(
        *(when(is_boundary(lookahead), offset + lookahead) for lookahead in range(3)),
        offset + 3,
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch from the document keys at `row_indices`, followed by the given columns."""
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS} | columns
    )


def _extract_substrings(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary_array(texts)
    buffer = data.tobytes()
    buffer_starts = offsets[row_indices] + starts
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(
                buffer_starts.tolist(), (buffer_starts + sizes).tolist()
            )
        ],
        pa.binary(),
    )
