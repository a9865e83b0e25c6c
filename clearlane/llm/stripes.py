"""Count phrases with the stripes pattern (Lin and Dyer, 2010), which maps each prefix to its next-word counts.

A stripe also counts segment ends as the empty word, so its sum is the prefix's frequency. Each batch of
texts is pre-aggregated into stripes, which are partitioned into *shards* by prefix and summed per word.
Most stripes hold a single word, so a batch's stripes for the same shard are bundled into one row for the
shuffle. To limit skew, the stripe of a very common prefix is split across shards by next word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc
from xxhash import xxh3_64_intdigest

from clearlane.llm.batches import sizes_to_offsets, find_run_starts, slice_batches
from clearlane.llm.steps import materialize_with_metrics
from clearlane.llm.words import tokenize_words, build_translation_table

# Words are separated by spaces and tabs. Phrases never span punctuation or line breaks.
_PHRASE_BYTE_TABLE = build_translation_table(rb"\x20\x09", breaks=rb".,;:!?\x0A-\x0D")

_BUNDLE_KEY = ["lang", "length", "shard", "is_cut"]
_BUNDLE_SCHEMA = (
    "lang string, length long, shard long, is_cut boolean, prefixes binary, sizes array<int>, words binary, "
    "counts array<int>"
)
_MERGED_STRIPE_SCHEMA = (
    "lang string, length long, prefix binary, total long, extensions map<binary, long>"
)

_SCAN_BYTES = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum words a stripe needs in a batch to be considered for splitting, and maximum stripes to split.
_WIDE_STRIPE, _MAX_CUT_PREFIXES = 32, 1 << 16


def build_merged_stripes(
    texts: DataFrame, max_length: int, min_count: int, shard_entries: int
) -> DataFrame:
    """Build the stripes for all prefixes of up to `max_length` words in the `bytes` column, per `lang`.

    Rows have `lang`, `prefix`, its `length` in words, the stripe's `total`, and `extensions`, the next words
    occurring at least `min_count` times. Prefixes below `min_count` may be omitted. A prefix may also span
    several rows, with additive totals and disjoint extensions. The empty prefix's totals count all words.
    """
    shard_plan = _plan_shards(texts, max_length, shard_entries)

    def bundle_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            stripes.bundled(shard_plan)
            for stripes in _iter_local_stripes(batches, max_length)
        )

    def merge_bundles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending, merge_threshold = [], 2 * shard_entries
        for batch in batches:
            if sum(map(len, pending)) > merge_threshold:
                pending = [_sum_stripes(pending)]
                merge_threshold = max(merge_threshold, 2 * len(pending[0]))
            pending.append(_unpack_bundles(batch))
        yield from _summarize_stripes(
            key[0],
            key[1].as_py(),
            _sum_stripes(pending),
            min_count,
            is_cut=key[3].as_py(),
        )

    merged = (
        texts.mapInArrow(bundle_stripes, _BUNDLE_SCHEMA)
        .groupBy(*_BUNDLE_KEY)
        .applyInArrow(merge_bundles, _MERGED_STRIPE_SCHEMA)
    )
    string_casts = {
        "prefix": col("prefix").cast("string"),
        "extensions": col("extensions").cast("map<string, long>"),
    }
    return merged.withColumns(string_casts)


@dataclass(frozen=True)
class _ShardPlan:
    """The shard count, the sorted hashes of the prefixes to split, and the number of parts for each."""

    shards: int
    cut_hashes: np.ndarray
    cut_parts: np.ndarray

    def parts(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.cut_hashes, hashes)
        return np.where(
            np.append(self.cut_hashes, -1)[indices] == hashes,
            np.append(self.cut_parts, 1)[indices],
            1,
        )


def _plan_shards(texts: DataFrame, max_length: int, shard_entries: int) -> _ShardPlan:
    """Count the entries to be shuffled and plan shards of about `shard_entries` that no single stripe dominates."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _iter_local_stripes(batches, max_length):
            sizes = np.bincount(stripes.prefix)
            wide_indices = np.flatnonzero(sizes >= _WIDE_STRIPE)
            yield pa.record_batch(
                {
                    "hash": stripes.prefixes.hashes[wide_indices],
                    "size": sizes[wide_indices],
                }
            )
            yield pa.record_batch(
                {
                    "hash": pa.nulls(1, pa.int64()),
                    "size": [sizes.sum() - sizes[wide_indices].sum()],
                }
            )

    sizes = (
        texts.mapInArrow(count_entries, "hash long, size long")
        .groupBy("hash")
        .agg(F.sum("size").alias("size"))
    )
    sizes, metrics = materialize_with_metrics(sizes, entries=F.sum("size"))
    part_counts = sizes.filter("hash IS NOT NULL").select(
        "hash", ceil(4 * col("size") / shard_entries).alias("parts")
    )
    skewed_prefixes = (
        part_counts.filter("parts > 1")
        .orderBy(desc("parts"))
        .limit(_MAX_CUT_PREFIXES)
        .toArrow()
        .sort_by("hash")
    )
    min_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max((metrics["entries"] or 0) // shard_entries + 1, min_shards)
    return _ShardPlan(
        n_shards,
        skewed_prefixes["hash"].to_numpy(),
        skewed_prefixes["parts"].to_numpy(),
    )


@dataclass(frozen=True)
class _Names:
    """Distinct words or phrases, with hashes that are stable across batches and used only for sharding."""

    texts: pa.Array
    hashes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, unsigned_hashes: np.ndarray) -> "_Names":
        return cls(texts, (unsigned_hashes >> np.uint64(2)).astype(np.int64))

    def lines(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the texts at `indices` with newlines, producing one value per slice defined by `offsets`."""
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.texts.take(indices)), b"\n"
        )


@dataclass(frozen=True)
class _Stripes:
    """A batch's stripes for one language and prefix length: a `count` per (`prefix`, `word`), sorted by that pair."""

    lang: pa.Scalar
    length: int
    prefixes: _Names
    words: _Names
    prefix: np.ndarray
    word: np.ndarray
    count: np.ndarray

    def extended(self) -> _Names:
        """Append each entry's word to its prefix to form the prefixes of the next length."""
        texts = self.prefixes.texts.take(self.prefix), self.words.texts.take(self.word)
        prefix_hashes = self.prefixes.hashes[self.prefix].view(np.uint64)
        word_hashes = self.words.hashes[self.word].view(np.uint64)
        return _Names.hashed(
            pc.binary_join_element_wise(*texts, b" "),
            (prefix_hashes * _HASH_MULTIPLIER + word_hashes) * _HASH_MULTIPLIER,
        )

    def bundled(self, shard_plan: _ShardPlan) -> pa.RecordBatch:
        """Pack the stripes' `prefixes`, `sizes`, `words` and `counts` into one row per non-empty (`shard`, `is_cut`)."""
        part_counts = shard_plan.parts(self.prefixes.hashes)[self.prefix]
        shards = (
            self.prefixes.hashes[self.prefix]
            + self.words.hashes[self.word] % part_counts
        ) % shard_plan.shards
        bundle_ids = 2 * shards + (part_counts > 1)
        order = np.argsort(
            bundle_ids.astype(np.min_scalar_type(2 * shard_plan.shards)), kind="stable"
        )
        bundle_ids = bundle_ids[order]
        prefix_ids = self.prefix[order]

        stripe_starts = np.flatnonzero(
            np.diff(bundle_ids, prepend=-1) | np.diff(prefix_ids, prepend=-1)
        )
        entry_offsets = np.append(find_run_starts(bundle_ids), len(order))
        stripe_offsets = np.searchsorted(stripe_starts, entry_offsets)
        sizes = np.diff(stripe_starts, append=len(order))
        shard, is_cut = np.divmod(bundle_ids[entry_offsets[:-1]], 2)
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(shard)),
                "length": np.full(len(shard), self.length),
                "shard": shard,
                "is_cut": is_cut > 0,
                "prefixes": self.prefixes.lines(
                    prefix_ids[stripe_starts], stripe_offsets
                ),
                "sizes": pa.ListArray.from_arrays(
                    stripe_offsets, sizes.astype(np.int32)
                ),
                "words": self.words.lines(self.word[order], entry_offsets),
                "counts": pa.ListArray.from_arrays(
                    entry_offsets, self.count[order].astype(np.int32)
                ),
            }
        )


def _iter_local_stripes(
    batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[_Stripes]:
    for input_batch in batches:
        for lang in input_batch["lang"].unique():
            for batch in slice_batches(
                [input_batch.filter(pc.equal(input_batch["lang"], lang))], _SCAN_BYTES
            ):
                yield from _build_stripes(batch["bytes"], lang, max_length)


def _build_stripes(
    texts: pa.Array, lang: pa.Scalar, max_length: int
) -> Iterator[_Stripes]:
    tokens = tokenize_words(texts, _PHRASE_BYTE_TABLE)
    end_id = len(tokens.vocabulary)
    vocabulary = pa.concat_arrays([tokens.vocabulary, pa.array([b""])])
    words = _Names.hashed(
        vocabulary,
        np.fromiter(map(xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64),
    )
    next_word_ids = np.where(tokens.ends_piece, end_id, np.roll(tokens.numbers, -1))

    prefixes = words
    prefix_ids = tokens.numbers
    last_positions = np.arange(len(next_word_ids))
    for length in range(1, max_length + 1):
        if not len(last_positions):
            return
        keys = prefix_ids * len(vocabulary) + next_word_ids[last_positions]
        unique_keys, *inverse, counts = np.unique(
            keys, return_inverse=length < max_length, return_counts=True
        )
        stripes = _Stripes(
            lang,
            length,
            prefixes,
            words,
            *np.divmod(unique_keys, len(vocabulary)),
            counts
        )
        yield stripes
        if inverse:
            has_next_word = next_word_ids[last_positions] != end_id
            prefixes = stripes.extended()
            prefix_ids = inverse[0][has_next_word]
            last_positions = last_positions[has_next_word] + 1


def _unpack_bundles(bundles: pa.RecordBatch) -> pa.Table:
    prefixes, words = (
        pc.split_pattern(bundles[name], b"\n").flatten()
        for name in ("prefixes", "words")
    )
    prefix_ids = np.repeat(
        np.arange(len(prefixes)), bundles["sizes"].flatten().to_numpy()
    )
    counts = bundles["counts"].flatten().cast(pa.int64())
    return pa.table(
        {"prefix": prefixes.take(prefix_ids), "word": words, "count": counts}
    )


def _sum_stripes(stripes: list[pa.Table]) -> pa.Table:
    """Merge stripes by summing their counts per prefix and word."""
    grouped = pa.concat_tables(stripes).group_by(["prefix", "word"], use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _summarize_stripes(
    lang: pa.Scalar, length: int, stripes: pa.Table, min_count: int, is_cut: bool
) -> Iterator[pa.RecordBatch]:
    prefixes = stripes["prefix"].combine_chunks().dictionary_encode()
    words = stripes["word"].combine_chunks()
    prefix_ids = prefixes.indices.to_numpy()
    counts = stripes["count"].to_numpy()
    totals = np.zeros(len(prefixes.dictionary), np.int64)
    np.add.at(totals, prefix_ids, counts)

    def build_batch(
        length: int,
        prefix_texts: pa.Array,
        totals: np.ndarray,
        entry_indices: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = sizes_to_offsets(
            np.bincount(prefix_ids[entry_indices], minlength=len(prefix_texts))
        )
        columns = {
            "lang": pa.repeat(lang, len(prefix_texts)),
            "length": np.full(len(prefix_texts), length),
            "prefix": prefix_texts,
        }
        extensions = pa.MapArray.from_arrays(
            offsets, words.take(entry_indices), counts[entry_indices]
        )
        return pa.record_batch(columns | {"total": totals, "extensions": extensions})

    frequent_indices = np.flatnonzero(
        (counts >= min_count) & (pc.binary_length(words).to_numpy() > 0)
    )
    frequent_indices = frequent_indices[np.argsort(prefix_ids[frequent_indices])]
    yield build_batch(length, prefixes.dictionary, totals, frequent_indices).filter(
        (totals >= min_count) | is_cut
    )
    if length == 1:
        yield build_batch(
            0, pa.array([b""]), totals.sum(keepdims=True), frequent_indices[:0]
        )
