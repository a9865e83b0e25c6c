"""Measure vocabulary divergence between the sources of a language and find each source's distinctive terms.

A *group* is a (language, source) pair. Its term frequencies are smoothed relative frequencies in parts per
billion, and the distance between frequencies p and q is floor((p - q)^2 / (p + q)). Summing over all terms gives
the triangular discrimination of two distributions, which ranges from 0 to about two billion. All steps use
integer arithmetic, so results are exactly reproducible.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from clearlane.llm.batches import slice_batches
from clearlane.llm.columns import text_bytes
from clearlane.llm.skyband import compute_skybands
from clearlane.llm.steps import materialize_with_cleanup, store_step
from clearlane.llm.words import tokenize_words, build_translation_table

# A term is a sequence of ASCII letters and non-ASCII characters.
_TERM_BYTE_TABLE = build_translation_table(rb"\x00-\x40\x5B-\x60\x7B-\x7F")
_FREQUENCY_SCALE = 1_000_000_000
_SMOOTHING = 2

_SCAN_BYTES = 8 << 20
_TILE_KEYS = ["lang", "low_block", "high_block", "slice"]


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tile_sources: int = 128,
    tile_terms: int = 4096,
) -> DataFrame:
    """Return two rankings of (`item`, `value`) rows for each `lang` and `source`, identified by `part`.

    Part 'pair' lists the distance to every other source of the language. Part 'term' lists the `top_terms`
    terms that are most overrepresented in the source relative to the whole language. `rank` starts at 1
    and orders by descending value, then by the item's UTF-8 bytes. Only terms that occur in at least
    `min_documents` documents of a language are included. Tile sizes bound task memory and do not affect results.

    A null text, language or source is treated as an empty string. IDs and extra columns are ignored, and
    duplicate rows count as separate documents. A source with no terms is treated as a uniform distribution,
    and all distances are 0 in a language with no terms. Empty input returns no rows. Each text is loaded
    in full, using about 15 bytes of memory per input byte.
    """
    if min(min_documents, top_terms, tile_sources, tile_terms) < 1:
        raise ValueError(
            "min_documents, top_terms and the tile sizes must be at least 1"
        )
    group_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    )
    texts = documents.select(*group_columns, text_bytes())
    counts = materialize_with_cleanup(
        documents.sparkSession, lambda: _count_frequent_terms(texts, min_documents)
    )
    groups = store_step(_compute_group_stats(texts, counts))
    frequencies = counts.join(groups, ["lang", "source"]).withColumn(
        "p", _relative_frequency("count", "total")
    )

    scores = _compute_source_distances(
        frequencies, groups, tile_sources, tile_terms
    ).withColumn("part", lit("pair"))
    scores = scores.unionByName(
        _find_distinctive_terms(frequencies, groups, top_terms).withColumn(
            "part", lit("term")
        )
    )
    rank = row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(desc("value"), "item")
    )
    ranked = scores.select(
        "lang", "source", "part", "item", "value", rank.alias("rank")
    )
    return ranked.filter((col("part") == "pair") | (col("rank") <= top_terms))


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-group `count` and per-language `lang_count` of each term that meets `min_documents`."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_count_terms, slice_batches(batches, _SCAN_BYTES))

    partial_counts = texts.mapInArrow(
        count_partition_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    counts = store_step(
        partial_counts.groupBy(
            "lang", "source", col("term").cast("string").alias("term")
        ).agg(*sums)
    )
    terms = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("spread")
    )
    frequent_terms = store_step(
        terms.filter(col("spread") >= min_documents).drop("spread")
    )
    return counts.drop("documents").join(frequent_terms, ["lang", "term"])


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_words(batch["bytes"], _TERM_BYTE_TABLE)
    vocab_size = max(len(words.vocabulary), 1)
    doc_term_keys, counts = np.unique(
        words.rows * vocab_size + words.numbers, return_counts=True
    )
    rows, terms = np.divmod(doc_term_keys, vocab_size)

    langs, sources = (batch[name].dictionary_encode() for name in ("lang", "source"))
    keys = {
        "lang": langs.indices.take(rows),
        "source": sources.indices.take(rows),
        "term": terms,
    }
    grouped = pa.table(keys | {"n": counts}).group_by(list(keys), use_threads=False)
    grouped = grouped.aggregate([("n", "sum"), ("n", "count")])
    lang, source, term, count, doc_count = (
        grouped[name].combine_chunks() for name in (*keys, "n_sum", "n_count")
    )
    columns = [
        langs.dictionary.take(lang),
        sources.dictionary.take(source),
        words.vocabulary.take(term),
    ]
    return pa.record_batch([*columns, count, doc_count], [*keys, "count", "documents"])


def _compute_group_stats(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each `group` with its index within its language (`number`) and its token count (`total`).

    Each row also has the language's token count (`lang_total`) and vocabulary size (`terms`).
    """
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    lang_stats = counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), count_distinct("term").alias("terms")
    )
    groups = (
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
    )
    source_index = row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    indexed = (
        groups.join(lang_stats, "lang", "left")
        .fillna(0)
        .withColumn("number", source_index)
    )
    return indexed.withColumn("group", monotonically_increasing_id())


def _relative_frequency(count_expr: str, total_expr: str) -> Column:
    """Return the smoothed relative frequency in parts per billion.

    The product uses a decimal because it overflows 64 bits for a term that occurs ten billion times.
    """
    smoothed = f"cast({count_expr} + {_SMOOTHING} AS decimal(20, 0))"
    return expr(
        f"1 + {smoothed} * {_FREQUENCY_SCALE} div greatest({total_expr} + {_SMOOTHING} * terms, 1)"
    )


def _find_distinctive_terms(
    frequencies: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Return each group's k-skyband of terms overrepresented relative to its language, with exact scores."""
    overrepresented = frequencies.withColumn(
        "q", _relative_frequency("lang_count", "lang_total")
    ).filter("p > q")
    candidates = compute_skybands(
        overrepresented.select("group", "term", "count", "lang_count", "p", "q"), k
    ).join(groups, "group")
    return candidates.selectExpr(
        "lang", "source", "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )


def _compute_source_distances(
    frequencies: DataFrame, groups: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Compute pairwise source distances per language by summing over tiles (two source blocks by one term slice)."""
    blocks = groups.groupBy("lang").agg(
        expr(f"max(number) div {tile_sources} AS last_block")
    )
    n_slices = greatest(ceil(col("terms") / tile_terms), lit(1))

    def replicate_to_tiles(df: DataFrame, *columns: str | Column) -> DataFrame:
        df = df.join(blocks, "lang").withColumn(
            "block", expr(f"number div {tile_sources}")
        )
        df = df.withColumn("other", explode(sequence(lit(0), "last_block")))
        block_pair = {
            "low_block": least("block", "other"),
            "high_block": greatest("block", "other"),
        }
        return df.withColumns(block_pair).select(*_TILE_KEYS, "number", *columns)

    tiled_terms = replicate_to_tiles(
        frequencies.withColumn("slice", pmod(xxhash64("term"), n_slices)), "term", "p"
    )
    sources = groups.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    sources = store_step(
        replicate_to_tiles(
            sources,
            "source",
            "block",
            "terms",
            _relative_frequency("0", "total").alias("unused"),
        )
    )
    partials = sources.groupBy(*_TILE_KEYS).cogroup(tiled_terms.groupBy(*_TILE_KEYS))
    partials = partials.applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    return partials.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _compute_tile_distances(sources: pa.Table, used: pa.Table) -> pa.Table:
    """Compute one tile's partial distances. Cost scales with the tile's frequency entries, not the vocabulary size.

    The first slice adds a baseline that assumes every term is absent from both sources. Each observed frequency
    then adds a correction, which is halved when the other source also has the term and adds the other half.
    """
    sources = sources.sort_by("number")
    unseen_freqs = sources["unused"].to_numpy()
    blocks = sources["block"].to_numpy()
    terms = used["term"].combine_chunks().dictionary_encode()
    source_indices = np.searchsorted(
        sources["number"].to_numpy(), used["number"].to_numpy()
    )
    freqs = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    freqs[terms.indices.to_numpy(), source_indices] = used["p"].to_numpy()

    baseline = _chi_square_distance(unseen_freqs[:, None], unseen_freqs)
    doubled_corrections = np.zeros_like(baseline)
    for source in np.unique(source_indices):
        term_freqs = freqs[freqs[:, source] > 0]
        corrections = (
            _chi_square_distance(
                term_freqs[:, [source]],
                np.where(term_freqs > 0, term_freqs, unseen_freqs),
            )
            - baseline[source]
        )
        doubled_corrections[source] = np.where(
            term_freqs > 0, corrections, 2 * corrections
        ).sum(axis=0)
    tile = sources[:1].to_pylist()[0]
    distances = (doubled_corrections + doubled_corrections.T) // 2 + baseline * (
        0 if tile["slice"] else tile["terms"]
    )

    is_cross_block = tile["low_block"] < tile["high_block"]
    left, right = np.nonzero(
        blocks[:, None] != blocks
        if is_cross_block
        else ~np.eye(len(sources), dtype=bool)
    )
    pairs = sources.select(["lang", "source"]).take(left)
    return pairs.append_column("item", sources["source"].take(right)).append_column(
        "value", [distances[left, right]]
    )


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
