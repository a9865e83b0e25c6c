"""Upper bounds and exact verification for the Jaccard similarity of shingle sets.

Each input text is a row with a numeric `node` ID and a `bytes` column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from clearlane.llm.batches import slice_batches
from clearlane.llm.components import contract_to_stars
from clearlane.llm.steps import store_step

_SCAN_BYTES = 4 << 20
_SKETCH_WORD_COLUMNS = [f"word{i}" for i in range(16)]

SKETCH_COLUMNS = ["shared", *_SKETCH_WORD_COLUMNS]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`shingle_words`) and the minimum Jaccard similarity (`percent`) for two texts to match."""

    shingle_words: int
    percent: int

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles after lowercasing A-Z and splitting on ASCII whitespace.

        If there are fewer than `shingle_words` words, they form a single shingle.
        """
        words = text.lower().split()
        ngrams = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        return set(map(b" ".join, ngrams))

    def is_reached(
        self, overlap: int | Column, size: int | Column, other_size: int | Column
    ) -> bool | Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def hash_shingles(shingles: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles)).view(
        np.int64
    )


def shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per `node` and shingle, for shingles that occur in more than one text.

    Each row has the node's shingle set `size`, the shingle hash (`key`) and its document frequency (`count`).
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SCAN_BYTES):
            hash_arrays = [
                hash_shingles(similarity.shingles(text.as_py()))
                for text in batch["bytes"]
            ]
            sizes = np.array([len(hashes) for hashes in hash_arrays])
            nodes = batch["node"].to_numpy().repeat(sizes)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "size": sizes.repeat(sizes),
                    "key": np.concatenate(hash_arrays),
                }
            )

    postings = store_step(
        texts.mapInArrow(explode_shingles, "node long, size long, key long")
    )
    return postings.join(
        store_step(postings.groupBy("key").count().filter("count > 1")), "key"
    )


def select_prefix_shingles(
    shared: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering, keeping the shingles that could be the rarest a node shares with a matching text.

    All sets use one global order, rarest first, and `rest` is the length of the suffix starting at a shingle.
    The overlap of two sets is at most the smaller `rest` at their first common shingle (Xiao et al., 2008).
    Boilerplate sorts last, so it only generates candidate pairs if it could meet the threshold on its own.
    """
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), desc("key")))
        .cast("long")
    )
    ranked = shared.select("key", "node", "size", suffix_length.alias("rest"))
    return ranked.filter(similarity.is_reached(col("rest"), col("size"), col("rest")))


def build_parity_sketches(shared: DataFrame) -> DataFrame:
    """Return each `node` with its `shared` shingle count and the words of a bitmap where each shingle flips one bit."""
    word_expr = f"pmod(shiftright(key, 6), {len(_SKETCH_WORD_COLUMNS)}) AS word"
    flip_masks = shared.selectExpr(
        "node", word_expr, "shiftleft(1L, int(key & 63)) AS flip"
    )
    bitmap_words = (
        expr(f"bit_xor(if(word = {i}, flip, 0L)) AS {name}")
        for i, name in enumerate(_SKETCH_WORD_COLUMNS)
    )
    return flip_masks.groupBy("node").agg(count("*").alias("shared"), *bitmap_words)


def with_sketches(df: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join `SKETCH_COLUMNS` on `node`. A node without a sketch gets a default, based on `size`, that prunes nothing."""
    defaults = {"shared": "2 * size"} | dict.fromkeys(_SKETCH_WORD_COLUMNS, "0L")
    sketch_exprs = (
        f"coalesce({name}, {default}) AS {name}" for name, default in defaults.items()
    )
    return df.join(sketches, "node", "left").selectExpr(*df.columns, *sketch_exprs)


def overlap_upper_bound(prefix: str) -> Column:
    """Return an upper bound on the shingle overlap between a row's sketch and the sketch in the prefixed columns.

    Each bit that differs between two bitmaps implies a shingle found in only one text (Sandes et al., 2017).
    The bound is nearly tight when the number of differing shared shingles is far below the bitmap's size in bits.
    """
    hamming_expr = " + ".join(
        f"bit_count({word} ^ {prefix}{word})" for word in _SKETCH_WORD_COLUMNS
    )
    return expr(f"shiftright(shared + {prefix}shared - ({hamming_expr}), 1)")


def confirmed_links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, blocks: int
) -> DataFrame:
    """Verify materialized candidate pairs (`high`, `low`) and return edges with the same connectivity as the matches.

    Texts are hashed into `blocks` blocks, and each pair is verified in the grid cell of its two blocks. A cell
    receives each required text once, however many pairs reference it, and a task keeps only one cell's
    shingle sets in memory at a time.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell, shingle_sets = None, {}
        for batch in batches:
            edges = []
            for cell, node, partner, text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if cell != current_cell:
                    current_cell, shingle_sets = cell, {}
                if partner is None:
                    shingle_sets[node] = similarity.shingles(text)
                elif similarity.is_reached(
                    len(shingle_sets[node] & shingle_sets[partner]),
                    len(shingle_sets[node]),
                    len(shingle_sets[partner]),
                ):
                    edges.append((node, partner))
            yield pa.record_batch(
                list(contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)),
                ["high", "low"],
            )

    high_block, low_block = (
        pmod(xxhash64(endpoint), lit(blocks)) for endpoint in ("high", "low")
    )
    cell = least(high_block, low_block) * blocks + greatest(high_block, low_block)
    candidates = pairs.select(
        cell.alias("cell"), col("high").alias("node"), col("low").alias("partner")
    )
    required_nodes = candidates.select(
        "cell", explode(array("node", "partner")).alias("node")
    ).distinct()
    rows = candidates.unionByName(
        required_nodes.join(texts, "node"), allowMissingColumns=True
    )
    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell", "partner")
        .mapInArrow(verify_pairs, "high long, low long")
    )
