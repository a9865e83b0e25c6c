"""Document scoring with a count-based model that may be too large for a single machine.

Documents are hash-partitioned into blocks. Each block emits its distinct *items*, such as words, with their
counts in its training documents. The model is a table computed from the aggregated counts, and each block
is joined to only the model rows for its own items. An item is therefore shuffled once per block regardless
of its frequency, and nothing is broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, pmod, xxhash64

from clearlane.llm.batches import slice_batches
from clearlane.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, text_bytes
from clearlane.llm.steps import store_step

# Splits texts into a flat array of items and per-text offsets. Every text has at least one item.
ItemSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into blocks, with those outside the training set flagged as `held_out`."""

    rows: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, learn_from: Column, block_bytes: int = 24 << 20
    ) -> "Blocks":
        """Partition documents into blocks of about `block_bytes`, or smaller if needed to use all cores."""
        held_out = (~coalesce(learn_from, lit(False))).alias("held_out")
        texts = documents.select(*document_key(), held_out, text_bytes())
        total_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 0
        num_blocks = max(
            -(-total_bytes // block_bytes),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            texts.withColumn(
                "block", pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(num_blocks))
            )
        )

    def item_counts(self, splitter: ItemSplitter, item_type: str) -> DataFrame:
        """Return a materialized table with the training `count`, possibly 0, of each distinct `item` per `block`."""

        def count_items(block: pa.Table) -> pa.Table:
            counts = pa.Table.from_batches(_count_in_slices(block, splitter))
            totals = counts.group_by("item", use_threads=False).aggregate(
                [("count", "sum")]
            )
            block_ids = pa.repeat(block["block"][0], totals.num_rows)
            return pa.table(
                {
                    "block": block_ids,
                    "item": totals["item"],
                    "count": totals["count_sum"],
                }
            )

        return store_step(
            self.rows.groupBy("block").applyInArrow(
                count_items, f"block long, item {item_type}, count long"
            )
        )

    def sum_over_items(
        self, splitter: ItemSplitter, block_items: DataFrame, model: DataFrame
    ) -> DataFrame:
        """Return each row's key, `held_out`, `n_items`, and the sum of each model value column over its items.

        `block_items` is the output of `item_counts`. The model must have a row for every `item` in it.
        """
        value_columns = [name for name in model.columns if name != "item"]

        def sum_item_values(block: pa.Table, model_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _sum_in_slices(
                    block, splitter, model_rows.combine_chunks(), value_columns
                )
            )

        model_by_block = store_step(
            block_items.select("block", "item").join(model, "item")
        )
        sum_fields = ", ".join(f"{name} double" for name in value_columns)
        schema = (
            f"doc_id long, variant int, held_out boolean, n_items long, {sum_fields}"
        )
        return store_step(
            self.rows.groupBy("block")
            .cogroup(model_by_block.groupBy("block"))
            .applyInArrow(sum_item_values, schema)
        )


def _count_in_slices(
    block: pa.Table, splitter: ItemSplitter
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(block.to_batches(), _SLICE_BYTES):
        items, offsets = splitter(batch["bytes"])
        encoded_items = items.dictionary_encode()
        training_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = np.bincount(
            encoded_items.indices.to_numpy()[training_mask],
            minlength=len(encoded_items.dictionary),
        )
        yield pa.record_batch({"item": encoded_items.dictionary, "count": counts})


def _sum_in_slices(
    block: pa.Table,
    splitter: ItemSplitter,
    model_rows: pa.Table,
    value_columns: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(block.to_batches(), _SLICE_BYTES):
        items, offsets = splitter(batch["bytes"])
        model_indices = pc.index_in(items, model_rows["item"]).to_numpy()
        sums = {
            name: np.add.reduceat(
                model_rows[name].to_numpy()[model_indices], offsets[:-1], dtype=float
            )
            for name in value_columns
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*DOCUMENT_KEY_COLUMNS, "held_out")}
            | {"n_items": np.diff(offsets)}
            | sums
        )
