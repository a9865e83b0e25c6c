"""Compute each group's k-skyband: the terms dominated by fewer than k others (Papadias et al., 2005).

A term dominates another in its group if its `count` is at least as high, its `lang_count` is at least as
low, and it sorts earlier in UTF-8 order. The skyband contains the top k for any score that increases with
`count`, decreases with `lang_count` and breaks ties by term order. Dominance is transitive, so a group's
skyband can be computed from the skybands of its partitions.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from clearlane.llm.batches import find_run_starts
from clearlane.llm.steps import materialize_with_metrics

_TERMS_PER_BATCH = 512
_MAX_COUNT_SENTINEL = np.iinfo(np.int64).max


def compute_skybands(terms: DataFrame, k: int, fan_in: int = 32) -> DataFrame:
    """Return the rows (`group`, `term`, `count`, `lang_count`, ...) in their group's skyband.

    Each partition is pruned locally, then the results are combined in a tree reduction. No task receives
    more than `fan_in` partial skybands of a group, regardless of the group's size.
    """
    local_skybands = _filter_local_skybands(terms, k).withColumn(
        "origin", spark_partition_id()
    )
    merged, metrics = materialize_with_metrics(local_skybands, last=F.max("origin"))
    max_origin = metrics["last"]
    while max_origin:
        max_origin //= fan_in
        merged = _filter_local_skybands(
            merged.withColumn("origin", expr(f"origin div {fan_in}")).repartition(
                "group", "origin"
            ),
            k,
        )
    return merged.drop("origin")


class Skyband:
    """Incremental skyband for one group, storing counts by descending `count`. Terms must arrive in UTF-8 order."""

    def __init__(self, k: int):
        self._k = k
        self._counts = self._lang_counts = np.empty(0, np.int64)
        self._kth_lowest = np.array([_MAX_COUNT_SENTINEL])

    def admit(self, counts: np.ndarray, lang_counts: np.ndarray) -> np.ndarray:
        """Add the qualifying terms to the skyband and return their indices. Later terms cannot evict them."""
        n_potential_dominators = np.searchsorted(-self._counts, -counts, side="right")
        candidates = np.flatnonzero(
            lang_counts < self._kth_lowest[n_potential_dominators]
        )
        count = counts[candidates, None]
        lang_count = lang_counts[candidates, None]
        dominated_by_members = (self._counts >= count) & (
            self._lang_counts <= lang_count
        )
        dominated_by_candidates = np.tril(
            (count.T >= count) & (lang_count.T <= lang_count), -1
        )
        admitted = candidates[
            dominated_by_members.sum(axis=1) + dominated_by_candidates.sum(axis=1)
            < self._k
        ]
        if len(admitted):
            self._add(counts[admitted], lang_counts[admitted])
        return admitted

    def _add(self, counts: np.ndarray, lang_counts: np.ndarray) -> None:
        counts = np.append(self._counts, counts)
        lang_counts = np.append(self._lang_counts, lang_counts)
        order = np.argsort(-counts, kind="stable")
        self._counts, self._lang_counts = counts[order], lang_counts[order]
        # Entry n is the k-th lowest lang_count of the first n members. Each pass finds the next lowest.
        lowest = np.zeros(len(order) + 1, np.int64)
        for _ in range(self._k):
            lowest = np.append(
                _MAX_COUNT_SENTINEL,
                np.minimum.accumulate(np.maximum(self._lang_counts, lowest[:-1])),
            )
        self._kth_lowest = lowest


def _filter_local_skybands(terms: DataFrame, k: int) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = skyband = None
        for batch in batches:
            groups, counts, lang_counts = (
                batch[name].to_numpy() for name in ("group", "count", "lang_count")
            )
            keep_mask = np.zeros(len(batch), bool)
            chunk_starts = np.union1d(
                find_run_starts(groups), np.arange(0, len(batch), _TERMS_PER_BATCH)
            )
            for start, end in pairwise([*chunk_starts, len(batch)]):
                if groups[start] != current_group:
                    current_group, skyband = groups[start], Skyband(k)
                keep_mask[
                    start + skyband.admit(counts[start:end], lang_counts[start:end])
                ] = True
            yield batch.filter(keep_mask)

    return terms.sortWithinPartitions("group", "term").mapInArrow(
        filter_partition, terms.schema
    )
