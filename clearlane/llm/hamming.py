"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions. If thresholds t_1 ... t_m, each at least -1, sum to distance - m + 1,
then two fingerprints within that distance differ by at most t_i bits in some partition i.
Any such thresholds find every edge, so each fingerprint uses those with the lowest estimated cost and
skips partitions where its value falls in a hot bucket.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from clearlane.llm.components import contract_to_stars
from clearlane.llm.steps import store_step

BitPositions = tuple[int, ...]

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into two halves.

    `shares[h][d, v]` is the fraction of fingerprints at Hamming distance d from value v in half h.
    """

    halves: tuple[BitPositions, BitPositions]
    shares: tuple[np.ndarray, np.ndarray]

    @property
    def bits(self) -> BitPositions:
        return self.halves[0] + self.halves[1]

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Return probe cost plus expected candidate count, indexed by threshold (starting at -1) and fingerprint."""
        first, second = (
            fractions[:, _extract_bits(fingerprints, half)]
            for half, fractions in zip(self.halves, self.shares)
        )
        costs = np.zeros((len(first) + 1, len(fingerprints)))
        for distance in range(len(first)):
            selectivity = sum(
                first[half_distance] * second[distance - half_distance]
                for half_distance in range(distance + 1)
            )
            costs[distance + 1] = (
                costs[distance]
                + total * selectivity
                + _PROBE_COST * math.comb(len(self.bits), distance)
            )
        return costs

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most `threshold` of this partition's bits."""
        return np.array(
            [
                _bit_mask(subset)
                for size in range(threshold + 1)
                for subset in combinations(self.bits, size)
            ]
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connected components as all pairs within `max_distance`.

    Nodes are the distinct `fingerprint` values. The input is scanned several times, so it should be
    materialized. By default, bit partitions are about log2(fingerprint count) bits wide, and at least 21.
    Each index bucket is split into tiles of about `tile_size` entries that are distributed across tasks,
    and each batch's verified pairs are immediately contracted to stars.
    """
    total, correlation = _compute_bit_correlation(fingerprints)
    n_partitions = n_partitions or max(round(64 / max(math.log2(total + 1), 21)), 2)
    if not 2 <= n_partitions <= 32 or not 0 <= max_distance < 64:
        raise ValueError("there must be 2 to 32 partitions and a distance of 0 to 63")
    partitions = _build_bit_partitions(
        fingerprints, group_bits(correlation, n_partitions), max_distance
    )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            all_thresholds = allocate_thresholds(
                [partition.costs(values, total) for partition in partitions]
            )
            for partition, thresholds in zip(partitions, all_thresholds):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from _generate_probes(
                        values[thresholds == threshold],
                        _bit_mask(partition.bits),
                        partition.flips(threshold),
                    )

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high_nodes = batch["fingerprint"].take(
                pc.list_parent_indices(batch["close"])
            )
            stars = contract_to_stars(
                high_nodes.to_numpy(), batch["close"].flatten().to_numpy()
            )
            yield pa.record_batch(list(stars), ["high", "low"])

    def is_edge(member: Column) -> Column:
        return (member < col("fingerprint")) & (
            bit_count(member.bitwiseXOR(col("fingerprint"))) <= max_distance
        )

    probes = fingerprints.select("fingerprint").mapInArrow(
        build_probes, "bucket long, fingerprint long"
    )
    matched = join_probes_to_tiles(
        probes, _build_index_entries(fingerprints, partitions), tile_size
    ).filter(exists("members", is_edge))
    verified = matched.select(
        "fingerprint", F.filter("members", is_edge).alias("close")
    )
    return verified.mapInArrow(reduce_to_stars, "high long, low long")


def join_probes_to_tiles(
    probes: DataFrame, entries: DataFrame, tile_size: int
) -> DataFrame:
    """Join each probe to the `members` of every tile in its bucket. Both inputs have `bucket` and `fingerprint`."""
    hot_buckets = (
        entries.groupBy("bucket")
        .agg(ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    hot_buckets = store_step(hot_buckets)
    n_tiles = coalesce("tiles", lit(1))
    tiled = entries.join(hot_buckets, "bucket", "left").withColumn(
        "tile", pmod(xxhash64("fingerprint"), n_tiles)
    )
    members = tiled.groupBy("bucket", "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    replicated = probes.join(hot_buckets, "bucket", "left").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    # Adaptive query execution would coalesce these partitions by byte size, which does not reflect their compute cost.
    n_tasks = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(n_tasks, "bucket", "tile").join(
        members, ["bucket", "tile"]
    )


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[BitPositions]:
    """Split the bits into evenly sized partitions, greedily grouping the most correlated bits.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    affinity = np.abs(correlation) * (1 - np.eye(64))
    unassigned, groups = list(range(64)), []
    for remaining in range(n_partitions, 0, -1):
        group = []
        for _ in range(math.ceil(len(unassigned) / remaining)):
            scores = (
                affinity[np.ix_(unassigned, group)].sum(axis=1)
                if group
                else affinity[np.ix_(unassigned, unassigned)].max(axis=1)
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and fingerprint, given each partition's `BitPartition.costs`.

    Uses dynamic programming over a budget of distance + 1 units, where threshold t consumes t + 1 units.
    `min_costs[u]` is the minimum cost of allocating u units to the partitions processed so far.
    """
    n_units, n_values = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [min_costs[units::-1] + cost[: units + 1] for units in range(n_units)]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining = np.full(n_values, n_units - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_values)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _compute_bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the bit correlation matrix over all fingerprints."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((65, 65))
        for batch in batches:
            bits = np.ones((batch.num_rows, 65))
            bits[:, :64] = batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1
            cooccurrences += bits.T @ bits
        yield pa.record_batch({"counts": [cooccurrences.ravel().astype(np.int64)]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "counts array<long>"
    )
    counts = np.zeros((65, 65))
    for flat_index, count in (
        partial_counts.select(posexplode("counts")).groupBy("pos").sum("col").collect()
    ):
        counts.flat[flat_index] = count
    total = int(counts[64, 64])
    means = counts[64, :64] / max(total, 1)
    covariance = counts[:64, :64] / max(total, 1) - np.outer(means, means)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return total, covariance / np.outer(stddev, stddev)


def _build_bit_partitions(
    fingerprints: DataFrame, groups: list[BitPositions], max_distance: int
) -> list[BitPartition]:
    """Build bit partitions from histograms of fingerprint values in each half (at most 16 bits) of each group."""
    halves = [
        half
        for bits in groups
        for half in (bits[: len(bits) // 2], bits[len(bits) // 2 :])
    ]
    histograms = (
        fingerprints.select(posexplode(_masked_fingerprints(halves)))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    half_indices, values, counts = (column.to_numpy() for column in histograms.columns)
    tables = []
    for half_index, half in enumerate(halves):
        in_half = half_indices == half_index
        fractions = np.zeros((max_distance + 1, 1 << len(half)), np.float32)
        fractions[0, _extract_bits(values[in_half], half)] = counts[in_half] / max(
            counts[in_half].sum(), 1
        )
        for bit in range(len(half)):
            fractions[1:] += fractions[:-1, np.arange(1 << len(half)) ^ 1 << bit]
        tables.append(fractions)
    return [
        BitPartition(tuple(halves[i : i + 2]), tuple(tables[i : i + 2]))
        for i in range(0, len(halves), 2)
    ]


def _build_index_entries(
    fingerprints: DataFrame, partitions: list[BitPartition]
) -> DataFrame:
    """Return one row per fingerprint and `bucket`, where a bucket is the fingerprint masked to one bit partition."""
    buckets = array_distinct(
        _masked_fingerprints([partition.bits for partition in partitions])
    )
    return fingerprints.select("fingerprint", explode(buckets).alias("bucket"))


def _generate_probes(
    fingerprints: np.ndarray, mask: int, flip_masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_PROBES_PER_BATCH // len(flip_masks), 1)
    for start in range(0, len(fingerprints), chunk_size):
        chunk = fingerprints[start : start + chunk_size]
        buckets = (chunk[:, None] & mask) ^ flip_masks
        yield pa.record_batch(
            {"bucket": buckets.ravel(), "fingerprint": chunk.repeat(len(flip_masks))}
        )


def _masked_fingerprints(groups: list[BitPositions]) -> Column:
    return array(
        *(
            col("fingerprint").bitwiseAND(lit(_bit_mask(bits)).cast("long"))
            for bits in groups
        )
    )


def _bit_mask(bits: BitPositions) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(1 << bit for bit in bits) - ((63 in bits) << 64)


def _extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low bits of an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
