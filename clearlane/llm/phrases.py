"""Split texts into overlapping, content-defined phrases, so identical windows fall in phrases with the same anchor.

A window's *anchor* is the minimum hash of its byte n-grams (winnowing; Schleimer et al., 2003). Adjacent
windows usually share an anchor, and a *phrase* is a run of consecutive windows that do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clearlane.llm.batches import enumerate_parts, flatten_binary_array, find_run_starts

MAX_WINDOWS = 1024

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sized so that a batch of hashes fits in the CPU cache.
_WINDOWS_PER_BATCH = 16_000


class Phrases(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    # Number of distinct anchor positions in the run. A phrase can contain duplicate windows only if this exceeds 1.
    occurrences: np.ndarray


def find_phrases(texts: pa.Array, window_size: int, ngram_size: int) -> Phrases:
    """Return phrases of at most `MAX_WINDOWS` windows that cover every window exactly once.

    Every text must be at least `window_size` bytes long.
    """
    data, offsets = flatten_binary_array(texts)
    run_starts, anchors, occurrences = _find_anchor_runs(data, window_size, ngram_size)
    starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_indices + 1] - window_size + 1
    )
    segment_indices, part_indices = enumerate_parts(
        -(-np.maximum(ends - starts, 0) // MAX_WINDOWS)
    )
    row_indices = row_indices[segment_indices]
    starts = starts[segment_indices] + part_indices * MAX_WINDOWS
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    window_counts = np.minimum(ends[segment_indices] - starts, MAX_WINDOWS)
    return Phrases(
        row_indices,
        starts - offsets[row_indices],
        window_counts,
        anchors[run_indices],
        occurrences[run_indices],
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor hash and anchor occurrence count for each run of windows sharing an anchor."""
    batch_results = []
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_ngrams(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            ngram_size,
        )
        change_indices, min_positions = _sliding_minima(
            hashes, window_size - ngram_size + 1
        )
        batch_results.append(
            (
                batch_start + change_indices,
                batch_start + min_positions,
                hashes[min_positions].view(np.int64),
            )
        )
    change_indices, min_positions, anchors = (
        np.concatenate(parts) for parts in zip(*batch_results)
    )
    position_changes = find_run_starts(min_positions)
    anchor_changes = find_run_starts(anchors[position_changes])
    return (
        change_indices[position_changes[anchor_changes]],
        anchors[position_changes[anchor_changes]],
        np.diff(anchor_changes, append=len(position_changes)),
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram, doubling the number of bytes covered on each pass."""
    hashes = data * np.uint64(_HASH_MULTIPLIER)
    span = 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        extended_hashes = hashes[:-step] * np.uint64(
            pow(_HASH_MULTIPLIER, step, 1 << 64)
        )
        extended_hashes += hashes[step:]
        hashes, span = extended_hashes, span + step
    return hashes


def _sliding_minima(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the leftmost minimum changes, and the position of each minimum.

    The low bits of each hash are replaced with its position before comparison.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    change_indices = find_run_starts(minima)
    return change_indices, (minima[change_indices] & position_mask).view(np.int64)
