"""A run-length compressed Burrows-Wheeler transform (BWT) index for a few hundred kilobytes of strings.

Only the BWT runs are stored, each with the suffix array sample at its end (Gagie, Navarro and Prezza,
2020). Repetitive strings produce few runs, and between run boundaries a match simply extends by one byte,
so text is compared only once per run.
"""

from dataclasses import dataclass

import numpy as np

from clearlane.llm.batches import sizes_to_offsets, find_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text ending in a unique symbol, packing ranks into 63-bit sort keys each pass."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for offset in range(
            prefix_length,
            min(prefix_length * (63 // rank_bits), len(keys)),
            prefix_length,
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        order = np.argsort(keys)
        keys = keys[order]
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1])
        if ranks[order[-1]] == len(keys) - 1:
            return order
        prefix_length *= 63 // rank_bits


@dataclass(frozen=True)
class RunIndex:
    """BWT index of the strings concatenated in `text`. String i has terminator i at `ends[i]`; terminators sort first."""

    text: np.ndarray
    ends: np.ndarray
    first_rows: np.ndarray
    heads: np.ndarray
    end_samples: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunIndex":
        terminators = np.arange(len(offsets) - 1)
        text = np.insert(
            data.astype(np.int32) + len(terminators), offsets[1:], terminators
        )
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        first_rows = find_run_starts(bwt)
        last_rows = np.append(first_rows[1:], len(text)) - 1
        return cls(
            text,
            offsets[1:] + terminators,
            first_rows,
            bwt[first_rows],
            suffix_array[last_rows],
        )

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        Lengths are capped at `max_length`. From any occurrence of a substring of length n, following matches
        of at least that length leads to the same occurrence: the one with the smallest suffix.
        """
        pointers = self._stream_pointers()
        match_continues = np.append(pointers[1:] == pointers[:-1] + 1, False) & (
            self.text == self.text[pointers]
        )
        breaks = np.flatnonzero(~match_continues)
        match_ends = breaks + self._common_lengths(breaks, pointers[breaks], max_length)
        lengths = np.repeat(match_ends, np.diff(breaks, prepend=-1)) - np.arange(
            len(self.text)
        )
        return pointers, np.minimum(lengths, max_length)

    def _stream_pointers(self) -> np.ndarray:
        """Find each position's suffix array predecessor by LF-mapping backwards through all strings at once.

        Within a run, the predecessor moves back by one position. At a run's first row, it is reset from the
        end sample of the preceding run in the first column.
        """
        head_order = np.argsort(self.heads, kind="stable")
        lf_starts, predecessor_samples = np.empty((2, len(head_order)), np.int64)
        lf_starts[head_order] = sizes_to_offsets(
            np.diff(self.first_rows, append=len(self.text))[head_order]
        )[:-1]
        predecessor_samples[head_order] = (
            np.roll(self.end_samples[head_order], 1) - 1
        ) % len(self.text)

        sizes = np.diff(self.ends, prepend=-1) - 1
        rows = np.argsort(-sizes)
        positions = self.ends[rows]
        pointers = np.empty(len(self.text), np.int64)
        pointers[self.ends] = np.roll(self.ends, 1)
        for n_active in np.searchsorted(-sizes[rows], -np.arange(sizes.max())).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = self.first_rows.searchsorted(rows, "right") - 1
            offsets_in_run = rows - self.first_rows[runs]
            pointers[positions] = np.where(
                offsets_in_run > 0,
                pointers[positions + 1] - 1,
                predecessor_samples[runs],
            )
            rows = lf_starts[runs] + offsets_in_run
        return pointers

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        matching = np.flatnonzero(left != right)
        for offset in range(max_length):
            matching = matching[
                self.text[left[matching] + offset]
                == self.text[right[matching] + offset]
            ]
            lengths[matching] = offset + 1
        return lengths
