"""Vectorized word tokenization and dictionary encoding for text batches, without per-word Python objects."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clearlane.llm.batches import build_binary_array, flatten_binary_array

_SPACE, _BREAK = b" \n"


def build_translation_table(separators: bytes, breaks: bytes = b"") -> bytes:
    """Build a byte translation table for `tokenize_words` that normalizes delimiters and lowercases A-Z.

    Both arguments are regex character classes without the brackets. `separators` end a word, and `breaks`
    also end a text segment. Space and line feed must each appear in one of the two classes.
    """
    table = re.sub(b"[%s]" % separators, b" ", bytes(range(256))).lower()
    return re.sub(b"[%s]" % breaks, b"\n", table) if breaks else table


@dataclass(frozen=True)
class TokenizedWords:
    """Parallel arrays holding each word's `vocabulary` index, source row index and end-of-segment flag."""

    vocabulary: pa.Array
    numbers: np.ndarray
    rows: np.ndarray
    ends_piece: np.ndarray


def tokenize_words(texts: pa.Array, translation_table: bytes) -> TokenizedWords:
    """Tokenize non-null texts into words. Uses about 15 bytes of memory per byte of text."""
    data, offsets = flatten_binary_array(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = (data != _SPACE) & (data != _BREAK)
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]

    word_bytes = data[is_word_byte]
    word_starts = np.flatnonzero(is_word_start)
    encoded = build_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    first_word_indices = np.searchsorted(word_starts, offsets)
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[first_word_indices] = is_segment_start[
        np.searchsorted(word_starts, np.flatnonzero(data == _BREAK))
    ] = True
    row_indices = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        row_indices,
        is_segment_start[1:],
    )
