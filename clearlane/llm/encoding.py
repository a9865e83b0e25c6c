"""Encoding texts in tasks with a vocabulary file of the `tokenizers` library.

The library spends most of its time on words that it has met before. A byte-level tokenizer never joins
anything across the space before a word, so texts are cut there and each distinct word is encoded once.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clearlane.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    slice_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# The bytes with which a white-space character can begin in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default, of the byte-level one in the folder that TOKENIZER_DIR names."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of the batches, each with the ids of its column `bytes` back to back and their offsets by row."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = (
        _WordEncoder(tokenizer)
        if _is_byte_level(json.loads(vocabulary))
        else _TextEncoder(tokenizer)
    )
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield batch, *encoder.encode(batch["bytes"].cast(pa.large_binary()))


def _is_byte_level(settings: dict) -> bool:
    """Whether tokens spell out a text's bytes unchanged, and a word's tokens depend on that word alone."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                [text.as_py().decode()], add_special_tokens=False
            )
            for text in texts
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.int32), *ids]), sizes_to_offsets(
            [len(part) for part in ids]
        )


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._texts = _TextEncoder(tokenizer)
        self._begins_word = np.ones(256, bool)
        self._begins_word[list(_WHITESPACE_LEAD_BYTES)] = False
        spellings = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(spellings.values()) + 1, np.int64)
        self._token_bytes[list(spellings.values())] = [
            len(spelling) for spelling in spellings
        ]
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_array(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_cut[spaces] = self._begins_word[data[spaces + 1]]
        # No word follows a text's last byte, whatever the next text begins with.
        is_cut[offsets - 1] = False
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = build_binary_array(data, cuts).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(cuts, offsets)
        ].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        if is_new.any():
            self._learn(words.filter(is_new))
        return self._ids.take(places)

    def _learn(self, words: pa.Array) -> None:
        # Words that begin at a cut are strung together to save calls, and told apart again by their bytes.
        data, offsets = flatten_binary_array(words)
        firsts = offsets[:-1]
        seconds = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        can_follow = (data[firsts] == ord(" ")) & self._begins_word[data[seconds]]
        can_follow[::_WORDS_PER_CALL] = False
        ids, _ = self._texts.encode(
            build_binary_array(data, np.append(firsts[~can_follow], len(data)))
        )
        bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]
        )
