"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so every occurrence contains at least one exact seed. A
single Aho-Corasick pass finds all seeds, and the fuzzy matcher runs only on the few characters around each hit.

Texts and notices are normalized by lowercasing A-Z and joining words with single spaces. A word is a sequence
of ASCII letters, digits and non-ASCII characters, so punctuation and line breaks do not count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearlane.llm.columns import document_id, text_bytes


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    max_edits: int = 0


# Common license phrases. No edits are allowed where a single letter distinguishes two licenses.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2.0", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1.0 universal", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<word: long, start: long, end: long, label: string, phrase: string, edits: int>>"
)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license notice `matches`, in text order, for each input row.

    A match spans whole words. It contains the index of its first `word`, its UTF-8 byte offsets `start` and
    `end`, the notice's `label` and `phrase`, and the character edit distance (`edits`). When matches of the same
    notice overlap, the one with the fewest edits is kept, with ties going to the earliest. Matches of different
    notices may overlap. A null or empty text has no words and no matches. IDs are passed through unchanged and
    extra columns are ignored. Empty input returns no rows. A few full copies of each text are held in memory.
    """
    if not notices or any(
        len(_normalize_and_pad(notice.phrase.encode()).strip(" ")) <= notice.max_edits
        for notice in notices
    ):
        raise ValueError(
            "there must be notices, and each must be longer than the edits that it allows"
        )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _NoticeScanner(notices)
        for batch in batches:
            results = [scanner.scan(text.as_py()) for text in batch["bytes"]]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    [row[0] for row in results],
                    [row[1] for row in results],
                ],
                schema,
            )

    return documents.select(document_id(), text_bytes()).mapInArrow(
        scan_batches, _RESULT_SCHEMA
    )


def _normalize_and_pad(text: bytes) -> str:
    """Return the normalized words joined by single spaces, with one leading and one trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._phrases = [
            _normalize_and_pad(notice.phrase.encode()).strip(" ") for notice in notices
        ]
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self._phrases)
        ]
        seed_locations = defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_locations[phrase[start:end]].append((notice_index, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in seed_locations.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_and_pad(text)
        candidates = defaultdict(set)
        for end_in_text, locations in self._seeds.iter(normalized):
            for notice_index, end_in_phrase in locations:
                candidates[notice_index].update(
                    self._spans_near(
                        normalized, notice_index, end_in_text - end_in_phrase
                    )
                )
        matches = [
            match
            for notice_index, spans in candidates.items()
            for match in self._verified(normalized, notice_index, spans)
        ]
        return normalized.count(" ") - 1, (
            self._located(text, normalized, sorted(matches)) if matches else []
        )

    def _spans_near(
        self, normalized: str, notice_index: int, start: int
    ) -> list[tuple[int, int]]:
        """Return whole-word spans that start and end within `max_edits` of the phrase position implied by a seed."""
        max_edits = self._notices[notice_index].max_edits
        end = start + len(self._phrases[notice_index])

        def find_nearby_spaces(position: int) -> list[int]:
            return [
                i
                for i in range(
                    max(position - max_edits, 0),
                    min(position + max_edits + 1, len(normalized)),
                )
                if normalized[i] == " "
            ]

        bounds = product(find_nearby_spaces(start - 1), find_nearby_spaces(end))
        return [(before + 1, after) for before, after in bounds if before < after]

    def _verified(
        self, normalized: str, notice_index: int, spans: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        matched_positions = set()
        sorted_spans = sorted(spans)
        for edits, pattern in enumerate(self._patterns[notice_index]):
            for start, end in sorted_spans:
                if matched_positions.isdisjoint(range(start, end)) and (
                    match := pattern.fullmatch(normalized, start, end)
                ):
                    matched_positions.update(range(start, end))
                    yield *match.span(), notice_index, edits

    def _located(
        self,
        text: bytes,
        normalized: str,
        verified_matches: list[tuple[int, int, int, int]],
    ) -> list[tuple]:
        """Map match positions in the normalized text to word indices and byte offsets in the original text."""
        in_word = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != ord(
            " "
        )
        word_bounds = np.flatnonzero(
            np.diff(in_word, prepend=False, append=False)
        ).reshape(-1, 2)
        matches, first_word, prev_start = [], -1, 0
        for start, end, notice_index, edits in verified_matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            notice = self._notices[notice_index]
            last_word = first_word + normalized.count(" ", start, end)
            matches.append(
                (
                    first_word,
                    word_bounds[first_word, 0],
                    word_bounds[last_word, 1],
                    notice.label,
                    notice.phrase,
                    edits,
                )
            )
        return matches
