"""Check license notice matching against edit distances over all word spans. Misspelled notices are synthetic."""

import random
import re

import pytest

from clearlane.llm import queries
from clearlane.llm.licenses import NOTICES, Notice, find_notices
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_match_sql,
    documents,
    generate_text,
    read_texts,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_matches(text, notice):
    words = WORD.findall(text)
    phrase = " ".join(WORD.findall(notice.phrase))
    spans = (
        (start, end, " ".join(words[start:end]))
        for end in range(len(words) + 1)
        for start in range(end)
    )
    candidates = (
        (start, end, span)
        for start, end, span in spans
        if abs(len(span) - len(phrase)) <= notice.max_edits
    )
    matched_positions = set()
    for edits, start, end in sorted(
        (edit_distance(span, phrase), start, end) for start, end, span in candidates
    ):
        if edits <= notice.max_edits and matched_positions.isdisjoint(
            range(start, end)
        ):
            matched_positions.update(range(start, end))
            yield start, notice.phrase, edits


def add_typos(rng, phrase, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(phrase))
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", "é", " "])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_fuzzy_notice_search_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_notice_text():
        notice = rng.choice(NOTICES)
        return f"{generate_text(rng, rng.randrange(2))} {add_typos(rng, notice.phrase, rng.randint(0, notice.max_edits + 2))} "

    texts = [generate_notice_text() + generate_notice_text() for _ in range(300)]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in find_notices(documents(spark, enumerate(texts))).collect()
    }
    assert (
        sum(match.edits > 0 for matches in matches_by_doc.values() for match in matches)
        > 100
    )
    for doc_id, text in enumerate(texts):
        expected = sorted(
            match for notice in NOTICES for match in reference_matches(text, notice)
        )
        assert (
            sorted(
                (match.word, match.phrase, match.edits)
                for match in matches_by_doc[doc_id]
            )
            == expected
        ), text


def test_match_spans_are_byte_offsets_into_original_text(spark):
    text = "Ünï «x» 2024. ALL Rihgts -\n reserved! More"
    rows = find_notices(
        documents(spark, [(None, text), (None, text), (3, None)])
    ).collect()
    assert sorted((row.n_words, len(row.matches)) for row in rows) == [
        (0, 0),
        (7, 1),
        (7, 1),
    ]
    (match,) = next(row.matches for row in rows if row.doc_id is None)
    assert text.encode()[match.start : match.end] == b"ALL Rihgts -\n reserved"
    assert (match.word, match.label, match.edits) == (3, "reserved", 2)


def test_base_phrases_match_sql_reference(spark, corpus_dir):
    notices = queries.license_notices(spark, corpus_dir).toArrow()
    assert_columns_match_sql(notices, "base_license_phrases", corpus_dir)
    for row in notices.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (
            row["score"] == 1
            if row["n_base"]
            else 0 <= row["score"] <= bool(row["labels"])
        )


def test_notice_length_must_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="longer"):
        find_notices(documents(spark, []), [Notice("any", "a!", 1)])


def test_exact_phrases_match_python_reference(spark, corpus_dir):
    labels = {
        ("cc", "by"): "cc-by",
        ("general", "public", "license"): "gpl",
        ("all", "rights", "reserved"): "reserved",
    }
    actual = {
        row[0]: row[1:6]
        for row in collect_sorted_rows(queries.license_notices(spark, corpus_dir))
    }
    for doc_id, text in read_texts(corpus_dir):
        words = tuple(WORD.findall((text or "").encode().lower().decode()))
        ngrams = (
            (pos, words[pos : pos + size])
            for size in (2, 3)
            for pos in range(len(words) - size + 1)
        )
        matches = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        bounds = min(matches, default=None), max(matches, default=None)
        assert actual[doc_id] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
