"""Scan documents for licence notices and SPDX identifier tags.

One Aho-Corasick automaton matches all phrases in a single pass over a text's words, so runtime does not depend on
the number of phrases. The expression after each matched tag is parsed and evaluated. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripkit.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    get_license_category,
    to_postfix,
)
from tripkit.llm.texts import select_doc_texts, slice_batches

# Maps each lower-case notice phrase to its label and the confidence that it indicates a licence statement.
NOTICES = {
    "under the mit license": ("mit", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.8),
    "apache license version 2": ("apache-2", 0.9),
    "apache org licenses license 2": ("apache-2", 0.8),
    "redistribution and use in source and binary forms": ("bsd", 0.8),
    "under the bsd license": ("bsd", 0.9),
    "under the isc license": ("isc", 0.9),
    "mozilla public license": ("mpl", 0.8),
    "eclipse public license": ("epl", 0.8),
    "gnu general public license": ("gpl", 0.8),
    "gnu lesser general public license": ("lgpl", 0.8),
    "gnu affero general public license": ("agpl", 0.8),
    "gnu free documentation license": ("gfdl", 0.8),
    "cc by 3": ("cc-by", 0.7),
    "cc by 4": ("cc-by", 0.7),
    "cc by sa": ("cc-by-sa", 0.7),
    "cc by nd": ("cc-by-nd", 0.7),
    "cc by nc": ("cc-by-nc", 0.7),
    "creative commons attribution 4": ("cc-by", 0.8),
    "creative commons attribution sharealike": ("cc-by-sa", 0.8),
    "creative commons attribution noncommercial": ("cc-by-nc", 0.8),
    "cc0 1 0": ("cc0-1", 0.7),
    "released into the public domain": ("public-domain", 0.7),
    "all rights reserved": ("all-rights-reserved", 0.5),
}
TAG = "spdx license identifier"
TAG_CONFIDENCE = 0.99

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()
COLON = re.compile(r"[ \t]*:")

FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
    }
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "findings": pa.list_(FINDING_TYPE),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, tuple[str, float]] = NOTICES
) -> DataFrame:
    """Detect licence statements in each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``findings`` (zero-based start ``word`` index, ``phrase``, ``labels`` and
    ``terms``), the most restrictive ``terms`` among them, and a confidence ``score`` from 0 to 1 that the document
    declares a licence. Phrases match whole words, regardless of separators, with A-Z lower-cased. All matches are
    reported, including overlapping ones. Tags with a malformed expression are skipped.

    A null or empty text has no findings, null terms and a score of 0. Texts are never truncated. Duplicate rows
    each get a result, and rows with a null id are dropped. Other columns are ignored. Empty input gives an empty
    result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(notices)
        for batch in slice_batches(batches, "text"):
            rows = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_id, **scanner.scan(data)} for doc_id, data in rows],
                RESULT_SCHEMA,
            )

    return select_doc_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(RESULT_SCHEMA)
    )


class _Finding(NamedTuple):
    word: int
    phrase: str
    labels: list[str]
    terms: LicenseCategory
    confidence: float


class _Scanner:
    """Matches licence phrases in UTF-8 bytes, decoded as Latin-1 so that each byte is one character."""

    def __init__(self, notices: Mapping[str, tuple[str, float]]):
        self._notices = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            self._automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        self._automaton.make_automaton()

    def scan(self, data: bytes) -> dict:
        words = data.translate(NORMALIZATION_TABLE).split()
        matches = sorted(self._places(words))
        notices = (
            self._notice(word_index, phrase)
            for word_index, phrase in matches
            if phrase != TAG
        )
        findings = sorted(
            [
                *notices,
                *_parse_spdx_tags(
                    data,
                    [word_index for word_index, phrase in matches if phrase == TAG],
                ),
            ]
        )
        return {
            "n_words": len(words),
            "findings": [
                (
                    finding.word,
                    finding.phrase,
                    finding.labels,
                    finding.terms.name.lower(),
                )
                for finding in findings
            ],
            "terms": (
                max(finding.terms for finding in findings).name.lower()
                if findings
                else None
            ),
            "score": 1.0 - math.prod(1 - finding.confidence for finding in findings),
        }

    def _places(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
        words_seen, prev_end = 0, 0
        for end, phrase in self._automaton.iter(padded_text):
            words_seen = words_seen + padded_text.count(" ", prev_end, end)
            prev_end = end
            yield words_seen - phrase.count(" ") - 1, phrase

    def _notice(self, word_index: int, phrase: str) -> _Finding:
        label, confidence = self._notices[phrase]
        return _Finding(
            word_index, phrase, [label], get_license_category(label), confidence
        )


def _parse_spdx_tags(data: bytes, word_indices: list[int]) -> Iterator[_Finding]:
    """Evaluate the expressions after the tags starting at ``word_indices``, using the raw text to preserve punctuation."""
    text = data.decode("latin-1")
    word_matches = WORD.finditer(data)
    words_consumed = 0
    for word_index in word_indices:
        last_index = word_index + TAG.count(" ")
        tag_end = next(islice(word_matches, last_index - words_consumed, None)).end()
        words_consumed = last_index + 1
        if (colon := COLON.match(text, tag_end)) and (
            postfix := to_postfix(text, colon.end())
        ):
            yield _Finding(word_index, TAG, *evaluate(postfix), TAG_CONFIDENCE)
