"""Test license notice detection against a brute-force search, and SPDX expressions against hand-computed cases."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, lower_ascii, records, read_sample_rows
from tripkit.llm import queries
from tripkit.llm.license_expressions import LicenseCategory, evaluate, to_postfix
from tripkit.llm.licenses import NOTICES, scan_licenses


def expected_phrase_matches(text: str | None, phrases) -> tuple[int, list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrase_tokens = {phrase: phrase.split() for phrase in phrases}
    candidates = product(range(len(words)), phrase_tokens.items())
    return len(words), sorted(
        (i, phrase)
        for i, (phrase, tokens) in candidates
        if words[i : i + len(tokens)] == tokens
    )


def test_notices_match_brute_force_search(spark):
    rng = random.Random(0)
    parts = [
        "Under the\nMIT license",
        "CC",
        "by",
        "-NC",
        " ",
        "é",
        "_",
        "Apache License, Version 2",
        ".0",
        "cc-by nc",
    ]
    texts = [
        None,
        "",
        "cc by nc",
        "xcc by nc",
        "cc\xa0by nc",
        "filler " * 20_000 + "All rights reserved.",
    ]
    texts += [
        " ".join(rng.choices(parts, k=6)) + "".join(rng.choices(parts, k=9))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (2, texts[2])]
    results = records(scan_licenses(make_documents_df(spark, [*rows, (None, "no id")])))
    matches = [
        (r["doc_id"], r["n_words"], [(f["word"], f["phrase"]) for f in r["findings"]])
        for r in results
    ]
    assert_same_rows(
        matches,
        [(doc_id, *expected_phrase_matches(text, NOTICES)) for doc_id, text in rows],
    )
    assert all(
        (
            0 < row["score"] <= 1
            if row["findings"]
            else (row["score"], row["terms"]) == (0, None)
        )
        for row in results
    )


def test_spdx_tags_resolve_to_most_restrictive_category(spark):
    text = "é /* SPDX-License-Identifier: MIT OR GPL-3.0+ */ x\n# spdx-license-identifier:(MPL-2.0)\n"
    text += "SPDX-License-Identifier: (MIT\nan SPDX license identifier"
    row = scan_licenses(make_documents_df(spark, [(1, text)])).first()
    assert [
        (finding.word, finding.labels, finding.terms) for finding in row.findings
    ] == [
        (1, ["mit", "gpl-3"], "permissive"),
        (10, ["mpl-2"], "weak_copyleft"),
    ]
    assert row.terms == "weak_copyleft"


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT. More text", LicenseCategory.PERMISSIVE),
        ("MIT OR Apache-2.0 AND GPL-3.0-only", LicenseCategory.PERMISSIVE),
        ("(MIT OR Apache-2.0) AND GPL-3.0-only", LicenseCategory.COPYLEFT),
        (
            "Zlib and GPL-2.0-or-later with Classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("GPL-2.0 WITH Other-exception", LicenseCategory.COPYLEFT),
        ("CC-BY-NC-SA-4.0 OR CC-BY-SA-4.0", LicenseCategory.COPYLEFT),
        ("LicenseRef-Own AND CC0-1.0", LicenseCategory.UNKNOWN),
        ("LicenseRef-Own OR CC0-1.0\nAND GPL-2.0", LicenseCategory.PUBLIC_DOMAIN),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000, LicenseCategory.PERMISSIVE, id="deep"
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, terms):
    assert evaluate(to_postfix(expression)).terms == terms


@pytest.mark.parametrize(
    "expression", ["", "AND MIT", "MIT OR", "(MIT", "()", "MIT OR OR ISC"]
)
def test_rejects_malformed_expressions(expression):
    assert to_postfix(expression) is None


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_license_scan_matches_reference_on_sample_data(spark, data_root):
    expected = []
    for row in read_sample_rows(data_root, scale="sf0.01"):
        n_words, matches = expected_phrase_matches(row["text"], queries.BASE_NOTICES)
        offsets = [offset for offset, _ in matches] or [None]
        labels = sorted({NOTICES[phrase][0] for _, phrase in matches})
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(matches),
                offsets[0],
                offsets[-1],
                ",".join(labels),
            )
        )
    assert_same_rows(
        queries.license_scan(spark, str(data_root / "sf0.01")).drop(
            "labels", "score", "terms"
        ),
        expected,
    )
