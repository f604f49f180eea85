"""Test PII detection against reference regexes, and PII masking. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    records,
    uses_python_udf,
    read_sample_rows,
)
from tripkit.llm import queries
from tripkit.llm.pii import find_pii, mask_pii


def extract_digits(found: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return 13 <= len(extract_digits(found)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: all(int(octet) <= 255 for octet in found.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def expected_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RECOGNIZERS[kind][1](match[0])
    ]


def collect_pii_spans(spark, texts: list) -> list[list[dict]]:
    return [
        row["spans"]
        for row in records(
            find_pii(make_documents_df(spark, enumerate(texts))).orderBy("doc_id")
        )
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"a@..+- (0😀\n",
        "a@b.c",
        "25",
        "256.",
        "1.2.",
        "007.",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "9" * 12,
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=25)) for _ in range(1500)),
    ]
    actual = [
        [
            tuple(span.values())[:3]
            for span in spans
            if span["kind"] in REFERENCE_RECOGNIZERS
        ]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [expected_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RECOGNIZERS)


def test_validates_checksums_and_adjusts_score_by_context(spark):
    cases = {
        "4111111111111111": [("card", 0.75)],
        "Card: 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.55)],
        "card 4111111111111112": [],
        "discard 4111111111111111": [("card", 0.75)],
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.75)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        'api_key = "0a1b2c3d4e5f0a1b2c3d4e5f"': [("secret", 0.65)],
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f": [],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_masking_replaces_only_pii_spans(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        ("\ufeff😀 a@b.example\ufeff é 10.0.0.1", "\ufeff😀 [EMAIL]\ufeff é [IP]"),
        ("to a@10.0.0.1.example, +1 (555) 555-0100!", "to [EMAIL], [PHONE]!"),
        ("é a@b.c" * 5000, "é [EMAIL]" * 5000),
        ("1" * 300_000 + "a" * 300_000 + " @" + "1 " * 100_000,) * 2,
    ]
    cases.append(cases[3])
    docs_df = make_documents_df(spark, [(None, text) for text, _ in cases])
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns and not uses_python_udf(masked_df)
    assert [row.text for row in masked_df.collect()] == [masked for _, masked in cases]


def collect_masked_texts(spark, texts) -> dict[str, str]:
    masked_df = mask_pii(make_documents_df(spark, enumerate(texts))).orderBy("doc_id")
    return {text: row["text"] for text, row in zip(texts, records(masked_df))}


def test_masks_numbers_regardless_of_adjacent_text(spark):
    cases = {
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "4111111111111112 5555555555554444": "4111111111111112 [CARD]",
        "4111 1111 1111 1111 12/29": "[CARD] 12/29",
        "7 3782-822463-10005 1234": "7 [CARD] 1234",
        "10.0.0.1 4111111111111111": "[IP] [CARD]",
        "+1 (555) 555-0100 4111111111111111": "[PHONE] [CARD]",
        "+1 (555) 555-0100. 192.168.100.200": "[PHONE]. [IP]",
        "BE68 5390 0754 7034 BIC GEBABEBB": "[IBAN] BIC GEBABEBB",
        "AT611904300234573201 100 EUR": "[IBAN] 100 EUR",
    }
    assert collect_masked_texts(spark, cases) == cases


def test_masks_national_phone_and_ipv6_formats(spark):
    cases = {
        "call (555) 555-0100 or fax 555.555.0101.": "call [PHONE] or fax [PHONE].",
        "from 2001:db8::8a2e:370:7334: refused": "from [IP]: refused",
        "[2001:0DB8:0:0:0:ff00:42:8329]:80": "[[IP]]:80",
    }
    assert collect_masked_texts(spark, cases) == cases
    assert [
        span["kind"] for span in collect_pii_spans(spark, ["call +1 (555) 555-0100"])[0]
    ] == ["phone"]


def test_does_not_mask_pii_lookalikes(spark):
    texts = [
        "2019 2020 2021 2022 2023 2024 2025 2026",
        "part 555-555-0100",
        "invoice 12 4111111111111111",
        "at 12:30:45 from 00:1a:2b:3c:4d:5e",
        "std::vector, Face::add, x[1::2] and 1::2::3:4",
    ]
    assert collect_masked_texts(spark, texts) == {text: text for text in texts}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_pii(make_documents_df(spark, [])).count()
        == mask_pii(make_documents_df(spark, [])).count()
        == 0
    )


def test_pii_scan_query_on_sample_documents(spark, data_root):
    expected = []
    for row in read_sample_rows(data_root, scale="sf0.01"):
        spans = expected_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_RECOGNIZERS
                ),
                digest,
            )
        )
    assert_same_rows(
        queries.pii_scan(spark, str(data_root / "sf0.01")).drop("spans"), expected
    )
