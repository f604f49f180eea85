"""Detect and mask personally identifiable information (PII), using only built-in Spark functions and no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower the score. The patterns use possessive quantifiers and start only where a match is possible, so they run in
linear time and constant stack depth on any input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.evaluation import evaluate_once
from tripkit.llm.arrays import let, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

# Size of the context window on each side of a match. The window stops at the next candidate of the same kind.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.25, 0.2
MIN_SCORE = 0.5

# Common card number formats: contiguous digits, 4-4-4-4 or 4-6-5.
CARD_PATTERN = r"(?:[0-9]{13,19}|[3-6][0-9]{3}(?:(?:[\x20-][0-9]{4}){3}|[\x20-][0-9]{6}[\x20-][0-9]{5}))"

# A phone number in 3-3-4 format, and its optional country code prefix.
PHONE_PATTERN = r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
COUNTRY_CODE_PATTERN = r"\+[0-9]{1,3}[\x20.-]?"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(found)), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(found)).between(13, 19) & (checksum % 10 == 0)


def _passes_mod_97(found: Column) -> Column:
    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(found, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.length(rotated).between(15, 34) & (
        F.aggregate(values, F.lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths keep a match from consuming a trailing amount or bank code."""
    country_patterns = (
        rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(country_patterns)}|{fallback})(?![A-Za-z0-9])"


def _has_valid_ipv6_groups(found: Column) -> Column:
    """Check for either eight groups, or three to seven groups with a single ``::``."""
    num_groups = F.regexp_count(found, F.lit("[^:]+"))
    num_gaps = F.regexp_count(found, F.lit(":(?=:)"))
    return ((num_gaps == 0) & (num_groups == 8)) | (
        (num_gaps == 1) & num_groups.between(3, 7)
    )


def _has_valid_ipv4_octets(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(9, 15)


def _is_valid_ssn(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(found: Column) -> Column:
    return found.rlike("[A-Za-z]") & found.rlike("[0-9]")


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. ``needs`` is a cheap prefilter regex; texts that do not match are skipped.

    A ``kind`` such as ``ip_v6`` is a format variant of the kind before its first underscore, and uses that mask.
    """

    kind: str
    needs: str
    pattern: str
    score: float
    supported_by: str
    doubted_by: str | None = None
    confirms: Callable[[Column], Column] | None = None


IP = Recognizer(
    "ip",
    needs="[0-9]",
    pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    score=0.75,
    supported_by="ip|address|host|server|client|login",
    doubted_by="version|release|section",
    confirms=_has_valid_ipv4_octets,
)
CARD = Recognizer(
    "card",
    needs="[0-9]",
    pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
    score=0.75,
    supported_by="card|credit|debit|visa|mastercard|amex|payment",
    doubted_by="isbn|order|invoice|tracking|serial",
    confirms=_passes_luhn,
)
PHONE = Recognizer(
    "phone",
    needs="[0-9]",
    pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
    score=0.75,
    supported_by="phone|tel|telephone|mobile|call|fax",
    confirms=_has_phone_length,
)

# At the default threshold, a score of 0.75 passes despite negative context, 0.6 does not,
# and 0.4 requires positive context.
RECOGNIZERS = (
    Recognizer(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supported_by="e-?mail|contact|write|mailto",
    ),
    IP,
    CARD,
    PHONE,
    # CARD and PHONE match a whole run of digits, which fails validation if it includes an expiry date or second number.
    CARD._replace(
        kind="card_in_run",
        pattern=rf"(?=[0-9])(?:(?<=[0-9][\x20-]){CARD_PATTERN}(?![0-9])|(?<![0-9]){CARD_PATTERN}(?=[\x20-][0-9]))",
        score=0.6,
    ),
    PHONE._replace(
        kind="phone_in_run",
        pattern=rf"{COUNTRY_CODE_PATTERN}{PHONE_PATTERN}(?=[\x20().-]++[0-9])",
        score=0.6,
    ),
    PHONE._replace(
        kind="phone_national",
        pattern=rf"(?=[(0-9])(?<![0-9-])(?<!{COUNTRY_CODE_PATTERN}){PHONE_PATTERN}(?![0-9-])",
        score=0.4,
    ),
    IP._replace(
        kind="ip_v6",
        pattern=r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?!:?[0-9A-Za-z])",
        confirms=_has_valid_ipv6_groups,
    ),
    Recognizer(
        "iban",
        needs="[0-9]",
        pattern=_iban_pattern(),
        score=0.75,
        supported_by="iban|bank|account|transfer",
        confirms=_passes_mod_97,
    ),
    Recognizer(
        "ssn",
        needs="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        supported_by="ssn|social security",
        confirms=_is_valid_ssn,
    ),
    Recognizer(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        score=0.4,
        supported_by="token|secret|password|key|apikey|bearer",
        doubted_by="commit|checksum|sha1|sha256|md5",
        confirms=_mixes_letters_and_digits,
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the validated spans in ``text`` scoring at least ``min_score``, ordered by recognizer and start offset.

    Offsets are in code points and ends are exclusive. Spans of one kind are leftmost and never overlap; a candidate
    that fails validation is dropped without a retry. A null text has no spans.
    """
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(prefilter_hits: Column) -> Column:
        candidates = (
            F.when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _find_candidate_spans(text, recognizer),
            )
            for recognizer in recognizers
        )
        return F.concat(
            *(F.coalesce(spans, F.array().cast(SPANS_TYPE)) for spans in candidates)
        )

    return F.filter(
        let(F.array(*map(text.rlike, prefilters)), run_recognizers),
        lambda span: span.score >= min_score,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan. The decoder strips the prepended byte order mark.
        sliced = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), sliced), "UTF-32")

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, utf32: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string(
                "[%s]", F.upper(F.substring_index(span.kind, "_", 1))
            )
            return F.when(
                span.start >= prev_end,
                F.concat(slice_utf32(utf32, prev_end, span.start), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_spans(sorted_spans: Column) -> Column:
        ends = prefix_scan(F.transform(sorted_spans, lambda span: span.end), F.greatest)
        masked = let(
            ends,
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: build_masked_text(sorted_spans, max_ends, utf32),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    def compare_leftmost_longest(a: Column, b: Column) -> Column:
        return F.when(a.start == b.start, b.end - a.end).otherwise(a.start - b.start)

    return let(F.array_sort(spans, compare_leftmost_longest), replace_spans)


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Run :func:`detect_pii_spans` on the ``text`` of each row of ``docs``, returning ``doc_id`` and ``spans``.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and rows with a null id
    each produce an output row. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        evaluate_once(spans=detect_pii_spans(F.col("text"), min_score=min_score)),
    )


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask the PII that :func:`find_pii` detects in ``text``. Null texts and all other columns are unchanged."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, detect_pii_spans(text, min_score=min_score))
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches as spans, or null if there are none. Matches that fail validation get a null score.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            is_valid = (
                recognizer.confirms(matches[i]) if recognizer.confirms else F.lit(True)
            )
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.when(is_valid, _score_with_context(context, recognizer)).alias(
                    "score"
                ),
            )

        segment_lengths = F.transform(
            matches, lambda found, i: F.length(gaps[i]) + F.length(found)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supported_by, SUPPORT),
        (recognizer.doubted_by, -DOUBT),
    ):
        if keywords:
            score += F.when(
                context.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z])"), adjustment
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)
