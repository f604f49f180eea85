"""Test quality metrics against a reference implementation, and host filtering against hand-computed cases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    words_of,
)
from tripkit.llm import queries
from tripkit.llm.quality import (
    fit_beta_prior,
    evaluate_document_quality,
    filter_quality_documents,
    url_host,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    threshold_text = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    texts = [
        None,
        "",
        " \n \n ",
        "a " * 8,
        "a " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
        threshold_text,
        generate_text(3, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "😀#\r\n", "\xa0"], [5, 5, 1, 1], k=90))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    result_df = evaluate_document_quality(make_documents_df(spark, rows))
    assert_same_rows(
        result_df.select(METRIC_COLUMNS), [expected_metrics(*row) for row in rows]
    )
    assert_same_rows(
        result_df.filter("kept AND doc_id < 9").select("doc_id"), [(6,), (7,)]
    )


def test_host_filter_drops_spam_host_but_not_small_or_null_hosts(spark, either_join):
    hosts = {f"fine{i}": (40, 2 + i % 3) for i in range(30)} | {
        "spam": (40, 36),
        "small": (3, 2),
        None: (20, 19),
    }
    rows = [
        (host, i < failures)
        for host, (size, failures) in hosts.items()
        for i in range(size)
    ]
    rows = [
        (i, "too short" if fails else generate_text(i, 30), host)
        for i, (host, fails) in enumerate(rows)
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] != "too short" and row[2] != "spam"]
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), expected)


def test_fit_beta_prior_recovers_known_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    rows = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist())
    )
    assert fit_beta_prior(
        spark.createDataFrame(rows, "frequency long, failures long")
    ) == pytest.approx((0.2, 20), 0.1)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80",
        "not an address",
        None,
    ]
    actual = (
        spark.range(1)
        .select(*(url_host(F.lit(url).cast("string")) for url in urls))
        .first()
    )
    assert list(actual) == ["example.org", "m.example.org", None, None]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(make_documents_df(spark, [])).count() == 0


def test_host_quality_query_on_sample_documents(spark, data_root):
    result_df = queries.host_quality(spark, str(data_root / "sf0.001"))
    expected = [
        expected_metrics(row["doc_id"], row["text"])
        for row in read_sample_rows(data_root)
    ]
    assert_same_rows(result_df.select(METRIC_COLUMNS), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert result_df.filter(
        "NOT (kept OR base_failed) AND n_symbols + n_dup_lines = 0"
    ).isEmpty()
