"""Test source mixing targets against hand-computed cases, and sampling proportions against their weights."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, records, read_sample_rows, words_of
from tripkit.llm import queries
from tripkit.llm.mixing import mix_sources, plan_mix


def check_source_targets(plan: list[dict]) -> dict:
    """Assert each source is sampled to within half its largest document of its target, and return the targets."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
            for row in rows
        )
        assert (
            max(row["copies"] for row in rows) - min(row["copies"] for row in rows) <= 1
        )
    return {source: rows[0]["target"] for source, rows in rows_by_source.items()}


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order, the source weights are B 5, a 2, ~ 1, é 5 and null 2. With a budget of 1.5 * 21,000 words,
    # B hits its cap and é is empty. Redistribution caps a too, leaving 21,300 words split 1:2 between ~ and null.
    rows = [(i, "w " * 10, "B") for i in range(10)] + [
        (10, "w\n" * 5000, "a"),
        (11, None, "é"),
        (12, "", "é"),
    ]
    rows += [(100 + i, "w " * 100, "~") for i in range(79)] + [
        (200 + i, "w " * 100, None) for i in range(79)
    ]
    docs = make_documents_df(spark, [*rows, rows[-1], (None, "no id", "a")])
    plan_df = plan_mix(docs, (5, 2, 1), budget_share=1.5)
    assert check_source_targets(records(plan_df)) == pytest.approx(
        {"B": 200, "a": 10_000, "é": 0, "~": 7100, None: 14_200}
    )
    assert_same_rows(
        plan_mix(docs.repartition(5), (5, 2, 1), budget_share=1.5), plan_df
    )

    mixed_df = mix_sources(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)],
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = make_documents_df(
        spark, [(i, "word", "kept" if i < 6000 else "unnamed") for i in range(6010)]
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    sampled_ids = [
        row.doc_id
        for row in plan_mix(docs, {"kept": 1}, 0.05, quality=quality)
        .filter("copies > 0")
        .collect()
    ]
    assert (
        len(sampled_ids) in (300, 301)
        and max(sampled_ids) < 6000
        and all(doc_id % 3 < 2 for doc_id in sampled_ids)
    )
    assert sum(doc_id % 3 == 0 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.8, abs=0.07)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents_df(spark, []), (5, 2, 1)).count() == 0


def test_source_mixing_matches_reference_on_sample_data(spark, data_root):
    plan = records(queries.source_mixing(spark, str(data_root / "sf0.001")))
    sizes = {
        row["doc_id"]: len(words_of(row["text"])) for row in read_sample_rows(data_root)
    }
    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    caps = {row["source"]: 2 * row["source_size"] for row in plan}
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(caps))
    }, {}
    for _ in caps:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in caps if s not in capped
        )
        capped = {
            source: cap
            for source, cap in caps.items()
            if weights[source] * words_per_weight > cap
        }
    assert check_source_targets(plan) == pytest.approx(
        {source: weights[source] * words_per_weight for source in caps} | capped
    )
