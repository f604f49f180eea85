"""Test materialized intermediate tables, salted joins, prefix sums, and the text and array helpers."""

from __future__ import annotations

import operator
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import words_of
from tripkit.llm import tables
from tripkit.llm.arrays import prefix_scan
from tripkit.llm.texts import slice_batches, split_words
from tripkit.sources import folders


def test_hot_key_join_is_salted_and_preserves_all_rows(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 20)
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    counts_df = tables.stored(
        df.groupBy("key").agg(F.count("*").alias("frequency")), "counts"
    )
    joined_df = tables.join_with_frequencies(df, counts_df, "key", F.col("id"))
    assert_same_rows(
        joined_df, [(-1, i, 300) if i % 3 == 0 else (i, i, 1) for i in range(900)]
    )
    assert "salt" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_does_not_broadcast_long_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 1)
    df = spark.range(16).selectExpr("id", "repeat(string(id % 8), 1 << 20) AS key")
    counts_df = tables.stored(
        df.groupBy("key").agg(F.count("*").alias("frequency")), "counts"
    )
    with tables.session_settings(spark, {"spark.sql.maxBroadcastTableSize": "4m"}):
        joined_df = tables.join_salted(df, counts_df, "key", F.col("id"), counts_df)
        assert_same_rows(joined_df.drop("key"), [(i, 2) for i in range(16)])


def test_prefix_sum_spans_partitions_and_resets_per_group(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id % 7 = 0, NULL, if(id % 7 = 1, 'small', 'hot')) AS source"
    )
    with tables.scratch_tables(spark, "totals") as materialize:
        with tables.session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            totals_df = tables.with_prefix_sum(
                df, F.col("id"), ["id"], materialize, within=["source"]
            )
        rows = totals_df.collect()
        files = totals_df.inputFiles()
    assert len(rows) == 600 and len(files) > 3
    for row in rows:
        assert row.total_before == sum(
            other.id
            for other in rows
            if other.source == row.source and other.id < row.id
        )
    assert not folders.exists(spark, files[0])


def test_prefix_scan_spans_array_blocks(spark):
    values = [(7 * i) % 311 for i in range(700)]
    array_col = F.transform(F.sequence(F.lit(0), F.lit(699)), lambda i: 7 * i % 311)
    sums, maxima = (
        spark.range(1)
        .select(
            prefix_scan(array_col, operator.add), prefix_scan(array_col, F.greatest)
        )
        .first()
    )
    assert (sums, maxima) == (list(accumulate(values)), list(accumulate(values, max)))


@given(st.lists(st.text("ab é\t\n\r\x0b\x0c\x1c\xa0\u2003", max_size=12)))
def test_splits_words_on_ascii_whitespace_only(texts):
    actual = []
    for batch in slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", size=16
    ):
        words = split_words(batch["text"])
        decoded_words = words.distinct.take(words.codes).to_pylist()
        actual += [
            decoded_words[start:end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [words_of(text) for text in texts]
