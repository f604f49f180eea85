"""Tests that results stay correct when an executor's shuffle files are lost and their tasks are recomputed."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tripkit.operators import joins
from tripkit.queries.catalog import all_queries, get_query_sql


@pytest.mark.parametrize(
    "name",
    [
        "ingest_trip_files",
        "mart_refresh_incremental",
        "travel_zones",
        "stream_load_alerts",
    ],
)
def test_queries_recover_from_lost_shuffle_files(
    spark, odd_dir, without_broadcast, losing_shuffle_files, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "HOT_KEY_PROBE", 1.0)
    query = all_queries()[name]
    assert_matches_sql(query(spark, odd_dir), get_query_sql(query), odd_dir)
