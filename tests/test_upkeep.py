from __future__ import annotations

import math

import pytest

from tests.builders import (
    ASTON,
    CREWE,
    at,
    get_parquet_mtimes,
    make_dataframe,
    make_landed_row,
    make_stored_trip,
)
from tests.comparing import assert_same_rows, to_tuples
from tripkit.jobs import upkeep
from tripkit.jobs.load import trip_table
from tripkit.jobs.place_cache import PlaceCache
from tripkit.plans.enrichment import extract_parsed_points
from tripkit.schemas import LANDED_TRIP, LONG, STORED_TRIP


@pytest.fixture
def history(spark, tmp_path):
    return upkeep.history_table(spark, str(tmp_path / "history"))


def test_merge_deduplicates_new_trips_and_is_idempotent(
    spark, geocoder, history, either_join
):
    existing_trips = [
        make_stored_trip(5),
        make_stored_trip(4),
        make_stored_trip(6, region=None),
    ]
    history.append(make_dataframe(spark, STORED_TRIP, existing_trips))
    incoming_df = make_dataframe(
        spark,
        LANDED_TRIP,
        [
            make_landed_row(1),
            make_landed_row(2, region="NA"),
            make_landed_row(9, region="New"),
            make_landed_row(8, region="New"),
        ],
    )

    actions_df = upkeep.merge_new_trips(incoming_df, history, geocoder)
    assert_same_rows(
        actions_df,
        [
            (1, "already_stored", 4),
            (2, "already_stored", 6),
            (8, "inserted", None),
            (9, "repeat", None),
        ],
    )
    rerun_actions_df = upkeep.merge_new_trips(incoming_df, history, geocoder)
    assert {action for _, action, _ in to_tuples(rerun_actions_df)} == {
        "already_stored"
    }
    assert_same_rows(
        history.read(),
        make_dataframe(
            spark, STORED_TRIP, [*existing_trips, make_stored_trip(7, region="New")]
        ),
    )


def test_merge_matches_trips_loaded_without_id(spark, geocoder, history):
    trip_table(spark, history.path).append(
        make_dataframe(spark, STORED_TRIP, [make_stored_trip(1)])
    )
    actions_df = upkeep.merge_new_trips(
        make_dataframe(spark, LANDED_TRIP, [make_landed_row(1)]), history, geocoder
    )
    derived_id = history.read().first().trip_id
    assert derived_id is not None and to_tuples(actions_df) == [
        (1, "already_stored", derived_id)
    ]


def test_repair_updates_only_invalid_enrichment_and_is_idempotent(
    spark, geocoder, history
):
    null_origin = dict.fromkeys(
        ["origin_city", "origin_country", "origin_latitude", "origin_longitude"]
    )
    before_and_after = [
        (
            make_stored_trip(1, origin_coord=CREWE),
            make_stored_trip(1, origin_coord=CREWE),
        ),
        (make_stored_trip(2, origin_city="Old Aston"), make_stored_trip(2)),
        (make_stored_trip(3, **null_origin), make_stored_trip(3)),
        (make_stored_trip(4, origin_latitude=math.nan), make_stored_trip(4)),
        (
            make_stored_trip(5, origin_coord=None, origin_longitude=None),
            make_stored_trip(5, origin_coord=None, **null_origin),
        ),
    ]
    table_with_upload_id = trip_table(spark, history.path, trip_id=LONG, upload_id=LONG)
    corrupt_batch = [{**before, "upload_id": 77} for before, _ in before_and_after]
    table_with_upload_id.put(
        make_dataframe(spark, table_with_upload_id.schema, corrupt_batch), "damaged"
    )
    history.put(make_dataframe(spark, STORED_TRIP, [make_stored_trip(6)]), "sound")
    valid_batch_mtimes = get_parquet_mtimes(f"{history.path}/batch=sound")

    assert sorted(
        row.trip_id for row in upkeep.repair_enrichment(history, geocoder).collect()
    ) == [2, 3, 4, 5]
    expected = [{**after, "upload_id": 77} for _, after in before_and_after] + [
        make_stored_trip(6)
    ]
    assert_same_rows(
        table_with_upload_id.read(),
        make_dataframe(spark, table_with_upload_id.schema, expected),
    )
    assert get_parquet_mtimes(f"{history.path}/batch=sound") == valid_batch_mtimes
    assert history.names() == ["damaged", "sound"] and history.is_finished("damaged")
    assert upkeep.repair_enrichment(history, geocoder).isEmpty()


def test_compaction_keeps_first_duplicate_unchanged_and_partitions_by_week(
    spark, tmp_path
):
    edge_case_fields = {
        "departure_time": None,
        "origin_latitude": math.nan,
        "origin_longitude": -0.0,
    }
    unique_trips = [
        make_stored_trip(1),
        make_stored_trip(3, **edge_case_fields),
        make_stored_trip(5, departure_time=at("2025-01-12 23:59")),
    ]
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    report_df = upkeep.compact(
        make_dataframe(
            spark,
            STORED_TRIP,
            [
                make_stored_trip(2),
                make_stored_trip(4, **edge_case_fields),
                *unique_trips,
            ],
        ),
        first_path,
    )

    assert_same_rows(
        report_df,
        [(at("2025-03-03"), 1, 1, 1), (None, 1, 1, 3), (at("2025-01-06"), 1, 0, 5)],
    )
    compacted_df = upkeep.history_table(spark, first_path).read()
    assert_same_rows(compacted_df, make_dataframe(spark, STORED_TRIP, unique_trips))
    assert (
        math.copysign(1, compacted_df.filter("trip_id = 3").first().origin_longitude)
        == -1
    )
    assert to_tuples(
        spark.read.parquet(f"{first_path}/batch=week-2025-01-06").select("trip_id")
    ) == [(5,)]
    assert {
        row.removed_rows for row in upkeep.compact(compacted_df, second_path).collect()
    } == {0}


def test_place_cache_preserves_existing_labels_and_inserts_each_point_once(
    spark, geocoder, tmp_path, either_join
):
    cache = PlaceCache(spark, str(tmp_path / "cache"))
    history_df = make_dataframe(
        spark,
        STORED_TRIP,
        [
            make_stored_trip(1, origin_city="Oldest"),
            make_stored_trip(2, origin_city="Old", destination_city=None),
        ],
    )
    assert [cache.learn(history_df), cache.learn(history_df)] == [2, 0]
    points_df = extract_parsed_points(
        make_dataframe(
            spark,
            LANDED_TRIP,
            [
                make_landed_row(1, destination_coord=CREWE),
                make_landed_row(2, destination_coord=ASTON),
            ],
        )
    )

    first_lookup_df = cache.look_up(points_df, geocoder)
    assert_same_rows(
        first_lookup_df,
        [(45.01, 7.01, "Old", "XA", True, 3), (50.01, 14.01, "Crewe", "XB", False, 1)],
    )
    assert all(row.was_cached for row in cache.look_up(points_df, geocoder).collect())
    assert cache.table.read().count() == 3


def test_repair_of_unpartitioned_table_preserves_trip_ids(spark, geocoder, history):
    make_dataframe(
        spark,
        STORED_TRIP,
        [make_stored_trip(1, origin_city="Old"), make_stored_trip(2)],
    ).drop("trip_id").write.parquet(history.path)
    original_rows = history.read().collect()
    assert len({row.trip_id for row in original_rows} - {None}) == 2
    assert upkeep.repair_enrichment(history, geocoder).count() == 1
    assert_same_rows(
        history.read(),
        make_dataframe(
            spark, STORED_TRIP, [make_stored_trip(row.trip_id) for row in original_rows]
        ),
    )
