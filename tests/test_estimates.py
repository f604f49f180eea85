"""Tests for queries with no SQL equivalent: compare estimates to exact results and score models on holdout trips."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import great_circle_km, on_sphere
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.test_operators import exact_pagerank
from tripkit.functions.times import midnight
from tripkit.plans.forecast import forecast_daily_trips
from tripkit.plans.predictions import impute_regions, predict_destinations
from tripkit.queries import averages, demand, geocoding, network, predictions, routes
from tripkit.queries import shared_sql as sql
from tripkit.schemas import BOX, ENDPOINTS
from tripkit.sources.dataset import read_table

CUTOFF = date(2025, 2, 24)
BEFORE_CUTOFF = "departure_time < '2025-02-24'"
ROUTE_TRIPS_SQL = """(SELECT *, origin_country || '/' || origin_city AS source,
    destination_country || '/' || destination_city AS target FROM trips WHERE source <> target)"""


def table(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def test_approx_geocode_is_within_tolerance_of_nearest_place(spark, data_dir):
    actual = geocoding.approx_geocode(spark, data_dir).toPandas()
    origins_sql = f"SELECT row_id, origin_latitude, origin_longitude FROM {sql.parse_trips_sql()} WHERE {sql.ORIGIN_VALID}"
    assert_same_rows(
        actual.iloc[:, :3].itertuples(index=False), run_sql(origins_sql, data_dir)
    )

    places = table(
        f"FROM gazetteer WHERE {sql.valid_coordinates_sql('latitude', 'longitude')}",
        data_dir,
    ).set_index("place_id")
    matched = places.loc[actual.place_id]
    assert np.allclose(
        actual.distance_km,
        great_circle_km(
            actual.latitude, actual.longitude, matched.latitude, matched.longitude
        ),
    )
    positions = on_sphere(places.latitude, places.longitude)
    nearest = places.iloc[
        [
            (positions @ point).argmax()
            for point in on_sphere(actual.latitude, actual.longitude)
        ]
    ]
    min_distance_km = great_circle_km(
        actual.latitude, actual.longitude, nearest.latitude, nearest.longitude
    )
    assert (actual.distance_km <= min_distance_km + 0.5).all()
    assert (actual.groupby(["latitude", "longitude"]).place_id.nunique() == 1).all()


def test_approx_bbox_counts_differ_only_at_boundaries(spark, data_dir):
    def get_exact_counts(margin: float) -> dict:
        statement = f"""
            SELECT {", ".join(BOX.names)}, {sql.WEEK}, count(*)
            FROM (SELECT DISTINCT {", ".join(BOX.names)} FROM average_requests
                  WHERE mode = 'bbox' AND {sql.FINITE_BOX} AND lat_min <= lat_max AND lon_min <= lon_max), trips
            WHERE {sql.ORIGIN_VALID} AND origin_latitude BETWEEN lat_min - ({margin}) AND lat_max + ({margin})
              AND origin_longitude BETWEEN lon_min - ({margin}) AND lon_max + ({margin}) GROUP BY ALL"""
        return {row[:5]: row[5] for row in to_tuples(run_sql(statement, data_dir))}

    rows = to_tuples(averages.approx_weekly_average_bbox(spark, data_dir))
    estimated = {row[:5]: row[5] for row in rows}
    lower_bounds = get_exact_counts(-0.00501)
    upper_bounds = get_exact_counts(0.00501)
    assert lower_bounds and len(estimated) == len(rows)
    assert all(
        lower_bounds.get(key, 0) <= estimated.get(key, 0) <= upper_bounds.get(key, 0)
        for key in {*lower_bounds, *estimated}
    )
    assert all(row[6] == row[5] / 7 for row in rows)


def test_approx_distinct_points_are_within_tolerance(spark, data_dir):
    statement = f"""
        WITH points AS (SELECT {sql.WEEK} AS week, (latitude + 0.0, longitude + 0.0) AS point FROM {sql.TRIP_ENDPOINTS}
                        WHERE week IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
        SELECT week, count(*), count(DISTINCT point),
               (SELECT count(DISTINCT point) FROM points earlier WHERE earlier.week <= points.week)
        FROM points GROUP BY week ORDER BY week"""
    estimated = sorted(to_tuples(geocoding.approx_distinct_points(spark, data_dir)))
    exact = to_tuples(run_sql(statement, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = f"SELECT datasource, list_sort(list({sql.TRIP_KM})) FROM trips WHERE {sql.BOTH_ENDPOINTS_VALID} GROUP BY ALL"
    distances = dict(to_tuples(run_sql(statement, data_dir)))
    rows = to_tuples(routes.approx_distance_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (datasource, p, len(kms))
            for datasource, kms in distances.items()
            for p in (25, 50, 75, 90, 99)
        ],
    )
    for datasource, percentile, count, km in rows:
        min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
        max_rank = min(math.ceil((percentile + 0.5) * count / 100), count)
        assert (
            distances[datasource][min_rank - 1] - 1e-6
            <= km
            <= distances[datasource][max_rank - 1] + 1e-6
        )


def test_city_rank_matches_exact_pagerank(spark, data_dir):
    edges = to_tuples(
        run_sql(
            f"SELECT source, target, count(*) FROM {ROUTE_TRIPS_SQL} GROUP BY ALL",
            data_dir,
        )
    )
    ranked = {
        f"{country}/{city}": metrics
        for country, city, *metrics in to_tuples(network.city_rank(spark, data_dir))
    }
    assert {place: score for place, (score, _) in ranked.items()} == pytest.approx(
        exact_pagerank(edges), rel=2e-8
    )
    arrivals = dict(
        to_tuples(
            run_sql(
                f"SELECT target, count(*) FROM {ROUTE_TRIPS_SQL} GROUP BY ALL", data_dir
            )
        )
    )
    assert all(count == arrivals.get(place, 0) for place, (_, count) in ranked.items())


def test_gravity_model_matches_least_squares_fit(spark, data_dir):
    statement = f"""
        SELECT count(*)::DOUBLE AS t, (sum(count(*)) OVER (PARTITION BY source))::DOUBLE AS o,
               (sum(count(*)) OVER (PARTITION BY target))::DOUBLE AS d, avg({sql.TRIP_KM}) AS k
        FROM {ROUTE_TRIPS_SQL} WHERE {sql.BOTH_ENDPOINTS_VALID} GROUP BY source, target QUALIFY k > 0"""
    log_flows = np.log(table(statement, data_dir)).assign(one=1.0)
    coefficients, (residual,), _, _ = np.linalg.lstsq(
        log_flows[["one", "o", "d", "k"]], log_flows.t
    )
    r_squared = 1 - residual / np.square(log_flows.t - log_flows.t.mean()).sum()
    assert to_tuples(network.flow_gravity_model(spark, data_dir)) == [
        pytest.approx((*coefficients, r_squared, len(log_flows)))
    ]


def test_trip_clusters_are_converged_and_compact(spark, data_dir):
    statement = f"""SELECT *, {sql.TIME_OF_DAY} AS time_of_day FROM trips
        WHERE region IS NOT NULL AND departure_time IS NOT NULL
          AND if({sql.BOTH_ENDPOINTS_VALID}, {sql.TRIP_KM} <= 200, false)"""
    expected = table(statement, data_dir)
    actual = routes.similar_trip_clusters(spark, data_dir).toPandas()
    trips = expected.merge(actual, on=["trip_id", "region", "time_of_day"])
    assert len(trips) == len(expected) == len(actual)

    is_converged, is_compact = [], []
    for _, group in trips.groupby(["region", "time_of_day"]):
        positions = np.hstack(
            [
                on_sphere(group[f"{endpoint}_latitude"], group[f"{endpoint}_longitude"])
                for endpoint in ENDPOINTS
            ]
        )
        num_clusters, labels = (
            min(8, len(np.unique(positions + 0.0, axis=0))),
            group.cluster_no.to_numpy(),
        )
        assert set(labels) == set(range(num_clusters))
        centroids = np.array(
            [positions[labels == label].mean(axis=0) for label in range(num_clusters)]
        )
        distances = np.linalg.norm(positions[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(group)), labels]
        assert np.allclose(group.distance_km, assigned_distances, atol=1e-6)
        is_converged.extend(assigned_distances <= distances.min(axis=1) + 1e-9)
        is_compact.append(
            np.square(assigned_distances).sum()
            <= np.square(positions - positions.mean(axis=0)).sum() / 2 + 1e-12
        )
    assert np.mean(is_converged) >= 0.99
    assert np.mean(is_compact) >= 0.9


def test_forecast_is_comparable_to_weekday_mean_baseline(spark, data_dir):
    statement = f"""
        SELECT region, day::DATE AS trip_date, count(*) FILTER (departure_time::DATE = trip_date) AS actual_trips,
               count(*) FILTER ({BEFORE_CUTOFF} AND departure_time >= '2024-12-30'
                                AND isodow(departure_time) = isodow(day)) / 8 AS weekday_mean
        FROM trips, generate_series(DATE '2025-02-24', DATE '2025-03-09', INTERVAL 1 DAY) days(day)
        WHERE region IS NOT NULL GROUP BY region, day HAVING bool_or({BEFORE_CUTOFF})"""
    expected = table(statement, data_dir)
    forecast = demand.demand_forecast(spark, data_dir).toPandas()
    days = expected.merge(forecast, on=["region", "trip_date", "actual_trips"])
    assert len(days) == len(expected) == len(forecast)
    assert np.isfinite(days.predicted_trips).all() and (days.predicted_trips >= 0).all()
    assert (
        abs(days.predicted_trips - days.actual_trips).sum()
        <= 1.1 * abs(days.weekday_mean - days.actual_trips).sum()
    )


def test_region_imputation_is_comparable_to_one_degree_grid_baseline(spark, data_dir):
    statement = f"""
        WITH located AS (
            SELECT trip_id, region, (floor(origin_latitude) + 0.0, floor(origin_longitude) + 0.0) AS cell,
                   coalesce(region IS NOT NULL AND {BEFORE_CUTOFF}, false) AS is_training
            FROM trips WHERE {sql.ORIGIN_VALID}),
        commonest AS (
            SELECT cell, region AS simple_guess FROM located WHERE is_training GROUP BY cell, region
            QUALIFY row_number() OVER (PARTITION BY cell ORDER BY count(*) DESC, region) = 1)
        SELECT trip_id, simple_guess FROM located LEFT JOIN commonest USING (cell) WHERE NOT is_training"""
    expected = table(statement, data_dir)
    actual = predictions.region_imputation(spark, data_dir).toPandas()
    assert (
        sorted(actual.trip_id) == sorted(expected.trip_id)
        and actual.predicted_region.notna().all()
    )
    labelled = actual.merge(expected).dropna(subset="region")
    assert (labelled.predicted_region == labelled.region).mean() >= (
        labelled.simple_guess == labelled.region
    ).mean() - 0.05


def test_destination_prediction_is_comparable_to_most_frequent_baseline(
    spark, data_dir
):
    statement = f"""
        WITH known AS (
            SELECT *, hour(departure_time) // 6 AS quarter FROM trips
            WHERE departure_time IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL),
        commonest AS (
            SELECT origin_city, quarter, destination_city AS simple_guess FROM known WHERE {BEFORE_CUTOFF}
            GROUP BY origin_city, quarter, destination_city
            QUALIFY row_number() OVER (PARTITION BY origin_city, quarter ORDER BY count(*) DESC, destination_city) = 1)
        SELECT trip_id, simple_guess FROM known LEFT JOIN commonest USING (origin_city, quarter)
        WHERE NOT {BEFORE_CUTOFF}"""
    expected = table(statement, data_dir)
    actual = predictions.destination_prediction(spark, data_dir).toPandas()
    assert (
        sorted(actual.trip_id) == sorted(expected.trip_id)
        and actual.predicted_city.notna().all()
    )
    trips = actual.merge(expected)
    accuracy, baseline_accuracy = (
        (trips[prediction_col] == trips.destination_city).mean()
        for prediction_col in ("predicted_city", "simple_guess")
    )
    assert accuracy >= baseline_accuracy - (0.02 if len(trips) >= 1000 else 0.1)


def test_models_have_no_data_leakage_from_holdout_trips(spark, sample_dir):
    trips_df = read_table(spark, sample_dir, "trips")
    is_before_cutoff = F.col("departure_time") < midnight(CUTOFF)

    def mask_holdout_labels(column: str):
        return trips_df.withColumn(
            column,
            F.when(is_before_cutoff | F.isnull(column), F.col(column)).otherwise(
                "Velmora"
            ),
        )

    for model, label_col in (
        (impute_regions, "region"),
        (predict_destinations, "destination_city"),
    ):
        assert_same_rows(
            model(mask_holdout_labels(label_col), CUTOFF).drop(label_col),
            model(trips_df, CUTOFF).drop(label_col),
        )
    forecasts = (
        forecast_daily_trips(df, CUTOFF).drop("actual_trips")
        for df in (trips_df, mask_holdout_labels("region"))
    )
    assert_same_rows(*forecasts)
