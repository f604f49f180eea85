"""Tests for the nearest-place search, checked against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows
from tripkit.operators import nearest
from tripkit.operators.nearest import (
    BroadcastSearch,
    PartitionedSearch,
    find_nearest_positions,
    build_place_search,
)
from tripkit.plans.enrichment import Geocoder
from tripkit.queries import geocoding
from tripkit.schemas import PLACE

POINT_SCHEMA = "latitude double, longitude double"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Lower the thresholds so that even a small gazetteer spans several partitions and hot ones are replicated."""
    monkeypatch.setattr(nearest, "PLACES_PER_PART", 8)
    monkeypatch.setattr(nearest, "LANDMARKS", 40)
    monkeypatch.setattr(nearest, "ROWS_PER_SEARCH", 30)


def on_ellipsoid(degrees: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(degrees).T
    normal_radius = 6378.137 / np.sqrt(1 - 0.00669437999014 * np.sin(lat) ** 2)
    xy_radius = normal_radius * np.cos(lat)
    return np.stack(
        [
            xy_radius * np.cos(lon),
            xy_radius * np.sin(lon),
            normal_radius * (1 - 0.00669437999014) * np.sin(lat),
        ],
        1,
    )


def generate_points(rng: np.random.Generator, points_per_area: int) -> np.ndarray:
    """Generate random points worldwide, in a dense city, near the North Pole and across the antimeridian."""
    areas = [
        ((-90, -180), (90, 180)),
        ((45, 7), (45.02, 7.02)),
        ((89, -180), (90, 180)),
        ((-17, 179), (-16, 181)),
    ]
    return np.concatenate(
        [rng.uniform(low, high, (points_per_area, 2)) for low, high in areas]
    )


def test_locate_matches_brute_force_search(spark, either_join):
    rng = np.random.default_rng(1)
    places, points = generate_points(rng, 150), generate_points(rng, 200)
    points = np.concatenate([points, places[:20], np.repeat(points[:1], 400, axis=0)])
    distances = np.linalg.norm(
        on_ellipsoid(points)[:, None] - on_ellipsoid(places), axis=2
    )
    expected = [
        (*point, f"town {row.argmin()}", "XA", row.min())
        for point, row in zip(points.tolist(), distances)
    ]

    gazetteer_df = make_dataframe(
        spark,
        PLACE,
        [(n, f"town {n}", "XA", *place) for n, place in enumerate(places.tolist())],
    )
    assert_same_rows(
        Geocoder(gazetteer_df).locate(
            make_dataframe(spark, POINT_SCHEMA, points.tolist())
        ),
        expected,
    )


def test_edge_case_points_and_ties_without_broadcast(spark, odd_dir, without_broadcast):
    assert_matches_sql(
        geocoding.enrich_trips(spark, odd_dir), geocoding.ENRICH_TRIPS_SQL, odd_dir
    )


def test_locate_returns_nulls_without_valid_places(spark, either_join):
    geocoder = Geocoder(
        make_dataframe(spark, PLACE, [(1, "Nowhere", "XA", math.nan, 0.0)])
    )
    assert_same_rows(
        geocoder.locate(make_dataframe(spark, POINT_SCHEMA, [(1.0, 2.0)])),
        [(1.0, 2.0, None, None, None)],
    )


def test_locate_returns_nulls_for_non_finite_points(spark, either_join):
    points = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    geocoded_df = Geocoder(
        make_dataframe(spark, PLACE, [(1, "Aston", "XA", 1.0, 1.0)])
    ).locate(make_dataframe(spark, POINT_SCHEMA, points))
    assert_same_rows(geocoded_df, [(*point, None, None, None) for point in points])


def test_place_search_respects_broadcast_threshold(spark, request):
    places_df = make_dataframe(spark, PLACE, [(1, "Aston", "XA", 1.0, 1.0)])
    assert isinstance(build_place_search(places_df, ["city"]), BroadcastSearch)
    request.getfixturevalue("without_broadcast")
    assert isinstance(build_place_search(places_df, ["city"]), PartitionedSearch)


@pytest.mark.parametrize("seed", range(5))
def test_candidate_pruning_breaks_ties_by_lowest_index(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 24, (3, 4000)) / 2
    places = rng.integers(0, 12, (3, 300)).astype(float)
    squared_distances = np.square(points[:, :, None] - places[:, None, :]).sum(axis=0)
    nearest_indices, distances_km = find_nearest_positions(points, places)
    assert (nearest_indices == squared_distances.argmin(axis=1)).all()
    assert np.allclose(distances_km, np.sqrt(squared_distances.min(axis=1)))
