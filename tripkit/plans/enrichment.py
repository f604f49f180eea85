"""Reverse geocoding: look up the city and country of trip endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.operators.nearest import build_place_search
from tripkit.plans.cleaning import explode_endpoints, clean, with_coordinates
from tripkit.schemas import ENDPOINTS, ENRICHMENT_COLUMNS, TRIP

# At this resolution, snapping a point to its cell centre shifts it by less than 0.25 km, so the matched
# place is at most 0.5 km farther than the true nearest.
COARSE_CELLS_PER_DEGREE = 320


class Geocoder:
    """Finds the nearest gazetteer place by straight-line distance on the WGS 84 ellipsoid, with no distance limit.

    Ties are broken by ascending city, then country. Create one instance per gazetteer and reuse it across
    loads and batches.
    """

    def __init__(self, gazetteer: DataFrame):
        self._search = build_place_search(gazetteer, ["city", "country"])

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``city``, ``country`` and ``distance_km`` to rows with a ``latitude`` and ``longitude``."""
        return self._search.attach(points, {"place": Point.of()}).select(
            *points.columns, "place.*"
        )

    def label(self, trips: DataFrame) -> DataFrame:
        """Set each endpoint's city and country from its coordinates, or to null if the coordinates are missing."""
        geocoded = self._search.attach(
            trips, {f"{side}_place": Point.of(side) for side in ENDPOINTS}
        )
        place_cols = {
            f"{side}_{part}": F.col(f"{side}_place.{part}")
            for side in ENDPOINTS
            for part in ("city", "country")
        }
        return geocoded.withColumns(place_cols).drop(
            *(f"{side}_place" for side in ENDPOINTS)
        )

    def enrich(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Clean and geocode raw rows into the trip schema, preceded by the ``keep`` columns. No rows are dropped."""
        return self.label(with_coordinates(clean(raw, keep))).select(*keep, *TRIP.names)

    def repair(self, trips: DataFrame) -> DataFrame:
        """Re-enrich stored trips and add a ``changed`` flag for rows whose enrichment differs.

        Finite stored coordinates take precedence over the point text, which is parsed only as a fallback.
        """
        coord_cols = [f"{side}_coord" for side in ENDPOINTS]
        with_originals = trips.withColumns(
            {"stored": F.struct(*ENRICHMENT_COLUMNS), "sent": F.struct(*coord_cols)}
        )
        coords_to_parse = {}
        restored_cols = {name: F.col(f"sent.{name}") for name in coord_cols}
        for side in ENDPOINTS:
            has_finite_coords = Point.of(f"stored.{side}").is_finite().eqNullSafe(True)
            coords_to_parse[f"{side}_coord"] = F.when(
                ~has_finite_coords, F.col(f"{side}_coord")
            )
            for name in (f"{side}_latitude", f"{side}_longitude"):
                restored_cols[name] = F.when(
                    has_finite_coords, F.col(f"stored.{name}")
                ).otherwise(F.col(name))
        enriched = self.label(
            with_coordinates(with_originals.withColumns(coords_to_parse)).withColumns(
                restored_cols
            )
        )
        changed = ~F.struct(*ENRICHMENT_COLUMNS).eqNullSafe(F.col("stored"))
        return enriched.select(*trips.columns, changed.alias("changed"))


def extract_parsed_points(raw: DataFrame) -> DataFrame:
    """Return the ``latitude`` and ``longitude`` of every parseable origin and destination, including duplicates."""
    endpoints = with_coordinates(raw).select(explode_endpoints("latitude", "longitude"))
    return endpoints.filter("latitude IS NOT NULL").drop("side")


def get_latest_geocodes(trips: DataFrame) -> DataFrame:
    """Return the latest city and country for each stored point. Within a trip, the origin takes precedence."""
    endpoints = trips.select(
        "trip_id", explode_endpoints("latitude", "longitude", "city", "country")
    ).dropna()
    latest_geocode = F.max(
        F.struct(
            "trip_id", (F.col("side") == "origin").alias("is_origin"), "city", "country"
        )
    )
    points = endpoints.groupBy("latitude", "longitude").agg(
        latest_geocode.alias("newest")
    )
    return points.select("latitude", "longitude", "newest.city", "newest.country")


def geocode_origins_by_cell(
    raw: DataFrame, gazetteer: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Match each usable origin to a ``place_id`` at most 0.5 km farther than the nearest, with its ``distance_km``.

    Origins are snapped to cell centres, so there is at most one distinct lookup point per cell. This helps most
    when the gazetteer is too large to broadcast and every distinct point goes through several joins.
    """
    origin = Point.of("origin")
    origins = (
        with_coordinates(raw, ["origin"])
        .filter(origin.is_usable())
        .select(*keep, *origin.named())
    )
    places = gazetteer.filter(Point.of().is_usable())
    search = build_place_search(
        places, ["place_id", "latitude", "longitude"], Point.on_sphere
    )
    geocoded = search.attach(
        origins, {"place": Point.of().cell_centre(COARSE_CELLS_PER_DEGREE)}
    )
    distance = Point.of().km_to(
        Point(F.col("place.latitude"), F.col("place.longitude"))
    )
    return geocoded.select(
        *origins.columns, "place.place_id", distance.alias("distance_km")
    )
