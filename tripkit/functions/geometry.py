"""Geospatial column expressions for coordinate validation, grid cells and distances."""

from __future__ import annotations

import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The WGS 84 ellipsoid: equatorial radius and squared eccentricity.
EQUATOR_RADIUS_KM = 6378.137
ECCENTRICITY_SQUARED = 0.00669437999014

Position = tuple[Column, Column, Column]


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) <= sys.float_info.max


class Point(NamedTuple):
    """A latitude and a longitude in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, prefix: str = "") -> Point:
        """Build a point from ``<prefix>_latitude`` and ``<prefix>_longitude``, or the unprefixed columns by default."""
        col_prefix = f"{prefix}_" if prefix else ""
        return cls(F.col(f"{col_prefix}latitude"), F.col(f"{col_prefix}longitude"))

    def named(self, prefix: str = "") -> tuple[Column, Column]:
        """Return both coordinates aliased to the column names that :meth:`of` reads."""
        col_prefix = f"{prefix}_" if prefix else ""
        return self.latitude.alias(f"{col_prefix}latitude"), self.longitude.alias(
            f"{col_prefix}longitude"
        )

    def is_finite(self) -> Column:
        return is_finite(self.latitude) & is_finite(self.longitude)

    def is_usable(self) -> Column:
        """Return whether latitude is within [-90, 90] and longitude is within [-180, 180]."""
        return self.latitude.between(-90.0, 90.0) & self.longitude.between(
            -180.0, 180.0
        )

    def swapped(self) -> Point:
        return Point(self.longitude, self.latitude)

    def cell(self, cells_per_degree: float, prefix: str = "") -> tuple[Column, Column]:
        """Return the ``lat_cell`` and ``lon_cell`` grid indices. The point must satisfy :meth:`is_usable`."""
        col_prefix = f"{prefix}_" if prefix else ""
        return (
            F.floor(self.latitude * float(cells_per_degree))
            .cast("int")
            .alias(f"{col_prefix}lat_cell"),
            F.floor(self.longitude * float(cells_per_degree))
            .cast("int")
            .alias(f"{col_prefix}lon_cell"),
        )

    def cell_centre(self, cells_per_degree: float) -> Point:
        """Return the centre of the grid :meth:`cell` containing the point."""
        return Point(
            *(
                (F.floor(degrees * float(cells_per_degree)) + 0.5) / cells_per_degree
                for degrees in self
            )
        )

    def km_to(self, other: Point) -> Column:
        """Return the great-circle distance to ``other`` in km, using the haversine formula."""
        sin_half_dlat = F.sin(F.radians(other.latitude - self.latitude) / 2)
        sin_half_dlon = F.sin(F.radians(other.longitude - self.longitude) / 2)
        cos_lat_product = F.cos(F.radians(self.latitude)) * F.cos(
            F.radians(other.latitude)
        )
        half_chord = F.sqrt(
            F.pow(sin_half_dlat, 2.0) + cos_lat_product * F.pow(sin_half_dlon, 2.0)
        )
        # For antipodal points, rounding error can push the half chord slightly above 1, where asin is undefined.
        return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * EARTH_RADIUS_KM)

    def on_sphere(self) -> Position:
        """Return Earth-centred (ECEF) x, y and z in km, using a spherical Earth model."""
        latitude = F.radians(self.latitude)
        longitude = F.radians(self.longitude)
        axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
        return (
            axis_distance * F.cos(longitude),
            axis_distance * F.sin(longitude),
            F.sin(latitude) * EARTH_RADIUS_KM,
        )

    def on_ellipsoid(self) -> Position:
        """Return Earth-centred (ECEF) x, y and z in km on the WGS 84 ellipsoid."""
        latitude = F.radians(self.latitude)
        longitude = F.radians(self.longitude)
        sin_lat = F.sin(latitude)
        prime_vertical_radius = EQUATOR_RADIUS_KM / F.sqrt(
            1.0 - sin_lat * sin_lat * ECCENTRICITY_SQUARED
        )
        axis_distance = prime_vertical_radius * F.cos(latitude)
        z = prime_vertical_radius * (1.0 - ECCENTRICITY_SQUARED) * sin_lat
        return axis_distance * F.cos(longitude), axis_distance * F.sin(longitude), z


def has_valid_endpoints() -> Column:
    """Return whether a trip's stored origin and destination coordinates are all in range."""
    return Point.of("origin").is_usable() & Point.of("destination").is_usable()


def trip_distance_km() -> Column:
    """Return the great-circle distance in km between a trip's stored origin and destination."""
    return Point.of("origin").km_to(Point.of("destination"))
