"""Region imputation and destination prediction by plurality vote over similar historical trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point
from tripkit.functions.times import midnight, time_of_day
from tripkit.operators.voting import VotingContext, predict_by_vote

# Grid name -> (cells per degree, minimum votes per cell), ordered from fine to coarse.
REGION_GRIDS = {
    "district": (10, 3),
    "degree": (1, 1),
    "country": (0.25, 1),
    "continent": (1 / 16, 1),
}

DESTINATION_CONTEXTS = (
    # Disambiguate cities with the same name by country when there are enough training trips.
    VotingContext(["origin_city", "origin_country", "time_of_day"], min_votes=3),
    VotingContext(["origin_city", "time_of_day"], min_votes=2),
    VotingContext(["origin_city"]),
    VotingContext(["region"]),
)


def impute_regions(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on the origins of labelled trips before ``cutoff`` and return a ``predicted_region`` for the other trips.

    The prediction is the most frequent region in the finest grid cell that contains the origin and has enough votes.
    """
    origin = Point.of("origin")
    cells = [
        cell
        for name, (cells_per_degree, _) in REGION_GRIDS.items()
        for cell in origin.cell(cells_per_degree, name)
    ]
    contexts = [
        VotingContext([f"{name}_lat_cell", f"{name}_lon_cell"], min_votes)
        for name, (_, min_votes) in REGION_GRIDS.items()
    ]
    valid_trips = trips.filter(origin.is_usable()).select(
        "trip_id", "region", "departure_time", *cells
    )
    is_training = F.col("region").isNotNull() & (
        F.col("departure_time") < midnight(cutoff)
    )
    inference_trips = valid_trips.filter(~is_training.eqNullSafe(True))
    predictions = predict_by_vote(
        valid_trips.filter(is_training),
        inference_trips,
        "region",
        contexts,
        "predicted_region",
    )
    return predictions.select("trip_id", "region", "predicted_region")


def predict_destinations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on the destinations of trips before ``cutoff`` and return a ``predicted_city`` for trips on or after it."""
    valid_trips = trips.dropna(
        subset=["departure_time", "origin_city", "destination_city"]
    ).select("*", time_of_day())
    is_training = F.col("departure_time") < midnight(cutoff)
    predictions = predict_by_vote(
        valid_trips.filter(is_training),
        valid_trips.filter(~is_training),
        "destination_city",
        DESTINATION_CONTEXTS,
        "predicted_city",
    )
    return predictions.select("trip_id", "destination_city", "predicted_city")
