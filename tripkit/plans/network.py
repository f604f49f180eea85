"""Graph analysis of trip flows between places. A place is identified by its country and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import has_valid_endpoints, trip_distance_km
from tripkit.operators.components import connected_components
from tripkit.operators.joins import prepare_lookup, prepare_lookup_with_ids
from tripkit.operators.pagerank import pagerank
from tripkit.operators.regression import fit_least_squares
from tripkit.workspace import checkpoint

_PLACE_COLUMNS = [
    "origin_country",
    "origin_city",
    "destination_country",
    "destination_city",
]


def aggregate_flows(trips: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate the trip count and any additional ``measures`` by ``source`` and ``target`` place."""
    extra_aggs = (expr.alias(name) for name, expr in measures.items())
    flows = (
        trips.dropna(subset=_PLACE_COLUMNS)
        .groupBy(*_PLACE_COLUMNS)
        .agg(F.count("*").alias("trips"), *extra_aggs)
    )
    return flows.selectExpr(
        "struct(origin_country AS country, origin_city AS city) AS source",
        "struct(destination_country AS country, destination_city AS city) AS target",
        "trips",
        *measures,
    )


def compute_centrality(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each place's weighted PageRank ``score`` and ``arrivals`` count, excluding self-loops."""
    flows = checkpoint(aggregate_flows(trips).filter("source != target"))
    endpoints = flows.selectExpr(
        "inline(array(struct(source AS place, 0L AS trips), struct(target AS place, trips)))"
    )
    places = prepare_lookup_with_ids(
        endpoints.groupBy("place").agg(F.sum("trips").alias("arrivals")), "node"
    )
    for endpoint in ("source", "target"):
        flows = flows.join(
            places.selectExpr(f"place AS {endpoint}", f"node AS {endpoint}_node"),
            endpoint,
        )
    edges = flows.selectExpr(
        "source_node AS source", "target_node AS target", "trips AS weight"
    )
    return (
        pagerank(edges, damping)
        .join(places, "node")
        .select("place.*", "score", "arrivals")
    )


def assign_zones(trips: DataFrame) -> DataFrame:
    """Link each place to the partner with the highest two-way flow and label the connected components as zones."""
    both_directions = "inline(array(struct(source AS place, target AS other), struct(target AS place, source AS other)))"
    flows = (
        aggregate_flows(trips)
        .selectExpr(both_directions, "trips")
        .groupBy("place", "other")
        .agg(F.sum("trips").alias("flow"))
    )
    top_partner = F.expr("min(struct(-flow, other)) FILTER (WHERE place != other)")[
        "other"
    ]
    places = prepare_lookup_with_ids(
        flows.groupBy("place").agg(top_partner.alias("partner")), "node"
    )

    partners = places.selectExpr("place AS partner", "node AS b")
    components = connected_components(
        places.selectExpr("node AS a", "partner").join(partners, "partner")
    )
    zone_members = places.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    zones = zone_members.groupBy("component").agg(
        F.min("place").alias("zone"), F.count("*").alias("zone_size")
    )
    return zone_members.join(prepare_lookup(zones), "component").selectExpr(
        "place.*",
        "partner.country AS partner_country",
        "partner.city AS partner_city",
        "zone.country AS zone_country",
        "zone.city AS zone_city",
        "zone_size",
    )


def fit_gravity_model(trips: DataFrame) -> DataFrame:
    """Fit a gravity model of trip counts against origin outflow, destination inflow and distance.

    Uses log-log least squares, with every ordered pair of places weighted equally.
    """
    flows = checkpoint(
        aggregate_flows(
            trips.filter(has_valid_endpoints()), km=F.avg(trip_distance_km())
        ).filter("source != target")
    )
    outflows = prepare_lookup(
        flows.groupBy("source").agg(F.sum("trips").alias("leaving"))
    )
    inflows = prepare_lookup(
        flows.groupBy("target").agg(F.sum("trips").alias("arriving"))
    )
    observations = (
        flows.filter("km > 0").join(outflows, "source").join(inflows, "target")
    )
    log_values = observations.selectExpr(
        "ln(trips) AS trips",
        "ln(leaving) AS origin_exponent",
        "ln(arriving) AS destination_exponent",
        "ln(km) AS distance_exponent",
    )
    return fit_least_squares(
        log_values, "trips", log_values.columns[1:]
    ).withColumnRenamed("count", "pair_count")
