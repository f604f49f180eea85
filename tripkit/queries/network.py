"""Queries over the city-to-city trip network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import network
from tripkit.sources.dataset import read_table


def city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's PageRank centrality in the city-to-city trip graph."""
    return network.compute_centrality(read_table(spark, data_dir, "trips"))


def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones as the connected components formed by linking each city to its top partner by trip volume."""
    return network.assign_zones(read_table(spark, data_dir, "trips"))


TRAVEL_ZONES_SQL = """
WITH RECURSIVE ends AS (
    SELECT unnest([[origin_country, origin_city], [destination_country, destination_city]]) AS place,
           unnest([[destination_country, destination_city], [origin_country, origin_city]]) AS other
    FROM trips WHERE list_count([origin_country, origin_city, destination_country, destination_city]) = 4),
partners AS MATERIALIZED (
    SELECT place, first(other ORDER BY flow DESC, other) FILTER (other <> place) AS partner
    FROM (SELECT place, other, count(*) AS flow FROM ends GROUP BY ALL) GROUP BY place),
links AS MATERIALIZED (
    SELECT unnest([place, partner]) AS place, unnest([partner, place]) AS other
    FROM partners WHERE partner IS NOT NULL),
reach AS (SELECT place, place AS start FROM partners UNION SELECT other, start FROM reach JOIN links USING (place))
SELECT place[1] AS country, place[2] AS city, partner[1] AS partner_country, partner[2] AS partner_city,
       min(start)[1] AS zone_country, min(start)[2] AS zone_city, count(*) AS zone_size
FROM partners JOIN reach USING (place) GROUP BY place, partner
"""


def flow_gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model of city-to-city trip counts on city traffic and distance, returning a single row."""
    return network.fit_gravity_model(read_table(spark, data_dir, "trips"))
