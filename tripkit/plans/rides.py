"""Record linkage across datasources to identify records of the same ride.

Two records match if their datasources differ, they depart within a minute of each other, and both their origins and
their destinations are within 100 m. Records that are identical in all these fields are deduplicated into one
*report* before comparison. Every record needs a ``trip_id``; a null value fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.geometry import Point, has_valid_endpoints
from tripkit.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    daily_average,
    week_start_timestamp,
)
from tripkit.operators import proximity
from tripkit.operators.components import connected_components
from tripkit.operators.joins import (
    join_in_blocks,
    join_lookup,
    prepare_lookup_with_metrics,
)
from tripkit.schemas import ENDPOINTS
from tripkit.workspace import checkpoint

MAX_MICROS = 60 * MICROS_PER_SECOND
MAX_KM = 0.1


class CellSize(NamedTuple):
    micros: int
    km: float


# Most records have no match. Prefilter them using cells large enough that few records lie near a boundary.
COARSE_CELLS = CellSize(60 * MAX_MICROS, 64 * MAX_KM)

# On average a report probes 3 wide cells or 17 narrow ones, so narrow cells are only used to split skewed
# wide cells, where one datasource has more than CROWD reports.
WIDE_CELLS = CellSize(3 * MAX_MICROS, 16 * MAX_KM)
NARROW_CELLS = CellSize(2 * MAX_MICROS, 4 * MAX_KM)
CROWD = 500

# All reports in a tight cell are close enough to match. A datasource with more than FEW there gets a representative.
TIGHT_CELLS = CellSize(MAX_MICROS, 0.57 * MAX_KM)
FEW = 20

_REPORT = [
    "datasource",
    "departure_time",
    *(
        f"{endpoint}_{coord}"
        for endpoint in ENDPOINTS
        for coord in ("latitude", "longitude")
    ),
]


def find_matching_pairs(trips: DataFrame) -> DataFrame:
    """Return every matching pair of records, smaller id first, with their ``seconds_apart``."""
    reports = _candidate_reports(trips)
    edges = checkpoint(_find_match_edges(reports, reports))
    matched_reports = edges.selectExpr("inline(array(a, b))").distinct()
    report_trip_ids = checkpoint(
        join_lookup(_filter_matchable(trips), matched_reports, _REPORT).select(
            "report_id", "trip_id"
        )
    )
    # Expand the side of each edge with fewer duplicates first, to keep the second lookup small.
    oriented_edges = edges.selectExpr(
        "if(a.copies < b.copies, a, b).report_id AS rarer",
        "if(a.copies < b.copies, b, a).report_id AS commoner",
        f"(b.micros - a.micros) / {MICROS_PER_SECOND} AS seconds_apart",
    )
    partial_pairs = join_lookup(
        report_trip_ids.toDF("rarer", "one"), oriented_edges, ["rarer"]
    )
    pairs = join_lookup(
        report_trip_ids.toDF("commoner", "other"), partial_pairs, ["commoner"]
    )
    return pairs.selectExpr(
        "least(one, other) AS trip_id_a",
        "greatest(one, other) AS trip_id_b",
        "seconds_apart",
    )


def assign_rides(trips: DataFrame) -> DataFrame:
    """Add ``ride_id`` and ``ride_size`` to each trip, where a ride is a connected component of matching records.

    Connectivity does not require every matching pair. In dense clusters of near-duplicates, a few representatives
    are matched against all reports first, and the reports they connect are not compared with each other. Matches
    are merged into components in the task that finds them, so the pairs are never materialised or shuffled.
    """
    return _with_rides(_require_trip_id(trips), _candidate_reports(trips))


def weekly_rides(trips: DataFrame) -> DataFrame:
    """Return the record count, distinct ride count and average rides per day by region and week.

    A ride is attributed to the region and week of its first record, even if its other records differ.
    """
    # Count every record as a ride, then subtract the records that are not the first of their ride.
    records = checkpoint(_candidate_records(trips, keep=["region"]))
    duplicates = _with_rides(records, _deduplicate_reports(records)).filter(
        "trip_id != ride_id"
    )
    trip_counts = (
        _require_trip_id(trips)
        .groupBy("region", week_start_timestamp())
        .agg(F.count("trip_id").alias("trip_count"))
    )
    counts = trip_counts.withColumn("ride_count", F.col("trip_count"))
    counts = counts.union(
        duplicates.select("region", week_start_timestamp(), F.lit(0), -F.col("copies"))
    )
    totals = counts.groupBy("region", "week").agg(
        *(F.sum(name).alias(name) for name in counts.columns[2:])
    )
    return totals.select("*", daily_average("ride_count").alias("avg_rides_per_day"))


def _with_rides(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Group ``reports`` into rides and join them to ``records``. Each unmatched record is its own ride."""
    edge_columns = ["a.report_id AS a", "b.report_id AS b"]
    representative_ids, metrics = prepare_lookup_with_metrics(
        _representative_ids(reports), count=F.count("*")
    )
    if metrics["count"]:
        representatives = reports.join(representative_ids, "report_id", "left_semi")
        partial_components = connected_components(
            _find_match_edges(representatives, reports, both_ways=True).selectExpr(
                *edge_columns
            )
        )
        labelled_reports = checkpoint(
            reports.drop("part").join(
                partial_components.toDF("report_id", "part"), "report_id", "left"
            )
        )
        edges = (
            _find_match_edges(labelled_reports, labelled_reports)
            .selectExpr(*edge_columns)
            .union(partial_components)
        )
    else:
        edges = _find_match_edges(reports, reports).selectExpr(*edge_columns)
    components = connected_components(edges)
    matched_reports = checkpoint(
        reports.join(components.toDF("report_id", "component"), "report_id")
    )
    totals = matched_reports.groupBy("component").agg(
        F.min("report_id").alias("ride_id"), F.sum("copies").alias("ride_size")
    )
    rides = join_lookup(matched_reports, totals, ["component"]).select(
        *_REPORT, "ride_id", "ride_size"
    )
    return join_lookup(records, rides, _REPORT, "left").selectExpr(
        *records.columns,
        "coalesce(ride_id, trip_id) AS ride_id",
        "coalesce(ride_size, 1) AS ride_size",
    )


def _require_trip_id(trips: DataFrame) -> DataFrame:
    missing_id_error = F.raise_error(
        "a trip has no trip_id; read a loaded table through history_table"
    )
    return trips.withColumn("trip_id", F.coalesce("trip_id", missing_id_error))


def _filter_matchable(trips: DataFrame) -> DataFrame:
    return (
        _require_trip_id(trips)
        .dropna(subset=["datasource", "departure_time"])
        .filter(has_valid_endpoints())
    )


def _candidate_records(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distinct records that may have a match, with their occurrence count in ``copies``."""
    # Timestamps at most a minute apart remain so after truncation to whole seconds.
    micros = (epoch_seconds(F.col("departure_time")) * MICROS_PER_SECOND).alias(
        "micros"
    )
    records = _filter_matchable(trips).select("trip_id", *keep, *_REPORT, micros)
    return proximity.filter_neighbour_candidates(
        records, _build_axes("", COARSE_CELLS, both_ways=True), "datasource"
    ).drop("micros")


def _candidate_reports(trips: DataFrame) -> DataFrame:
    """Return the deduplicated reports in ``trips`` that may have a match."""
    return _deduplicate_reports(_candidate_records(trips))


def _deduplicate_reports(records: DataFrame) -> DataFrame:
    """Deduplicate records into reports, each with its lowest trip id, total ``copies`` and time in ``micros``.

    ``part`` labels a partial component: reports already known to belong to the same ride. It is initially null.
    """
    grouped = records.groupBy(*_REPORT)
    reports = grouped.agg(
        F.min("trip_id").alias("report_id"), F.sum("copies").alias("copies")
    )
    with_micros = reports.withColumn("micros", epoch_micros(F.col("departure_time")))
    return checkpoint(with_micros.withColumn("part", F.lit(None).cast("long")))


def _representative_ids(reports: DataFrame) -> DataFrame:
    """Return one report id for each tight cell and datasource with more than :data:`FEW` reports."""
    indexed = _assign_cells(
        proximity.in_own_cell,
        reports.select(F.struct("*").alias("b")),
        "b",
        TIGHT_CELLS,
    )
    cell_counts = indexed.groupBy("cell", "b.datasource").agg(
        F.min("b.report_id").alias("report_id"), F.count("*").alias("n")
    )
    return cell_counts.filter(F.col("n") > FEW).select("report_id")


def _find_match_edges(
    probe_reports: DataFrame, reports: DataFrame, both_ways: bool = False
) -> DataFrame:
    """Pair each report ``a`` in ``probe_reports`` with every match ``b`` in ``reports`` outside its ``part``.

    Unless ``both_ways`` is set, ``b`` must follow ``a`` in time, with ties broken by report id.
    """
    indexed = _assign_cells(
        proximity.in_own_cell, reports.select(F.struct("*").alias("b")), "b", WIDE_CELLS
    )
    indexed = indexed.selectExpr(
        "b", "cell", "xxhash64(cell, b.datasource, b.part) AS party"
    )
    probe_structs = probe_reports.select("report_id", F.struct("*").alias("a"))
    probes = _assign_cells(
        proximity.in_reachable_cells,
        probe_structs,
        "a",
        WIDE_CELLS,
        both_ways=both_ways,
    )
    probes = probes.select("cell", "report_id", "a.datasource", "a.part")

    # "party" identifies a (cell, datasource, part) bucket. Joining each probe to the other buckets in its cell first
    # prunes most probes and avoids pairing reports from the same datasource or part, however many there are.
    is_skewed = F.col("is_crowded")
    buckets = indexed.groupBy(
        "cell",
        "party",
        F.expr("b.datasource AS sender"),
        F.expr("b.part AS their_part"),
    )
    buckets = buckets.agg((F.count("*") > CROWD).alias("is_crowded"))
    buckets, metrics = prepare_lookup_with_metrics(
        buckets, any_crowded=F.max(is_skewed)
    )
    bucket_probes = join_lookup(probes, buckets, ["cell"], size=metrics["bytes"])
    bucket_probes = bucket_probes.filter(
        "datasource != sender AND coalesce(part != their_part, true)"
    )
    # Join the time and coordinates back only for the remaining probes.
    bucket_probes = join_lookup(
        probe_structs,
        bucket_probes.select("report_id", "party", "is_crowded"),
        ["report_id"],
    )
    if metrics["any_crowded"]:
        indexed = join_lookup(
            indexed,
            buckets.filter(is_skewed).select("party", "is_crowded"),
            ["party"],
            "left",
        )
        indexed = _assign_cells(
            proximity.in_own_cell, indexed, "b", NARROW_CELLS, "subcell", is_skewed
        )
        bucket_probes = _assign_cells(
            proximity.in_reachable_cells,
            bucket_probes,
            "a",
            NARROW_CELLS,
            "subcell",
            is_skewed,
            both_ways,
        )
        join_keys = ["party", "subcell"]
        candidates = join_in_blocks(
            bucket_probes.select(*join_keys, "a"),
            indexed.select(*join_keys, "b"),
            join_keys,
            "a.report_id",
            "b.report_id",
        )
    else:
        candidates = join_lookup(indexed, bucket_probes, ["party"])

    times_close = F.expr(f"abs(b.micros - a.micros) <= {MAX_MICROS}")
    is_after = F.lit(both_ways) | F.expr(
        "a.micros < b.micros OR a.micros = b.micros AND a.report_id < b.report_id"
    )
    origins_close, destinations_close = (
        Point.of(f"a.{endpoint}").km_to(Point.of(f"b.{endpoint}")) <= MAX_KM
        for endpoint in ENDPOINTS
    )
    return candidates.filter(
        times_close & is_after & origins_close & destinations_close
    ).select("a", "b")


def _assign_cells(
    place: Callable[[DataFrame, list[proximity.Axis]], DataFrame],
    rows: DataFrame,
    report_col: str,
    size: CellSize,
    output: str = "cell",
    only: Column | None = None,
    both_ways: bool = False,
) -> DataFrame:
    """Assign the ``report_col`` struct to spatiotemporal cells using ``place``. Rows that fail ``only`` share one cell."""
    axes = _build_axes(f"{report_col}.", size, both_ways)
    if only is not None:
        axes = [axis.only_where(only) for axis in axes]
    return place(rows, axes).select(
        *rows.columns, F.xxhash64(*proximity.cell_columns(axes)).alias(output)
    )


def _build_axes(prefix: str, size: CellSize, both_ways: bool) -> list[proximity.Axis]:
    """Build the time axis, then the spatial axes of both endpoints, from the columns starting with ``prefix``."""
    # Pad the tolerance by 1 ms because cells are computed in doubles, which lose precision far from the epoch.
    tolerance_micros = MAX_MICROS + 1000
    axes = [
        proximity.Axis(
            F.col(f"{prefix}micros"),
            size.micros,
            tolerance_micros if both_ways else 0,
            tolerance_micros,
        )
    ]
    for endpoint in ENDPOINTS:
        axes += proximity.axes_around(Point.of(f"{prefix}{endpoint}"), MAX_KM, size.km)
    return axes
