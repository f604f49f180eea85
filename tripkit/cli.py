"""Command-line interface: ``python -m tripkit COMMAND`` or ``spark-submit tripkit/__main__.py COMMAND``.

Each command is a function whose parameters define its options. Small results are printed as JSON lines; results
that grow with the data are written as Parquet to the ``--output`` directory.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession

from tripkit.functions.csv_text import CSV_OPTIONS
from tripkit.jobs import answers, load, maintenance, upkeep
from tripkit.jobs import marts as mart_jobs
from tripkit.jobs.named_tables import NamedTables
from tripkit.jobs.quarantine import Gate, LayeredLoad
from tripkit.jobs.throughput import measure_loads
from tripkit.plans import averages, datasources, resampling
from tripkit.plans.enrichment import Geocoder
from tripkit.queries.catalog import all_queries
from tripkit.schemas import BOX, LANDED_TRIP, LOAD_EVENT
from tripkit.session import build_session
from tripkit.sources import uploads as upload_source
from tripkit.sources.dataset import stream_parquet
from tripkit.sources.trip_files import (
    read_trip_files,
    write_csv_files,
    write_trip_files,
)
from tripkit.streaming import monitoring, summaries
from tripkit.streaming.ingest import watch_folder
from tripkit.streaming.runner import Schedule, await_all

# Options that fall back on an environment variable.
ENV_VARS = {
    "target": "TRIPKIT_TRIP_TABLE",
    "trips": "TRIPKIT_TRIP_TABLE",
    "raw": "TRIPKIT_RAW_TABLE",
    "quarantine": "TRIPKIT_QUARANTINE_TABLE",
    "gazetteer": "TRIPKIT_GAZETTEER",
}

OPTIONS = {
    "source": {"help": "a CSV file, a folder of them or a pattern"},
    "target": {"help": "the trip table to add to"},
    "trips": {"help": "the trip table to read"},
    "gazetteer": {
        "help": "Parquet table of places: city, country, latitude, longitude"
    },
    "marts": {"help": "the folder of the marts"},
    "uploads": {
        "help": "Parquet table of uploads: upload_id, file_name, received_at, csv_text"
    },
    "landed": {
        "help": "Parquet table of landed rows: row_id, load_id, received_at and the raw fields"
    },
    "requests": {"help": "Parquet table of weekly-average requests"},
    "raw": {"help": "the table for all records as they were sent"},
    "clean": {"help": "the table for valid rows"},
    "quarantine": {"help": "the table for faulty rows"},
    "progress": {"help": "the folder in which the stream keeps its progress"},
    "interval": {
        "help": "look for files this often, such as '30 seconds'; without it, load what is there and end"
    },
    "output": {"help": "the folder to write to"},
    "data": {"help": "the folder of the input tables"},
    "name": {"help": "see list-queries", "choices": all_queries(), "metavar": "QUERY"},
    "mode": {"choices": ["bbox", *averages.MODE_TO_COLUMN]},
    "batch": {
        "help": "a name for this run; a rerun under the same name replaces what it wrote"
    },
    "run_log": {"help": "the table in which loads log their progress"},
    "strict": {
        "action": "store_true",
        "help": "load nothing if any record is malformed",
    },
    "fresh_times": {
        "action": "store_true",
        "help": "draw new times over the input's span, not the times it has",
    },
    "compacted": {"help": "the new path at which the trip table goes on"},
    "namespace": {
        "help": "the catalog namespace; by default TRIPKIT_NAMESPACE or 'tripkit'"
    },
    "table": {
        "help": "the trip table's name there; by default TRIPKIT_TABLE_NAME or 'trips'"
    },
    "parquet": {
        "action": "store_true",
        "help": "the source is a Parquet table, not CSV",
    },
    "load_id": {"type": int},
    "rows": {"type": int},
    "sizes": {"type": int, "nargs": "+", "help": "the numbers of records to time"},
    "seed": {"type": int},
    "k": {"type": int, "help": "how many regions"},
    **{bound: {"type": float} for bound in BOX.names},
}


def _geocoder(spark: SparkSession, gazetteer: str) -> Geocoder:
    return Geocoder(spark.read.parquet(gazetteer))


def load_files(
    spark, source, target, gazetteer, marts=None, strict=False, run_log=None
):
    """Append CSV files to the trip table and, with --marts, update the marts."""
    geocoder = _geocoder(spark, gazetteer)
    if marts:
        return mart_jobs.load_and_update_marts(
            spark, source, target, marts, geocoder, strict=strict, run_log=run_log
        )
    return load.load_files(
        spark, source, target, geocoder, strict=strict, run_log=run_log
    )


def watch(spark, source, target, gazetteer, progress, interval=None, marts=None):
    """Load each file that arrives in a directory exactly once, and print the progress of every batch."""
    subscribers = [_print]
    if marts:
        subscribers.append(
            lambda _: mart_jobs.update_marts(load.trip_table(spark, target), marts)
        )
    config = Schedule(progress, interval)
    await_all(
        watch_folder(
            spark, source, target, _geocoder(spark, gazetteer), config, subscribers
        )
    )


def monitor(spark, run_log, output, progress, interval=None):
    """Stream the run log, print each run status change, and maintain the status, timings and alerts tables."""
    events_df = stream_parquet(spark, run_log, LOAD_EVENT)
    config = Schedule(progress, interval)
    await_all(
        monitoring.RunStatus(spark, f"{output}/status").start(
            events_df, config.part("status"), [_print]
        ),
        monitoring.ChunkTimings(spark, f"{output}/timings").start(
            events_df, config.part("timings")
        ),
        monitoring.Alerts(spark, f"{output}/alerts").start(
            events_df, config.part("alerts")
        ),
    )


def summarise(spark, landed, output, progress, interval=None):
    """Follow landing rows, and keep weekly counts, closed weeks and each region's latest datasource stored."""
    landed_df = stream_parquet(spark, landed, LANDED_TRIP)
    config = Schedule(progress, interval)
    closed_weeks = summaries.ClosingWeeklyCounts(
        spark, f"{output}/closed_weeks", f"{output}/late_rows"
    )
    await_all(
        summaries.WeeklyCounts(spark, f"{output}/weekly_counts").start(
            landed_df, config.part("weekly_counts")
        ),
        summaries.LatestDatasources(spark, f"{output}/latest").start(
            landed_df, config.part("latest")
        ),
        *closed_weeks.start(landed_df, config.part("closed_weeks")),
    )


def land_uploads(spark, uploads, output):
    """Write uploads as CSV files, for example to a watched directory."""
    return {"files": upload_source.land_uploads(spark.read.parquet(uploads), output)}


def load_strict(spark, uploads, target, gazetteer, output):
    """Load or reject each upload in full, and write the result for each upload."""
    load.load_uploads_strictly(
        spark.read.parquet(uploads), target, _geocoder(spark, gazetteer)
    ).write.parquet(output)


def load_new(spark, uploads, target, gazetteer, output):
    """Load uploads, skipping those with duplicate content, and write the result for each upload."""
    load.load_new_uploads(
        spark.read.parquet(uploads), target, _geocoder(spark, gazetteer)
    ).write.parquet(output)


def load_layered(spark, uploads, raw, target, quarantine, gazetteer, batch=None):
    """Store all uploaded records in the raw table, enrich the valid ones and quarantine the rest."""
    job = LayeredLoad(spark, raw, target, quarantine)
    return job.run(spark.read.parquet(uploads), _geocoder(spark, gazetteer), batch)


def load_landed(spark, landed, target, gazetteer):
    """Load landed rows exactly once, resuming where the previous run stopped."""
    job = load.ResumableLoad(spark, target, _geocoder(spark, gazetteer))
    return {"rows_written": job.run(spark.read.parquet(landed))}


def validate(spark, landed, clean, quarantine, batch=None):
    """Validate landed rows and route them to the clean or quarantine table."""
    return Gate(spark, clean, quarantine).route(spark.read.parquet(landed), batch)


def merge(spark, landed, target, gazetteer, output):
    """Insert landed trips that are not yet in the trip table, and write the merge result for each row."""
    history = upkeep.history_table(spark, target)
    geocoder = _geocoder(spark, gazetteer)
    upkeep.merge_new_trips(spark.read.parquet(landed), history, geocoder).write.parquet(
        output
    )


def repair(spark, target, gazetteer):
    """Backfill missing enrichment and re-geocode the trip table with a gazetteer."""
    changed_df = upkeep.repair_enrichment(
        upkeep.history_table(spark, target), _geocoder(spark, gazetteer)
    )
    return {"rows_changed": changed_df.count()}


def compact(spark, trips, output):
    """Deduplicate trips and write them to a new table partitioned by week."""
    return upkeep.compact(upkeep.history_table(spark, trips).read_all_columns(), output)


def maintain(spark, source, landed, target, compacted, marts, gazetteer):
    """Load files, repair, compact, load landed rows and rebuild the marts, then print a summary for each week."""
    geocoder = _geocoder(spark, gazetteer)
    return maintenance.maintain(
        source, spark.read.parquet(landed), target, compacted, marts, geocoder
    )


def undo_load(spark, target, load_id, marts):
    """Roll back one landed load from the trip table and the marts."""
    return {"rows_removed": maintenance.undo_load(spark, target, load_id, marts)}


def load_named(spark, source, gazetteer, namespace=None, table=None):
    """Append CSV files to a trip table in the catalog, creating the table if it does not exist."""
    NamedTables(spark, namespace, table).load_files(source, _geocoder(spark, gazetteer))


def publish(spark, namespace=None, table=None):
    """Create the staging view and rebuild both marts in the trip table's catalog namespace."""
    tables = NamedTables(spark, namespace, table)
    tables.rebuild()
    return tables.describe()


def export(spark, trips, output):
    """Write the trips as CSV files in the upload format."""
    upkeep.export_trips(spark.read.parquet(trips), output)


def build_marts(spark, trips, marts):
    """Rebuild the staging view and both marts."""
    mart_jobs.build_marts(spark.read.parquet(trips), marts)
    return mart_jobs.describe_models(spark, marts)


def weekly_average(
    spark,
    trips,
    mode,
    region=None,
    city=None,
    country=None,
    lat_min=None,
    lat_max=None,
    lon_min=None,
    lon_max=None,
):
    """Print the average trips per day in each week for a region, city, country or bounding box."""
    bounds = {
        "lat_min": lat_min,
        "lat_max": lat_max,
        "lon_min": lon_min,
        "lon_max": lon_max,
    }
    return averages.weekly_average(
        spark.read.parquet(trips),
        mode,
        region=region,
        city=city,
        country=country,
        **bounds,
    )


def answer_requests(spark, requests, trips, output):
    """Process a table of weekly-average requests and write the responses as JSON records."""
    answers.write_answers(
        spark.read.parquet(requests), spark.read.parquet(trips), output
    )


def latest_datasource(spark, trips, k=2):
    """Print the datasource of the latest trip in each of the top k regions by trip count."""
    return datasources.get_latest_in_top_regions(spark.read.parquet(trips), k)


def regions(spark, trips, datasource):
    """Print the regions in which a datasource has appeared."""
    return datasources.get_datasource_regions(spark.read.parquet(trips), datasource)


def resample(spark, source, output, rows, seed=0, fresh_times=False):
    """Write the requested number of trips as CSV files, sampling each field from the input."""
    records_df = read_trip_files(spark, source)
    if fresh_times:
        records_df = records_df.withColumnRenamed("datetime", "departure_time")
    write_trip_files(resampling.Resampler(records_df).draw(rows, seed), output)


def resample_columns(spark, source, output, rows, seed=0, parquet=False):
    """Write the requested number of rows as CSV files, sampling every source column independently."""
    dialect = {name: CSV_OPTIONS[name] for name in ("header", "quote", "escape")}
    source_df = (
        spark.read.parquet(source)
        if parquet
        else spark.read.options(**dialect).csv(source, multiLine=True)
    )
    write_csv_files(
        resampling.resample_columns(source_df, rows, seed).drop("sample_no"), output
    )


def measure_load(spark, source, gazetteer, sizes, seed=0):
    """Resample the input to several sizes and print the load throughput for each."""
    return measure_loads(
        read_trip_files(spark, source), _geocoder(spark, gazetteer), sizes, seed
    )


def query(spark, name, data, output=None):
    """Run a built-in query over a data directory; without --output, show its first rows."""
    _write_or_show(all_queries()[name](spark, data), output)


def sql(spark, trips, statement, marts=None, output=None):
    """Run Spark SQL over the views trips and stg_trips and, with --marts, both marts."""
    spark.read.parquet(trips).drop("batch").createOrReplaceTempView("trips")
    mart_jobs.create_staging_view(spark.table("trips"))
    for mart_cls in mart_jobs.MARTS if marts else ():
        mart_cls(spark, marts).read().createOrReplaceTempView(mart_cls.NAME)
    _write_or_show(spark.sql(statement), output)


COMMANDS = (
    load_files,
    watch,
    monitor,
    summarise,
    land_uploads,
    load_strict,
    load_new,
    load_layered,
    load_landed,
    validate,
    merge,
    repair,
    compact,
    maintain,
    undo_load,
    load_named,
    publish,
    export,
    build_marts,
    weekly_average,
    answer_requests,
    latest_datasource,
    regions,
    resample,
    resample_columns,
    measure_load,
    query,
    sql,
)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _print(result: object) -> None:
    if isinstance(result, DataFrame):
        records = (row.asDict() for row in result.toLocalIterator())
    else:
        records = [asdict(result) if is_dataclass(result) else result]
    for record in records:
        print(json.dumps(record, default=str, ensure_ascii=False), flush=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripkit", description="Load, geocode and analyse trip records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            default = (
                os.environ.get(ENV_VARS[name], parameter.default)
                if name in ENV_VARS
                else parameter.default
            )
            option_kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                "--" + name.replace("_", "-"), **option_kwargs, **OPTIONS.get(name, {})
            )
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name}: {query_fn.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripkit").setLevel(logging.INFO)
    try:
        result = command(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))
    if result is not None:
        _print(result)
    return 0
