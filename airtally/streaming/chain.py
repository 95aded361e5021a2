"""End-to-end streaming pipelines, one job for each of the four serving tables.

Three streams ingest, compute and load, each with its own checkpoint. They run concurrently
if ``pace`` sets a trigger interval, and sequentially otherwise. With a ``connector`` and its
``options``, the table is also synced to that external store.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import SparkSession

from airtally import files
from airtally.operators.delays import top_per_origin
from airtally.operators.ranking import TOP_K
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    OPTIONAL_FLIGHT_DETAILS,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TableSpec,
)
from airtally.sinks.external import NO_OPTIONS
from airtally.streaming import boards, updates
from airtally.streaming.ingest import stream_ingest
from airtally.streaming.loaders import stream_load_snapshots, stream_load_updates
from airtally.streaming.runner import AVAILABLE_NOW, Pace, RunningJob

Stage = Callable[..., RunningJob]


def stream_files_to_rankings(
    spark: SparkSession,
    raw: str,
    topic_folder: str,
    report: str,
    tables: str,
    checkpoint: str,
    k: int = TOP_K,
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Stream raw CSV files through both topics to the carrier ranking table for all origins."""
    compute = partial(
        boards.stream_top_carriers_per_origin, report=report, origins=(), k=k
    )
    load = partial(
        stream_load_snapshots, tables=tables, connector=connector, options=options
    )
    job = _start(
        spark, CARRIER_DEPARTURES, compute, load, raw, topic_folder, checkpoint, pace
    )
    return RunningJob(job.queries, lambda: top_per_origin(job.result(), "carrier", k))


def stream_files_to_destination_rankings(
    spark: SparkSession,
    raw: str,
    topic_folder: str,
    report: str,
    tables: str,
    checkpoint: str,
    k: int = TOP_K,
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Stream raw CSV files through both topics to the destination ranking table for all origins."""
    compute = partial(
        boards.stream_top_destinations_per_origin, report=report, origins=(), k=k
    )
    load = partial(
        stream_load_snapshots, tables=tables, connector=connector, options=options
    )
    job = _start(
        spark, ROUTE_DEPARTURES, compute, load, raw, topic_folder, checkpoint, pace
    )
    return RunningJob(
        job.queries, lambda: top_per_origin(job.result(), "airport_to", k)
    )


def stream_files_to_route_delays(
    spark: SparkSession,
    raw: str,
    topic_folder: str,
    tables: str,
    checkpoint: str,
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Stream raw CSV files through both topics to the table of mean arrival delay per route."""
    compute = updates.stream_route_delay_updates
    load = partial(
        stream_load_updates, tables=tables, connector=connector, options=options
    )
    return _start(
        spark, ROUTE_ARRIVALS, compute, load, raw, topic_folder, checkpoint, pace
    )


def stream_files_to_best_flights(
    spark: SparkSession,
    raw: str,
    year: int,
    topic_folder: str,
    tables: str,
    checkpoint: str,
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Stream raw CSV files through both topics to the table of one year's best flights.

    Best flights with a missing carrier or flight number are loaded too.
    """
    compute = partial(updates.stream_best_flight_updates, year=year)
    load = partial(
        stream_load_updates,
        tables=tables,
        optional=OPTIONAL_FLIGHT_DETAILS,
        connector=connector,
        options=options,
    )
    return _start(
        spark, BEST_FLIGHTS, compute, load, raw, topic_folder, checkpoint, pace
    )


def _start(
    spark: SparkSession,
    spec: TableSpec,
    compute: Stage,
    load: Stage,
    raw: str,
    topic_folder: str,
    checkpoint: str,
    pace: Pace,
) -> RunningJob:
    flights_topic = files.join(topic_folder, "flights")
    results_topic = files.join(topic_folder, spec.name)
    stages = {
        "ingest": partial(stream_ingest, raw=raw, topic=flights_topic),
        "rank": partial(compute, source=flights_topic, results=results_topic),
        "load": partial(load, table=spec.name, source=results_topic),
    }
    queries = []
    with ExitStack() as on_failure:
        for name, start_stage in stages.items():
            stage = start_stage(
                spark, checkpoint=files.join(checkpoint, name), pace=pace
            )
            on_failure.callback(stage.stop)
            queries.extend(stage.queries)
            if not pace.every:
                stage.wait()
        on_failure.pop_all()
    return RunningJob(queries, stage.result)
