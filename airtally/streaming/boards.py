"""Streaming leaderboards that are small enough to rewrite in full after every micro-batch.

State covers every airport or carrier, not just the top k, so one that drops out can re-enter with
its full history. Each job updates ``report/table`` and a human-readable ``report/text``.
Jobs that take ``results`` also publish each new result there, as one snapshot on the topic
named after its serving table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally import files
from airtally.operators import delays, traffic
from airtally.operators.best_flights import best_flights
from airtally.operators.flights import filter_legs, filter_routes
from airtally.operators.messages import encode_results
from airtally.operators.ranking import TOP_K
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TableSpec,
)
from airtally.sinks import reports
from airtally.sinks.tables import SnapshotTable
from airtally.sources.topics import open_topic
from airtally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    get_batch_label,
    log_batch,
    start_stream,
)
from airtally.streaming.subscriptions import read_flight_stream
from airtally.versions import VersionedFolder
from airtally.watchlists import (
    WATCHED_ORIGINS,
    WATCHED_ROUTES,
    WATCHED_TRIPS,
    Route,
    Trip,
)

Publisher = Callable[[DataFrame, str], None]


def stream_top_airports(
    spark: SparkSession,
    source: str,
    report: str,
    checkpoint: str,
    k: int = TOP_K,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain a leaderboard of the busiest airports."""
    counts = traffic.airport_traffic(read_flight_stream(spark, source, pace))
    rank = partial(traffic.top_airports, k=k)
    return _start_leaderboard(
        counts, reports.airport_lines, report, checkpoint, pace, rank=rank
    )


def stream_top_carriers(
    spark: SparkSession,
    source: str,
    report: str,
    checkpoint: str,
    k: int = TOP_K,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain a leaderboard of the carriers with the lowest mean arrival delay."""
    means = delays.CARRIER_ARRIVAL.means(
        read_flight_stream(spark, source, pace), scale=None
    )
    rank = partial(delays.top_carriers, k=k)
    return _start_leaderboard(
        means, reports.carrier_lines, report, checkpoint, pace, rank=rank
    )


def stream_top_carriers_per_origin(
    spark: SparkSession,
    source: str,
    report: str,
    results: str,
    checkpoint: str,
    origins: Sequence[str] = WATCHED_ORIGINS,
    k: int = TOP_K,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain and publish the most punctual carriers at each of ``origins`` (all if empty)."""
    flights = read_flight_stream(spark, source, pace, origins)
    means = delays.ORIGIN_CARRIER_DEPARTURE.means(flights, scale=None)
    return _start_origin_leaderboard(
        means, CARRIER_DEPARTURES, k, report, results, checkpoint, pace
    )


def stream_top_destinations_per_origin(
    spark: SparkSession,
    source: str,
    report: str,
    results: str,
    checkpoint: str,
    origins: Sequence[str] = WATCHED_ORIGINS,
    k: int = TOP_K,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain and publish the most punctual routes from each of ``origins`` (all if empty)."""
    flights = read_flight_stream(spark, source, pace, origins)
    means = delays.ROUTE_DEPARTURE.means(flights, scale=None)
    return _start_origin_leaderboard(
        means, ROUTE_DEPARTURES, k, report, results, checkpoint, pace
    )


def stream_route_arrival_delay(
    spark: SparkSession,
    source: str,
    report: str,
    results: str,
    checkpoint: str,
    routes: Sequence[Route] = WATCHED_ROUTES,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain and publish the running mean arrival delay of the watched routes."""
    flights = read_flight_stream(spark, source, pace, [origin for origin, _ in routes])
    means = delays.ROUTE_ARRIVAL.means(filter_routes(flights, routes), scale=None).drop(
        "flights"
    )
    publish = _make_publisher(spark, results, ROUTE_ARRIVALS)
    return _start_leaderboard(
        means, reports.route_lines, report, checkpoint, pace, publish=publish
    )


def stream_best_flights(
    spark: SparkSession,
    source: str,
    report: str,
    results: str,
    checkpoint: str,
    trips: Sequence[Trip] = WATCHED_TRIPS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain and publish the current best flight for each leg of the watched trips."""
    legs = [leg for trip in trips for leg in trip.legs()]
    flights = read_flight_stream(spark, source, pace, [leg.origin for leg in legs])
    best_df = best_flights(filter_legs(flights, legs))
    publish = _make_publisher(spark, results, BEST_FLIGHTS)
    return _start_leaderboard(
        best_df, reports.best_flight_lines, report, checkpoint, pace, publish=publish
    )


def _make_publisher(spark: SparkSession, results: str, spec: TableSpec) -> Publisher:
    topic = open_topic(spark, results, spec.name)
    topic.create()
    return lambda snapshot_df, label: topic.publish(
        encode_results(snapshot_df, spec), label
    )


def _start_origin_leaderboard(
    means: DataFrame,
    spec: TableSpec,
    k: int,
    report: str,
    results: str,
    checkpoint: str,
    pace: Pace,
) -> RunningJob:
    _, ranked_column = spec.keys
    return _start_leaderboard(
        means.select(*spec.fields),
        partial(reports.per_origin_lines, ranked=ranked_column),
        report,
        checkpoint,
        pace,
        rank=partial(delays.top_per_origin, ranked=ranked_column, k=k),
        publish=_make_publisher(means.sparkSession, results, spec),
    )


def _start_leaderboard(
    aggregated_df: DataFrame,
    layout: reports.ReportFormatter,
    report: str,
    checkpoint: str,
    pace: Pace,
    rank: Callable[[DataFrame], DataFrame] = lambda df: df,
    publish: Publisher | None = None,
) -> RunningJob:
    """Start a complete-mode query. Streams do not support ranking, so ``rank`` runs per batch."""
    spark = aggregated_df.sparkSession
    table = SnapshotTable(
        spark, files.join(report, "table"), rank(aggregated_df).schema
    )
    text_folder = VersionedFolder(spark, files.join(report, "text"))

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        # A snapshot is bounded by the watch list or by k rows per airport, so it fits in one file
        # and its report is sorted without a shuffle.
        snapshot_df = table.replace(rank(batch_df).repartition(1))
        log_batch(batch_df.limit(0) if snapshot_df is None else snapshot_df, batch_id)
        if snapshot_df is None:
            return
        reports.write_report(snapshot_df.coalesce(1), layout, text_folder)
        if publish:
            publish(snapshot_df, get_batch_label(batch_df, batch_id))

    return RunningJob(
        [start_stream(aggregated_df, "complete", write_snapshot, checkpoint, pace)],
        table.read,
    )
