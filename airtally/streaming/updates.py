"""Streaming aggregations over all routes that publish only the rows updated by each batch.

Messages contain a row's full value rather than a delta, so consumers can apply last-write-wins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.best_flights import best_flights
from airtally.operators.delays import ROUTE_ARRIVAL
from airtally.operators.messages import encode_results
from airtally.schema import BEST_FLIGHTS, ROUTE_ARRIVALS, TableSpec
from airtally.session import cached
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


def stream_route_delay_updates(
    spark: SparkSession,
    source: str,
    results: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Publish each route's running mean arrival delay whenever the route has new flights."""
    mean_delays_df = ROUTE_ARRIVAL.means(
        read_flight_stream(spark, source, pace), scale=None
    )
    return _publish_updates(mean_delays_df, ROUTE_ARRIVALS, results, checkpoint, pace)


def stream_best_flight_updates(
    spark: SparkSession,
    source: str,
    year: int,
    results: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Publish the current best flight per route, date and AM/PM period for the given year."""
    flights_df = read_flight_stream(spark, source, pace).where(
        F.year("flight_date") == year
    )
    return _publish_updates(
        best_flights(flights_df), BEST_FLIGHTS, results, checkpoint, pace
    )


def _publish_updates(
    aggregated_df: DataFrame, spec: TableSpec, results: str, checkpoint: str, pace: Pace
) -> RunningJob:
    topic = open_topic(aggregated_df.sparkSession, results, spec.name)
    topic.create()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select(*spec.fields)) as updates_df:
            topic.publish(
                encode_results(updates_df, spec), get_batch_label(batch_df, batch_id)
            )
            log_batch(updates_df, batch_id)

    return RunningJob(
        [start_stream(aggregated_df, "update", publish_batch, checkpoint, pace)],
        topic.read,
    )
