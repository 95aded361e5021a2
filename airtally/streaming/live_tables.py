"""Streaming jobs that maintain large result tables by upserting only each batch's changed rows.

Batches contain cumulative totals rather than deltas, so retrying a failed write is idempotent.
"""

from collections.abc import Collection
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.delays import mean_delay
from airtally.functions.schedule import isin_dates, utc_date
from airtally.operators import traffic
from airtally.operators.best_flights import best_flights
from airtally.operators.delays import ROUTE, ROUTE_ARRIVAL
from airtally.operators.ranking import TOP_K
from airtally.operators.trips import requested_trips, find_affected_requests
from airtally.plans.trips import (
    collect_distinct_dates,
    filter_by_dates,
    write_partitioned_by_month,
)
from airtally.schema import BEST_FLIGHTS, ROUTE_ARRIVALS, TRIP_REQUEST_FIELDS, TableSpec
from airtally.session import cached, allocate_run_folders
from airtally.sinks.tables import KeyedTable
from airtally.sources.tables import read_flights, read_table
from airtally.streaming.runner import AVAILABLE_NOW, Pace, RunningJob, start_stream
from airtally.streaming.subscriptions import read_flight_stream
from airtally.watchlists import STOPOVER_DAYS

DAILY_DEPARTURES = TableSpec(
    "airport_day_departure",
    keys={"airport": "string", "flight_date": "date"},
    values={
        "departures": "bigint",
        "measured": "bigint",
        "mean_delay": "double",
        "max_delay": "double",
    },
)
ROUTE_HISTORY = TableSpec(
    "route_arrival_history",
    ROUTE_ARRIVALS.keys,
    {"flights": "bigint", "ticks": "double"},
)
LIVE_ROUTES = TableSpec(
    "route_arrival_live",
    ROUTE_ARRIVALS.keys,
    {"flights": "bigint", "arr_delay": "double"},
)
DAILY_TRAFFIC = TableSpec(
    "airport_day_traffic", {"day": "date", "airport": "string"}, {"movements": "bigint"}
)
WINDOW_RANKINGS = TableSpec(
    "airport_window_ranking",
    keys={"window_start": "date", "rank": "int"},
    values={"airport": "string", "movements": "bigint"},
)
LIVE_BEST_FLIGHTS = TableSpec(
    "best_flights_live", BEST_FLIGHTS.keys, BEST_FLIGHTS.values
)
TRIP_ANSWERS = TableSpec(
    "trip_answers",
    keys={"request_id": "bigint"},
    values={
        "first_carrier": "string",
        "first_flight_num": "string",
        "first_time": "string",
        "first_delay": "double",
        "second_carrier": "string",
        "second_flight_num": "string",
        "second_time": "string",
        "second_delay": "double",
        "total_delay": "double",
    },
)


def stream_daily_airport_delays(
    spark: SparkSession,
    source: str,
    tables: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain daily departure statistics per airport, updating past days when late data arrives."""
    daily_stats_df = (
        read_flight_stream(spark, source, pace)
        .where(F.col("flight_date").isNotNull())
        .groupBy(F.col("origin").alias("airport"), "flight_date")
        .agg(
            F.count("*").alias("departures"),
            F.count("dep_delay").alias("measured"),
            mean_delay(F.col("dep_delay")).alias("mean_delay"),
            F.max("dep_delay").alias("max_delay"),
        )
    )
    departures_table = KeyedTable(spark, tables, DAILY_DEPARTURES)
    query = start_stream(
        daily_stats_df,
        "update",
        lambda batch_df, _: departures_table.upsert(batch_df),
        checkpoint,
        pace,
    )
    return RunningJob([query], departures_table.read)


def stream_backfilled_route_delays(
    spark: SparkSession,
    flights: str,
    source: str,
    tables: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the mean arrival delay per route, backfilled from the stored flight history.

    The history is read on the first run only. Its totals are stored separately from the streaming
    totals and added to them for each changed route, so a restart cannot double-count either.
    """
    history_table = KeyedTable(spark, tables, ROUTE_HISTORY)
    history_table.seed(ROUTE_ARRIVAL.totals(read_flights(spark, flights)))
    history_df = history_table.read()
    live_table = KeyedTable(spark, tables, LIVE_ROUTES)
    live_table.seed(ROUTE_ARRIVAL.means_of_totals(history_df, scale=None))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = history_df.join(batch_df, list(ROUTE), "right")
        total_cols = (
            (batch_df[col_name] + F.coalesce(history_df[col_name], F.lit(0))).alias(
                col_name
            )
            for col_name in ROUTE_HISTORY.values
        )
        live_table.upsert(
            ROUTE_ARRIVAL.means_of_totals(
                joined_df.select(*ROUTE, *total_cols), scale=None
            )
        )

    totals_df = ROUTE_ARRIVAL.totals(read_flight_stream(spark, source, pace))
    return RunningJob(
        [start_stream(totals_df, "update", process_batch, checkpoint, pace)],
        live_table.read,
    )


def stream_sliding_airport_traffic(
    spark: SparkSession,
    source: str,
    tables: str,
    checkpoint: str,
    days: int = 7,
    k: int = TOP_K,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Rank the busiest airports over a sliding window of ``days``, based on ``sent_at`` in UTC.

    State holds one count per airport and day, so each message is counted once rather than once per
    window. Only windows that contain a changed day are re-ranked.
    """
    daily_table = KeyedTable(spark, tables, DAILY_TRAFFIC)
    rankings_table = KeyedTable(spark, tables, WINDOW_RANKINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = daily_table.upsert(batch_df)
        if changed_df is None:
            return
        window_starts = _shift_dates(
            collect_distinct_dates(changed_df, "day"), range(1 - days, 1)
        )
        daily_counts_df = daily_table.read().where(
            isin_dates("day", _shift_dates(window_starts, range(days)))
        )
        affected_windows_df = traffic.with_sliding_windows(daily_counts_df, days).where(
            isin_dates("window_start", window_starts)
        )
        rankings_table.upsert(traffic.top_airports_per_window(affected_windows_df, k))

    flights_df = read_flight_stream(spark, source, pace).withColumn(
        "day", utc_date(F.col("sent_at"))
    )
    counts_df = traffic.airport_traffic(flights_df, by=["day"])
    return RunningJob(
        [start_stream(counts_df, "update", process_batch, checkpoint, pace)],
        rankings_table.read,
    )


def stream_requested_trips(
    spark: SparkSession,
    source: str,
    requests: str,
    tables: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the best trip (morning leg, then afternoon leg) per request as flights stream in.

    The best flight is stored for every leg, so requests added since the last run are answered at
    startup without replaying the topic. After that, each batch reads only the requests and best
    flights for the affected dates.
    """
    requests_df = read_table(spark, requests, TRIP_REQUEST_FIELDS)
    best_flights_table = KeyedTable(spark, tables, LIVE_BEST_FLIGHTS)
    answers_table = KeyedTable(spark, tables, TRIP_ANSWERS)

    @cache
    def get_partitioned_requests() -> DataFrame:
        return write_partitioned_by_month(
            requests_df, "start_date", allocate_run_folders(spark, "asked")["asked"]
        )

    def upsert_answers(
        pending_requests_df: DataFrame, stored_flights_df: DataFrame
    ) -> None:
        answers_table.upsert(
            requested_trips(stored_flights_df, pending_requests_df, ["am_pm"])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = best_flights_table.upsert(batch_df)
        if changed_df is None:
            return
        if not answers_table.exists():
            upsert_answers(requests_df, best_flights_table.read())
            return
        start_dates = _shift_dates(
            collect_distinct_dates(changed_df, "given_date"), (0, -STOPOVER_DAYS)
        )
        candidate_requests_df = filter_by_dates(
            get_partitioned_requests(), "start_date", start_dates
        )
        leg_date_filter = isin_dates(
            "given_date", _shift_dates(start_dates, (0, STOPOVER_DAYS))
        )
        with cached(
            find_affected_requests(changed_df, candidate_requests_df)
        ) as affected_requests_df:
            upsert_answers(
                affected_requests_df, best_flights_table.read().where(leg_date_filter)
            )

    if best_flights_table.exists():
        upsert_answers(
            requests_df.join(answers_table.read(), "request_id", "left_anti"),
            best_flights_table.read(),
        )
    best_flights_df = best_flights(read_flight_stream(spark, source, pace))
    return RunningJob(
        [start_stream(best_flights_df, "update", process_batch, checkpoint, pace)],
        answers_table.read,
    )


def _shift_dates(days: Collection[date], offsets: Collection[int]) -> list[date]:
    """Shift each date by each day offset, dropping duplicates and out-of-range dates."""
    shifted_ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in shifted_ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
