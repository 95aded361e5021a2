"""Test that every query with a SQL equivalent matches DuckDB, including on edge-case rows."""

import random
import shutil
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.queries import (
    archives,
    audits,
    estimates,
    loading,
    lookups,
    messages,
    network,
    popularity,
    rankings,
    raw_files,
    serving,
    streams,
    trips,
)
from airtally.sources import tables
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    archives.archive_manifest: archives.ARCHIVE_MANIFEST_SQL,
    raw_files.load_flight_table: raw_files.TYPED_FLIGHTS_SQL,
    raw_files.rejected_raw_lines: raw_files.REJECTED_LINES_SQL,
    raw_files.normalize_csv: raw_files.NORMALIZED_CSV_SQL,
    raw_files.raw_file_quality: raw_files.RAW_FILE_QUALITY_SQL,
    raw_files.top_airports: raw_files.TOP_AIRPORTS_SQL,
    raw_files.top_carriers: raw_files.TOP_CARRIERS_SQL,
    raw_files.origin_carrier_departure_delay: raw_files.ORIGIN_CARRIER_DEPARTURE_DELAY_SQL,
    raw_files.route_departure_delay: raw_files.ROUTE_DEPARTURE_DELAY_SQL,
    raw_files.route_arrival_delay: raw_files.ROUTE_ARRIVAL_DELAY_SQL,
    raw_files.best_flights_2008: raw_files.BEST_FLIGHTS_2008_SQL,
    raw_files.incremental_carrier_delays: raw_files.YEARLY_CARRIER_DELAYS_SQL,
    messages.publish_flight_messages: messages.FLIGHT_PAYLOADS_SQL,
    messages.decode_flight_messages: messages.DECODED_MESSAGES_SQL,
    rankings.rank_airports: rankings.AIRPORT_RANKS_SQL,
    rankings.top_airports_from_counts: rankings.TOP_AIRPORTS_FROM_COUNTS_SQL,
    rankings.top_carriers_per_origin: rankings.TOP_CARRIERS_PER_ORIGIN_SQL,
    rankings.top_destinations_per_origin: rankings.TOP_DESTINATIONS_PER_ORIGIN_SQL,
    rankings.dependable_destinations: rankings.DEPENDABLE_DESTINATIONS_SQL,
    rankings.carrier_reliability: rankings.CARRIER_RELIABILITY_SQL,
    rankings.top_carriers_per_route: rankings.TOP_CARRIERS_PER_ROUTE_SQL,
    rankings.carrier_ranking_history: rankings.CARRIER_RANKING_HISTORY_SQL,
    rankings.airport_scorecard: rankings.AIRPORT_SCORECARD_SQL,
    rankings.weekday_slot_punctuality: rankings.WEEKDAY_SLOT_PUNCTUALITY_SQL,
    rankings.route_direction_gap: rankings.ROUTE_DIRECTION_GAP_SQL,
    serving.serve_top_carriers_from: serving.TOP_CARRIERS_FROM_SQL,
    serving.serve_top_destinations_from: serving.TOP_DESTINATIONS_FROM_SQL,
    serving.serve_route_arrival_delay: serving.SERVED_ROUTE_DELAYS_SQL,
    serving.serve_best_trips: serving.BEST_TRIP_LEGS_SQL,
    serving.refresh_serving_tables: serving.DELAY_TABLES_SQL,
    serving.replace_external_rankings: serving.RANKING_CHANGES_SQL,
    lookups.top_carriers_from: lookups.SAVED_TOP_CARRIERS_SQL,
    lookups.top_destinations_from: lookups.SAVED_TOP_DESTINATIONS_SQL,
    lookups.lookup_saved_route_delay: lookups.SAVED_ROUTE_DELAYS_SQL,
    lookups.lookup_best_flight: lookups.SAVED_BEST_FLIGHT_ANSWERS_SQL,
    serving.upsert_best_flights: serving.MERGED_BEST_FLIGHTS_SQL,
    loading.load_saved_delays: loading.SAVED_DELAYS_SQL,
    loading.load_saved_best_flights: loading.SAVED_BEST_FLIGHTS_SQL,
    loading.bulk_load_delay_exports: loading.EXPORTED_DELAYS_SQL,
    loading.bulk_load_best_flight_exports: loading.EXPORTED_BEST_FLIGHTS_SQL,
    audits.duplicate_flight_audit: audits.DUPLICATE_FLIGHTS_SQL,
    audits.audit_served_routes: audits.SERVED_ROUTE_AUDIT_SQL,
    trips.lookup_route_delays: trips.REQUESTED_ROUTE_DELAYS_SQL,
    trips.best_flight_of_day: trips.BEST_FLIGHT_OF_DAY_SQL,
    trips.best_flight_in_slot: trips.BEST_FLIGHT_IN_SLOT_SQL,
    trips.select_requested_legs: trips.FLIGHTS_ON_REQUESTED_LEGS_SQL,
    trips.all_two_leg_trips: trips.ALL_TWO_LEG_TRIPS_SQL,
    trips.requested_two_leg_trips: trips.REQUESTED_TWO_LEG_TRIPS_SQL,
    trips.unanswered_trip_requests: trips.UNANSWERED_TRIP_REQUESTS_SQL,
    trips.best_stopover: trips.BEST_STOPOVER_SQL,
    network.fewest_legs: network.FEWEST_LEGS_SQL,
    network.best_multi_leg_trips: network.BEST_MULTI_LEG_TRIPS_SQL,
    popularity.popularity_ccdf: popularity.POPULARITY_CCDF_SQL,
    popularity.fit_power_law: popularity.AIRPORT_POWER_LAW_SQL,
    popularity.route_power_law_by_year: popularity.ROUTE_POWER_LAW_BY_YEAR_SQL,
    estimates.approx_busiest_routes: estimates.BUSIEST_ROUTES_SQL,
    estimates.arrival_delay_regression: estimates.ARRIVAL_DELAY_REGRESSION_SQL,
    streams.stream_ingest: streams.INGESTED_MESSAGES_SQL,
    streams.stream_top_airports: streams.TOP_AIRPORTS_SQL,
    streams.stream_top_carriers: streams.TOP_CARRIERS_SQL,
    streams.stream_top_carriers_per_origin: streams.TOP_CARRIERS_PER_ORIGIN_SQL,
    streams.stream_top_destinations_per_origin: streams.TOP_DESTINATIONS_PER_ORIGIN_SQL,
    streams.stream_route_arrival_delay: streams.WATCHED_ROUTE_DELAYS_SQL,
    streams.stream_best_flights: streams.WATCHED_BEST_FLIGHTS_SQL,
    streams.stream_load_carrier_rankings: streams.LATEST_CARRIER_RANKING_SQL,
    streams.stream_load_destination_rankings: streams.LATEST_DESTINATION_RANKING_SQL,
    streams.stream_load_route_delays: streams.UPDATED_ROUTE_DELAYS_SQL,
    streams.stream_load_best_flights: streams.UPDATED_BEST_FLIGHTS_SQL,
    streams.stream_backfilled_route_delays: streams.BACKFILLED_ROUTE_DELAYS_SQL,
    streams.stream_requested_trips: streams.REQUESTED_TRIPS_SQL,
    streams.stream_daily_airport_delays: streams.DAILY_AIRPORT_DELAYS_SQL,
    streams.stream_sliding_airport_traffic: streams.SLIDING_AIRPORT_TRAFFIC_SQL,
    streams.stream_word_count: streams.WORD_COUNT_SQL,
}

REQUEST_JOINS = (
    lookups.lookup_best_flight,
    trips.lookup_route_delays,
    trips.best_flight_of_day,
    trips.select_requested_legs,
    trips.requested_two_leg_trips,
    trips.unanswered_trip_requests,
    trips.best_stopover,
)

ORDER_SENSITIVE_STREAMS = (
    streams.stream_top_destinations_per_origin,
    streams.stream_load_destination_rankings,
    streams.stream_load_best_flights,
    streams.stream_requested_trips,
    streams.stream_sliding_airport_traffic,
)


@pytest.fixture(scope="module")
def shuffled_dir(data_dir, tmp_path_factory) -> str:
    """Copy the input tables, shuffling each topic and splitting it into three unequal files."""
    output_dir = tmp_path_factory.mktemp("shuffled")
    for path in Path(data_dir).glob("*.parquet"):
        if not path.stem.endswith("_messages"):
            shutil.copy(path, output_dir)
            continue
        messages = pq.read_table(path)
        indices = random.Random(0).sample(range(len(messages)), len(messages))
        (output_dir / path.name).mkdir()
        for start, end in pairwise(
            (0, len(indices) // 10, len(indices) // 2, len(indices))
        ):
            pq.write_table(
                messages.take(indices[start:end]),
                output_dir / path.name / f"{start}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", REQUEST_JOINS)
def test_request_join_matches_sql_without_broadcast(
    spark, data_dir, without_broadcast, query
):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", ORDER_SENSITIVE_STREAMS)
def test_stream_result_is_independent_of_message_order_and_batch_size(
    spark, data_dir, shuffled_dir, monkeypatch, query
):
    original_file_stream = tables.file_stream
    monkeypatch.setattr(
        tables, "file_stream", lambda spark, _: original_file_stream(spark, max_bytes=1)
    )
    assert_matches_sql(query(spark, shuffled_dir), SQL_BY_QUERY[query], data_dir)
