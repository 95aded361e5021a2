"""Test that queries that iterate, fit models or write output handle empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.queries import (
    archives,
    estimates,
    lookups,
    network,
    popularity,
    rankings,
    raw_files,
    serving,
    streams,
)

QUERIES = (
    archives.archives_to_route_table,
    raw_files.load_flight_table,
    raw_files.top_airports,
    raw_files.incremental_carrier_delays,
    rankings.carrier_ranking_history,
    serving.serve_best_trips,
    serving.refresh_serving_tables,
    serving.upsert_best_flights,
    serving.replace_external_rankings,
    lookups.lookup_best_flight,
    popularity.saved_counts_to_popularity_test,
    network.earliest_arrival,
    network.best_multi_leg_trips,
    network.airport_network_rank,
    estimates.approx_busiest_routes,
    estimates.adjusted_carrier_delay,
    estimates.predict_late_arrivals,
    streams.stream_ingest,
    streams.stream_requested_trips,
    streams.stream_backfilled_route_delays,
    streams.stream_peek,
)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
