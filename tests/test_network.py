"""Test the graph algorithms against single-machine reference implementations."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from airtally.operators import network, pagerank
from airtally.queries import network as queries
from airtally.session import configured
from tests.builders import Flight, make_flights_df
from tests.support import collect_sorted_rows, read_valid_flights

NEW_YEAR = date(2008, 1, 1)


def compute_earliest_arrivals(flights: list[Flight]) -> list[tuple]:
    """Compute the earliest arrivals from each origin by scanning all flights in date order."""
    completed_flights = (
        f for f in flights if f.flight_date and f.arr_delay is not None
    )
    timetable = sorted({(f.flight_date, f.origin, f.dest) for f in completed_flights})
    arrivals = []
    for origin in {src for _, src, _ in timetable}:
        earliest_departure = {origin: NEW_YEAR}
        for flight_date, src, dst in timetable:
            if (
                dst not in earliest_departure
                and earliest_departure.get(src, date.max) <= flight_date
            ):
                earliest_departure[dst] = flight_date + timedelta(days=2)
                arrivals.append((origin, dst, flight_date))
    return sorted(arrivals)


def solve_pagerank(flights: list[Flight]) -> dict[str, float]:
    """Compute the stationary distribution of the full transition matrix by repeated squaring."""
    airports = sorted({code for flight in flights for code in flight[:2]})
    route_counts = Counter(flight[:2] for flight in flights)
    adjacency = np.array(
        [[route_counts[src, dst] for dst in airports] for src in airports], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(airports)
    return dict(zip(airports, np.linalg.matrix_power(transition_matrix, 512)[0]))


def make_flight_chain(length: int) -> list[Flight]:
    return [
        Flight(f"{n:03d}", f"{n + 1:03d}", NEW_YEAR + timedelta(days=2 * n))
        for n in range(length)
    ]


def test_earliest_arrival_matches_reference(spark, data_dir):
    expected = compute_earliest_arrivals(read_valid_flights(data_dir))
    assert collect_sorted_rows(queries.earliest_arrival(spark, data_dir)) == expected


def test_earliest_arrival_allows_extra_legs_and_enforces_minimum_layover(
    spark, without_broadcast
):
    flights = [
        *make_flight_chain(3),
        Flight("000", "003", date(2008, 6, 1)),
        Flight("001", "003", date(2008, 1, 2)),
        Flight("000", "003", date(2007, 12, 31)),
        Flight("000", "003", NEW_YEAR, arr_delay=None),
        Flight("003", "004", date(9999, 1, 1)),
    ]
    actual = collect_sorted_rows(
        network.earliest_arrival(make_flights_df(spark, flights), NEW_YEAR)
    )
    assert ("000", "003", date(2008, 1, 5)) in actual
    assert actual == compute_earliest_arrivals(flights)


def test_fewest_legs_has_no_depth_limit(spark):
    actual = collect_sorted_rows(
        network.fewest_legs(make_flights_df(spark, make_flight_chain(21)))
    )
    assert actual == [
        (f"{a:03d}", f"{b:03d}", b - a) for a in range(22) for b in range(a + 1, 22)
    ]


def test_best_multi_leg_trips_match_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = ["AAA", "BBB", "CCC", "DDD"]
    days = [NEW_YEAR + timedelta(days=n) for n in range(12)]
    flights = [
        Flight(codes[a], codes[b], days[day], arr_delay=int(tenths) / 10)
        for a, b, day, tenths in rng.integers(0, (4, 4, 12, 4), (90, 4))
    ]
    expected, trips = {}, [[flight] for flight in flights]
    for num_legs in range(1, 6):
        for trip in trips:
            key = (trip[0].origin, trip[0].flight_date, num_legs)
            candidate = (
                round(sum(flight.arr_delay for flight in trip), 1),
                trip[-1].dest,
            )
            expected[key] = min(candidate, expected.get(key, candidate))
        trips = [
            [*trip, flight]
            for trip in trips
            for flight in flights
            if flight.origin == trip[-1].dest
            and flight.flight_date == trip[-1].flight_date + timedelta(days=2)
        ]
    actual = collect_sorted_rows(
        network.best_multi_leg_trips(make_flights_df(spark, flights))
    )
    assert {row[:3]: row[3:] for row in actual} == expected


def test_pagerank_matches_reference(spark, data_dir):
    scores = dict(collect_sorted_rows(queries.airport_network_rank(spark, data_dir)))
    assert scores == pytest.approx(
        solve_pagerank(read_valid_flights(data_dir)), rel=1e-7
    )


@pytest.mark.parametrize(
    "flights",
    [
        pytest.param([Flight("AAA", "AAA")], id="one airport"),
        pytest.param(
            [Flight("AAA", "BBB"), Flight("BBB", "AAA")], id="already balanced"
        ),
        pytest.param(make_flight_chain(3), id="dead end"),
        pytest.param(
            [*make_flight_chain(40), Flight("040", "020")], id="long tail into a loop"
        ),
    ],
)
def test_pagerank_on_degenerate_graphs(spark, flights):
    scores = dict(
        collect_sorted_rows(
            pagerank.airport_network_rank(make_flights_df(spark, flights))
        )
    )
    assert scores == pytest.approx(solve_pagerank(flights), rel=1e-7)


def test_pagerank_across_multiple_partitions(spark, without_broadcast):
    flights = [*make_flight_chain(5), Flight("005", "002"), Flight("002", "002")]
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        scores = dict(
            collect_sorted_rows(
                pagerank.airport_network_rank(make_flights_df(spark, flights))
            )
        )
    assert scores == pytest.approx(solve_pagerank(flights), rel=1e-7)
