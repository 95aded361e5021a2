"""Test the core operators against hand-computed results for ten sample flights."""

from datetime import date

import pytest

from airtally.operators import best_flights, delays, messages, traffic, trips
from airtally.operators.flights import filter_legs
from airtally.schema import (
    BEST_FLIGHTS,
    FLIGHT_FIELDS,
    LEG_REQUEST_FIELDS,
    TRIP_REQUEST_FIELDS,
)
from airtally.sources.tables import create_literal_df
from airtally.sources.topics import open_topic
from airtally.watchlists import Route, Trip
from tests.builders import SAMPLE_FLIGHTS, Flight, make_flights_df
from tests.support import collect_sorted_rows

TRIP = Trip("CMI", "ORD", "LAX", date(2008, 3, 4))


@pytest.fixture(scope="module")
def flights(spark):
    return make_flights_df(spark, SAMPLE_FLIGHTS)


@pytest.fixture(scope="module")
def catalogue(flights):
    return best_flights.best_flights(flights)


def test_top_airports_counts_null_delay_flights_and_breaks_ties_by_code_descending(
    flights,
):
    top_df = traffic.top_airports(traffic.airport_traffic(flights))
    assert collect_sorted_rows(top_df) == [
        (1, "ORD", 9),
        (2, "LAX", 6),
        (3, "CMI", 3),
        (4, "BOS", 1),
        (5, "ATL", 1),
    ]


def test_tied_airports_share_rank_unless_ties_are_dropped(flights):
    counts_df = traffic.airport_traffic(flights)
    assert collect_sorted_rows(traffic.rank_airports(counts_df))[3:] == [
        (4, "ATL", 1),
        (4, "BOS", 1),
    ]
    assert collect_sorted_rows(traffic.rank_airports(counts_df, keep_ties=False))[
        3:
    ] == [(4, "ATL", 1)]


def test_top_carriers_ignores_null_delays(flights):
    top_df = delays.top_carriers(delays.CARRIER_ARRIVAL.means(flights), k=3)
    assert collect_sorted_rows(top_df) == [
        (1, "UA", 3, -21.67),
        (2, "AA", 2, -19.0),
        (3, "MQ", 2, -17.0),
    ]


def test_rounding_before_ranking_can_change_order(spark):
    near_tie_df = make_flights_df(
        spark, [Flight(carrier="A", arr_delay=0.004), Flight(carrier="B")]
    )
    for scale, expected_carrier in ((2, "A"), (None, "B")):
        top_df = delays.top_carriers(
            delays.CARRIER_ARRIVAL.means(near_tie_df, scale), k=1
        )
        assert collect_sorted_rows(top_df, "carrier") == [(expected_carrier,)]


def test_departure_delays_include_diverted_flights(flights):
    top_df = delays.top_for_origins(
        delays.ORIGIN_CARRIER_DEPARTURE.means(flights), [" ORD "], "carrier"
    )
    assert collect_sorted_rows(top_df, "rank", "carrier", "dep_delay") == [
        (1, "AA", 10.0),
        (2, "UA", 12.0),
    ]


def test_routes_are_directed_with_separate_departure_and_arrival_counts(flights):
    routes = [Route(" ORD", "LAX "), Route("ATL", "BOS")]
    departures_df = delays.lookup_routes(delays.ROUTE_DEPARTURE.means(flights), routes)
    arrivals_df = delays.lookup_routes(delays.ROUTE_ARRIVAL.means(flights), routes)
    assert collect_sorted_rows(departures_df) == [("ORD", "LAX", 4, 11.5)]
    assert collect_sorted_rows(arrivals_df) == [("ORD", "LAX", 3, -16.33)]


def test_empty_watchlist_returns_no_rows(flights):
    assert delays.lookup_routes(delays.ROUTE_ARRIVAL.means(flights), []).isEmpty()


def test_best_flights_treats_noon_and_midnight_as_pm_and_breaks_ties_by_carrier(
    catalogue,
):
    assert collect_sorted_rows(
        catalogue, "airport_from", "am_or_pm", "flight_num", "departure_time"
    ) == [
        ("BOS", "AM", "31", "06:30"),
        ("CMI", "AM", "88", "11:59"),
        ("CMI", "PM", "405", "12:00"),
        ("LAX", "AM", "11", "08:00"),
        ("ORD", "AM", "10", "06:00"),
        ("ORD", "PM", "607", "19:50"),
    ]


def test_best_flight_lookups_by_slot_and_by_day(spark, catalogue):
    requests_df = create_literal_df(
        spark, [(1, *TRIP.legs()[0])] * 2, LEG_REQUEST_FIELDS
    )
    assert collect_sorted_rows(
        best_flights.best_flight_in_slot(catalogue, requests_df), "flight_num"
    ) == [("88",)]
    assert collect_sorted_rows(
        best_flights.best_flight_of_day(catalogue, requests_df), "flight_num"
    ) == [("405",)]


def test_filter_legs_keeps_flights_with_null_delays(flights):
    flight_nums = collect_sorted_rows(filter_legs(flights, TRIP.legs()), "flight_num")
    assert flight_nums == [("12",), ("401",), ("607",), ("609",), ("88",)]


def test_trip_rules_select_different_flights(spark, catalogue):
    requests_df = create_literal_df(spark, [(1, *TRIP)], TRIP_REQUEST_FIELDS)
    trips_df = trips.requested_trips(catalogue, requests_df)
    assert collect_sorted_rows(
        trips_df, "trip_rule", "first_flight_num", "second_flight_num", "total_delay"
    ) == [
        ("am_pm", "88", "607", -38.0),
        ("any", "405", "10", -50.0),
    ]


@pytest.mark.parametrize(("rule", "total_delay"), [("am_pm", -38.0), ("any", -50.0)])
def test_build_two_leg_trips_applies_trip_rule(catalogue, rule, total_delay):
    assert collect_sorted_rows(
        trips.build_two_leg_trips(catalogue, rule), "total_delay"
    ) == [(total_delay,)]


def test_build_two_leg_trips_requires_exact_gap_days(catalogue):
    assert collect_sorted_rows(trips.build_two_leg_trips(catalogue), *Trip._fields) == [
        TRIP
    ]
    assert trips.build_two_leg_trips(catalogue, gap_days=1).isEmpty()


def test_matched_leg_is_returned_when_other_leg_has_no_flight(catalogue):
    legs_df = trips.find_best_trip_legs(catalogue, [TRIP._replace(origin="JFK"), TRIP])
    assert collect_sorted_rows(legs_df, "trip_no", "leg_no", "flight_num") == [
        (1, 2, "10"),
        (2, 1, "405"),
        (2, 2, "10"),
    ]


def test_flights_round_trip_through_messages(flights):
    decoded_df = messages.decode_valid_flights(messages.encode_flights(flights))
    assert collect_sorted_rows(decoded_df, *FLIGHT_FIELDS) == collect_sorted_rows(
        flights
    )


def test_best_flights_round_trip_through_result_topic(spark, catalogue, tmp_path):
    topic = open_topic(spark, str(tmp_path), BEST_FLIGHTS.name)
    topic.publish(messages.encode_results(catalogue, BEST_FLIGHTS), "winners")
    decoded_df = messages.decode_results(topic.read(), BEST_FLIGHTS)
    assert collect_sorted_rows(decoded_df, *BEST_FLIGHTS.fields) == collect_sorted_rows(
        catalogue
    )
