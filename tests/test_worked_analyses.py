"""Test analyses on synthetic flights against hand-computed results, ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from airtally.operators import punctuality
from airtally.queries import audits, estimates, popularity, rankings, raw_files, trips
from airtally.schema import (
    FLIGHT_FIELDS,
    LINE_FIELDS,
    ROUTE_ARRIVALS,
    TRIP_REQUEST_FIELDS,
)
from airtally.sources.tables import create_literal_df
from tests.builders import HEADER_LINE, Flight, make_flights_df
from tests.support import collect_sorted_rows

NAN = math.nan
TUESDAY = date(2008, 3, 4)
THURSDAY = date(2008, 3, 6)
INVALID_FLIGHT = Flight("Newtown", dep_delay=-99.0, arr_delay=-99.0)
FIELDS = {
    "flights": FLIGHT_FIELDS,
    "ontime_lines": LINE_FIELDS,
    "served_routes": ROUTE_ARRIVALS.fields,
    "trip_requests": TRIP_REQUEST_FIELDS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to a data directory and runs a query on it."""

    def run_query(query, *columns: str, **tables) -> list[tuple]:
        for table_name, rows in tables.items():
            df = create_literal_df(spark, rows, FIELDS[table_name])
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return collect_sorted_rows(query(spark, str(tmp_path)), *columns)

    return run_query


def make_flights_with_arrival_delays(
    *delays: float | None, **overrides
) -> list[Flight]:
    return [Flight(arr_delay=delay, **overrides) for delay in delays]


def test_reliability_counts_15_minutes_as_late_and_separates_cancelled_from_diverted(
    run,
):
    flights = [
        *make_flights_with_arrival_delays(14.0, 15.0, None),
        *make_flights_with_arrival_delays(NAN, dep_delay=NAN),
        *make_flights_with_arrival_delays(None, dep_delay=None, carrier="C2"),
        *make_flights_with_arrival_delays(0.0, carrier=None),
        INVALID_FLIGHT,
    ]
    assert run(rankings.carrier_reliability, flights=flights) == [
        ("C1", 4, 1, 1, 0.25, 14.5),
        ("C2", 1, 1, 0, 0.0, None),
    ]


def test_destination_ranking_shrinks_small_samples_toward_prior_and_breaks_ties_by_code(
    spark,
):
    delays = {
        "LUC": [-6.0],
        "PRO": [-3.0] * 6,
        "TI2": [12.0],
        "TI1": [12.0],
        "NUL": [None],
    }
    flights = [
        Flight(dest=dest, dep_delay=delay) for dest in delays for delay in delays[dest]
    ]
    ranked_df = punctuality.rank_reliable_destinations(
        make_flights_df(spark, flights), 3, prior_flights=2
    )
    assert collect_sorted_rows(
        ranked_df, "rank", "airport_to", "flights", "dep_delay", "expected_delay"
    ) == [
        (1, "PRO", 6, -3.0, -2.25),
        (2, "LUC", 1, -6.0, -2.0),
        (3, "TI1", 1, 12.0, 4.0),
    ]


def test_each_unanswered_request_is_reported_once_with_reason(run):
    flights = [
        Flight("AAA", "BBB", TUESDAY, sched_dep_time="2300"),
        Flight("BBB", "CCC", THURSDAY),
        Flight("BBB", "DDD", date(2008, 3, 5)),
        Flight("EEE", "BBB", TUESDAY, arr_delay=None),
    ]
    requests = [
        (1, "AAA", "BBB", "CCC", TUESDAY),
        *[(2, "AAA", "BBB", "DDD", TUESDAY)] * 2,
        (3, "EEE", "BBB", "CCC", TUESDAY),
        (4, "AAA", "bbb", "CCC", TUESDAY),
        (5, "AAA", None, "CCC", TUESDAY),
        (6, "AAA", "BBB", "CCC", None),
        (7, "AAA ", "BBB", "CCC", TUESDAY),
    ]
    assert run(
        trips.unanswered_trip_requests, flights=flights, trip_requests=requests
    ) == [
        (2, "no_second_leg"),
        (3, "no_first_leg"),
        (4, "no_legs"),
        *((request_id, "incomplete") for request_id in (5, 6, 7)),
    ]


def test_scorecard_breaks_rounded_ties_by_code_and_leaves_missing_values_null(run):
    flights = [
        Flight("AAA", "BBB", carrier="B", dep_delay=1.004, arr_delay=-0.005),
        Flight("AAA", "CCC", carrier="a", dep_delay=1.001, arr_delay=NAN),
        Flight("AAA", "CCC", carrier="A", dep_delay=None, arr_delay=None),
        Flight("BBB", "BBB", carrier=None, dep_delay=7.0, arr_delay=None),
        INVALID_FLIGHT,
    ]
    assert run(rankings.airport_scorecard, flights=flights) == [
        ("AAA", 3, 0, 2, 1.0, None, "B", "BBB"),
        ("BBB", 1, 2, 1, 7.0, -0.01, None, "BBB"),
        ("CCC", 0, 2, 0, None, None, None, None),
    ]


def test_direction_gap_requires_distinct_airports_and_delays_in_both_directions(run):
    flights = [
        *make_flights_with_arrival_delays(1.0, 1.0, 2.0, 0.5, origin="aaa", dest="ZZZ"),
        *make_flights_with_arrival_delays(5.0, NAN, origin="ZZZ", dest="aaa"),
        *make_flights_with_arrival_delays(1.0, origin="AAA", dest="BBB"),
        *make_flights_with_arrival_delays(None, origin="BBB", dest="AAA"),
        *make_flights_with_arrival_delays(1.0, origin="CCC", dest="CCC"),
    ]
    rows = run(rankings.route_direction_gap, flights=flights)
    assert rows == [("ZZZ", "aaa", 1, 5.0, 4, 1.125, 3.875)]


def test_weekdays_split_at_noon_and_rank_by_rounded_means(run):
    sunday = date(2008, 3, 9)
    flights = [
        *make_flights_with_arrival_delays(
            2.004, flight_date=TUESDAY, sched_dep_time="1159"
        ),
        *make_flights_with_arrival_delays(
            10.0, flight_date=TUESDAY, sched_dep_time="1200"
        ),
        *make_flights_with_arrival_delays(
            2.001, None, flight_date=sunday, sched_dep_time="0000"
        ),
        *make_flights_with_arrival_delays(-50.0, sched_dep_time="705"),
        *make_flights_with_arrival_delays(-50.0, flight_date=None),
    ]
    assert run(rankings.weekday_slot_punctuality, flights=flights) == [
        ("ALL", 1, 7, 1, 2.0),
        ("ALL", 2, 2, 2, 6.0),
        ("AM", 1, 2, 1, 2.0),
        ("AM", 2, 7, 1, 2.0),
        ("PM", 1, 2, 1, 10.0),
    ]


def test_duplicate_audit_treats_null_nan_and_infinite_delays_as_equal(run):
    flights = [
        *make_flights_with_arrival_delays(
            None, NAN, math.inf, flight_num="7", sched_dep_time="TBA"
        ),
        *make_flights_with_arrival_delays(1.0, 1.0, 2.0, flight_num="8"),
        *make_flights_with_arrival_delays(1.0, flight_num="8", dep_time=None),
        *make_flights_with_arrival_delays(1.0, flight_num="008"),
        *make_flights_with_arrival_delays(1.0, 1.0, flight_num=None),
    ]
    rows = run(
        audits.duplicate_flight_audit,
        "flight_num",
        "reports",
        "versions",
        flights=flights,
    )
    assert rows == [("7", 3, 1), ("8", 4, 3)]


def test_served_routes_are_classified_as_current_stale_missing_or_orphaned(run):
    source_delays = {"CUR": 1.01, "STA": 1.01, "NUL": 0.0, "MIS": -2.675, "ORP": None}
    served_delays = {"CUR": 1.005, "STA": 1.004, "NUL": None, "ORP": 3.0, "mis": None}
    assert run(
        audits.audit_served_routes,
        flights=[
            Flight(dest=dest, arr_delay=delay) for dest, delay in source_delays.items()
        ],
        served_routes=[("AAA", *route) for route in served_delays.items()],
    ) == [
        ("AAA", "CUR", 1.005, 1.01, "current"),
        ("AAA", "MIS", None, -2.68, "missing"),
        ("AAA", "NUL", None, 0.0, "stale"),
        ("AAA", "ORP", 3.0, None, "orphan"),
        ("AAA", "STA", 1.004, 1.01, "stale"),
        ("AAA", "mis", None, None, "orphan"),
    ]


def test_best_stopover_excludes_endpoints_and_requires_am_then_pm_legs(run):
    def make_legs(
        stopover: str,
        first_delay: float,
        second_delay: float,
        dep_times=("1159", "1200"),
    ) -> list[Flight]:
        return [
            Flight(
                "AAA",
                stopover,
                TUESDAY,
                sched_dep_time=dep_times[0],
                arr_delay=first_delay,
            ),
            Flight(
                stopover,
                "ZZZ",
                THURSDAY,
                sched_dep_time=dep_times[1],
                arr_delay=second_delay,
            ),
        ]

    flights = [
        *make_legs("CCC", 1.0, 9.0)
        + make_legs("CCC", 9.0, 2.0)
        + make_legs("bbb", 0.0, 3.0)
        + make_legs("DDD", 4.0, 0.0),
        *make_legs("AAA", -9.0, -9.0) + make_legs("ZZZ", -9.0, -9.0),
        *make_legs("EEE", -9.0, -9.0, ("1200", "1200"))
        + make_legs("FFF", -9.0, -9.0, ("1159", "1159")),
        Flight("DDD", "AAA", THURSDAY, sched_dep_time="2400", arr_delay=1.0),
    ]
    requests = [
        *[(1, "AAA", None, "ZZZ", TUESDAY)] * 2,
        (2, "AAA", "CCC", "AAA", TUESDAY),
        (3, "AAA", "CCC", "ZZZ", THURSDAY),
        (4, "AAA", "CCC", None, TUESDAY),
    ]
    rows = run(trips.best_stopover, flights=flights, trip_requests=requests)
    assert rows == [(1, "CCC", 3.0, 3), (2, "DDD", 5.0, 1)]


def test_regression_requires_dep_delay_variance_and_r_squared_requires_arr_delay_variance(
    run,
):
    points = {
        "FIT": [
            (0.0, 0.0),
            (0.0, 2.0),
            (2.0, 2.0),
            (2.0, 4.0),
            (NAN, 9.0),
            (9.0, None),
        ],
        "FLAT": [(0.0, 5.0), (1.0, 5.0)],
        "UPRIGHT": [(3.0, 1.0), (3.0, 2.0)],
        None: [(0.0, 0.0), (1.0, 1.0)],
    }
    flights = [
        Flight(carrier=c, dep_delay=x, arr_delay=y)
        for c in points
        for x, y in points[c]
    ]
    assert run(estimates.arrival_delay_regression, flights=flights) == [
        pytest.approx(("FIT", 4, 1.0, 1.0, 0.5)),
        pytest.approx(("FLAT", 2, 5.0, 0.0, None)),
    ]


def test_ranking_history_skips_empty_months_and_tracks_previous_ranks_outside_top_ten(
    run,
):
    january = date(2008, 1, 1)
    march = date(2008, 3, 1)
    flights = [
        *(
            Flight(carrier=c, flight_date=date(2008, 1, 31), arr_delay=1.0)
            for c in "ABCDEFGHIJK"
        ),
        *make_flights_with_arrival_delays(-4.0, carrier="K", flight_date=march),
        *make_flights_with_arrival_delays(0.0, carrier="N", flight_date=march),
        *make_flights_with_arrival_delays(None, flight_date=date(2008, 2, 1)),
        *make_flights_with_arrival_delays(-99.0, carrier="J", flight_date=None),
    ]
    assert run(rankings.carrier_ranking_history, flights=flights) == [
        *(
            (january, rank, c, 1, 1.0, None)
            for rank, c in enumerate("ABCDEFGHIJ", start=1)
        ),
        (march, 1, "K", 2, -1.5, 11),
        (march, 2, "N", 1, 0.0, None),
        *(
            (march, rank, c, 1, 1.0, rank - 2)
            for rank, c in enumerate("ABCDEFGH", start=3)
        ),
    ]


def test_top_ten_carriers_per_route_are_ranked_by_rounded_mean_then_code(run):
    flights = [
        *(Flight(carrier=carrier, arr_delay=1.004) for carrier in "ABCDEFGHIJ"),
        *make_flights_with_arrival_delays(0.996, carrier="a"),
        *make_flights_with_arrival_delays(-9.0, carrier=None),
        *make_flights_with_arrival_delays(0.01, 0.02, NAN, origin="BBB", dest="AAA"),
    ]
    assert run(rankings.top_carriers_per_route, flights=flights) == [
        *(
            ("AAA", "BBB", rank, c, 1, 1.0)
            for rank, c in enumerate("ABCDEFGHIJ", start=1)
        ),
        ("BBB", "AAA", 1, "C1", 2, 0.02),
    ]


def test_raw_line_is_assigned_to_first_matching_category(run):
    incomplete_flight = Flight(
        flight_date="2008-02-30", sched_dep_time=None, dep_delay="NaN", arr_delay=" 5"
    )
    flights = [
        Flight(),
        incomplete_flight,
        Flight(sched_dep_time="705"),
        Flight(dest="BBB "),
    ]
    raw_lines = [
        "",
        Flight("Origin").raw_line(36),
        HEADER_LINE,
        *(f.raw_line(37) for f in flights),
    ]
    line_rows = [
        *((n, "a.csv", n, text) for n, text in enumerate(raw_lines, 1)),
        (9, "b.csv", 1, ""),
    ]
    assert run(raw_files.raw_file_quality, ontime_lines=line_rows) == [
        ("a.csv", 7, 2, 1, 1, 3, 1, 2, 1, 1),
        ("b.csv", 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_busiest_routes_require_at_least_one_thousandth_of_flights(run):
    counts = {"BIG": 1997, "TWO": 2, "two": 1, "Newtown": 500}
    flights = [
        Flight(dest=dest, arr_delay=None)
        for dest in counts
        for _ in range(counts[dest])
    ]
    rows = run(estimates.approx_busiest_routes, flights=flights)
    assert rows == [("AAA", "BIG", 1997, 2000), ("AAA", "TWO", 2, 2000)]


def test_fits_best_power_law_for_each_year_with_at_least_two_distinct_flight_counts(
    run,
):
    counts_by_year = {2006: [3, 3], 2007: [1, 2, 4], 2008: [1, 4, 5, 6], None: [1, 9]}
    flights = [
        Flight(dest=f"BB{route_index}", flight_date=year and date(year, 12, 31))
        for year in counts_by_year
        for route_index, flight_count in enumerate(counts_by_year[year])
        for _ in range(flight_count)
    ]
    slope = 3 / math.log(30 / 16)
    assert run(popularity.route_power_law_by_year, flights=flights) == [
        pytest.approx((2007, 3, 1, 3, 1 + 1 / math.log(2), 2 / 3 - 1 / math.e)),
        pytest.approx((2008, 4, 4, 3, 1 + slope, 2 / 3 - 0.8**slope)),
    ]
