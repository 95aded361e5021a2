"""Test sketches against exact results, and models against closed-form solutions and holdout data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.operators import models, sketches
from airtally.queries import estimates
from tests.builders import Flight, make_flights_df
from tests.support import collect_sorted_rows, read_valid_flights

CUTOFF = date(2008, 1, 1)


def create_single_route_flights(spark, count: int):
    """Create ``count`` flights with flight numbers and arrival delays from 1 to ``count``."""
    columns = {name: F.lit(value) for name, value in Flight()._asdict().items()}
    permuted_id = F.col("id") * 7919 % count + 1
    columns |= {
        "flight_num": permuted_id.cast("string"),
        "arr_delay": permuted_id.cast("double"),
    }
    return spark.range(0, count, numPartitions=16).withColumns(columns)


def is_completed(flight: Flight) -> bool:
    dep_time = flight.sched_dep_time or ""
    has_required_fields = None not in (
        flight.flight_date,
        flight.carrier,
        flight.arr_delay,
    )
    return (
        has_required_fields
        and len(dep_time) == 4
        and dep_time.isascii()
        and dep_time.isdigit()
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for flight in read_valid_flights(data_dir):
        if flight.arr_delay is not None:
            delays[flight[:2]].append(flight.arr_delay)
    actual = collect_sorted_rows(
        estimates.approx_route_delay_percentiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(v) for key, v in delays.items()
    }
    for origin, dest, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                value in sorted(delays[origin, dest])[max(min_rank, 1) - 1 : max_rank]
            )


def test_route_percentiles_are_accurate_across_partitions(spark):
    (row,) = sketches.route_delay_percentiles(
        create_single_route_flights(spark, 200_000)
    ).collect()
    assert (row.p50, row.p90, row.p99) == pytest.approx(
        (100_000, 180_000, 198_000), abs=200
    )


def test_service_counts_are_close_to_exact(spark, data_dir):
    services = defaultdict(list)
    for f in read_valid_flights(data_dir):
        if None not in (f.flight_date, f.carrier, f.flight_num):
            for period in (str(f.flight_date.year), "ALL"):
                services[f.origin, period].append((f.carrier, f.flight_num, f.dest))
    actual = collect_sorted_rows(estimates.approx_airport_services(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(v) for key, v in services.items()
    }
    distinct_counts = {key: len(set(values)) for key, values in services.items()}
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        distinct_counts, rel=0.02, abs=1
    )


def test_service_counts_are_within_tolerance_at_high_cardinality(spark):
    flights_df = create_single_route_flights(spark, 200_000)
    actual = collect_sorted_rows(
        sketches.count_airport_services(flights_df.union(flights_df)),
        "flights",
        "services",
    )
    assert actual == [(400_000, pytest.approx(200_000, rel=0.03))] * 2


def test_carrier_effects_match_penalized_least_squares_solution(spark, data_dir):
    flights = [
        f for f in read_valid_flights(data_dir) if None not in (f.carrier, f.dep_delay)
    ]
    carriers, carrier_indices = np.unique(
        [f.carrier for f in flights], return_inverse=True
    )
    origins, origin_indices = np.unique(
        [f.origin for f in flights], return_inverse=True
    )
    delays = np.array([f.dep_delay for f in flights])
    design = np.hstack(
        [np.eye(len(carriers))[carrier_indices], np.eye(len(origins))[origin_indices]]
    )
    penalty = np.diag([1.0] * len(carriers) + [0.0] * len(origins))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ delays)

    actual = collect_sorted_rows(estimates.adjusted_carrier_delay(spark, data_dir))
    assert [row[0] for row in actual] == list(carriers)
    for index, row in enumerate(actual):
        carrier_delays = delays[carrier_indices == index]
        assert row[1:] == pytest.approx(
            (len(carrier_delays), carrier_delays.mean(), effects[index]), abs=1e-6
        )


def test_carrier_effects_control_for_origin_delay(spark):
    flights = [Flight("AAA", carrier="C1", dep_delay=40.0)] * 9
    flights += [
        Flight("AAA", carrier="C2", dep_delay=40.0),
        Flight("BBB", carrier="C2"),
    ]
    actual = collect_sorted_rows(
        models.adjusted_carrier_delay(make_flights_df(spark, flights)),
        "raw_delay",
        "effect",
    )
    assert np.array(actual) == pytest.approx(np.array([(20, 0), (40, 0)]), abs=1e-9)


def test_carrier_effects_stay_exact_with_thousands_of_airports(spark):
    rng = np.random.default_rng(0)
    origin_indices = np.arange(15_000) // 3
    carrier_indices = rng.integers(6, size=15_000)
    delays = origin_indices % 40 + 3.0 * carrier_indices + rng.integers(-9, 10, 15_000)
    flights = [
        Flight(f"AA{chr(0x4E00 + origin)}", carrier=str(carrier), dep_delay=delay)
        for origin, carrier, delay in zip(
            origin_indices, carrier_indices, delays.tolist()
        )
    ]
    # Demean within each origin to remove the origin fixed effects.
    design = np.eye(6)[carrier_indices]
    design -= design.reshape(-1, 3, 6).mean(axis=1)[origin_indices]
    effects = np.linalg.solve(design.T @ design + np.eye(6), design.T @ delays)
    actual = collect_sorted_rows(
        models.adjusted_carrier_delay(make_flights_df(spark, flights)),
        "carrier",
        "effect",
    )
    assert [effect for _, effect in actual] == pytest.approx(effects, abs=1e-6)


def test_predictions_beat_base_rate_on_holdout_flights(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    flights = [
        flight for flight in read_valid_flights(data_dir) if is_completed(flight)
    ]
    base_rate = np.mean([f.arr_delay >= 15 for f in flights if f.flight_date < CUTOFF])
    labels = [f.arr_delay >= 15 for f in flights if f.flight_date >= CUTOFF]
    predictions_df = estimates.predict_late_arrivals(spark, data_dir)
    counts, late_counts, probabilities = np.array(
        collect_sorted_rows(predictions_df, "flights", "late_flights", "probability")
    ).T
    assert (counts.sum(), late_counts.sum()) == (len(labels), sum(labels))

    def log_loss(p):
        return -(late_counts * np.log(p) + (counts - late_counts) * np.log(1 - p)).sum()

    assert log_loss(probabilities) < 0.98 * log_loss(base_rate)


def test_holdout_delays_do_not_leak_into_predictions(spark):
    training_flights = [
        Flight(flight_date=date(2007, 5, 1), arr_delay=delay)
        for delay in (0.0, 0.0, 15.0)
    ]

    def predict(delay: float, history: list[Flight]) -> list[tuple]:
        holdout_flights = [
            Flight(arr_delay=delay),
            Flight("NEW", carrier="??", arr_delay=delay),
        ]
        flights_df = make_flights_df(
            spark, [*history, *holdout_flights, Flight(carrier=None)]
        )
        return collect_sorted_rows(
            models.predict_late_arrivals(flights_df, CUTOFF), "origin", "probability"
        )

    assert predict(0.0, training_flights) == predict(500.0, training_flights)
    assert predict(500.0, []) == [("AAA", 0.5), ("NEW", 0.5)]
