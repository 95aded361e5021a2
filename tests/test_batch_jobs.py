"""Integration tests that run batch jobs on files on disk and check their outputs."""

from datetime import date

import pytest

from airtally import files
from airtally.plans import (
    incremental,
    ingest,
    loading,
    lookups,
    popularity,
    serving,
    summaries,
    trips,
)
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    DELAY_TABLES,
    FLIGHT_FIELDS,
    LEG_REQUEST_FIELDS,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TRIP_REQUEST_FIELDS,
    RawLayout,
)
from airtally.session import configured
from airtally.sinks.tables import KeyedTable
from airtally.sources.lines import read_numbered_lines
from airtally.sources.tables import create_literal_df, read_flights
from airtally.versions import resolve_current_version
from airtally.watchlists import SERVED_TRIPS, Route
from tests.builders import (
    SAMPLE_FLIGHTS,
    Flight,
    make_flights_df,
    write_raw_file,
    write_text,
)
from tests.support import collect_sorted_rows, saved_lines


@pytest.fixture
def raw(tmp_path) -> str:
    write_raw_file(tmp_path / "raw/2008/ontime_2008_3.csv", SAMPLE_FLIGHTS[:-1])
    write_raw_file(tmp_path / "raw/2008/ontime_2007_12.csv", SAMPLE_FLIGHTS[-1:])
    # Synthetic, intentionally malformed lines.
    write_text(
        tmp_path / "raw/bad.csv",
        ["", Flight().raw_line(36), Flight("Newtown").raw_line()],
    )
    return str(tmp_path / "raw")


@pytest.fixture(scope="module")
def flights(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("table") / "flights")
    make_flights_df(spark, SAMPLE_FLIGHTS).write.parquet(path)
    return path


def read_parquet_output(spark, path: str):
    return spark.read.parquet(resolve_current_version(spark, path))


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    line_counts = {"a/1.txt": 300, "a/2.txt": 0, "b.txt": 170}
    for name, count in line_counts.items():
        write_text(tmp_path / name, map(str, range(count)))
    lines = [
        (name, n + 1, str(n))
        for name, count in line_counts.items()
        for n in range(count)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert actual == [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def test_every_raw_line_is_loaded_or_rejected(spark, raw, at):
    first, second = (
        collect_sorted_rows(ingest.load_flight_table(spark, raw, at("out")))
        for _ in range(2)
    )
    assert first == second
    assert collect_sorted_rows(
        read_flights(spark, at("out/flights"))
    ) == collect_sorted_rows(make_flights_df(spark, SAMPLE_FLIGHTS))
    assert collect_sorted_rows(read_flights(spark, at("out/flights"), [2007])) == [
        SAMPLE_FLIGHTS[-1]
    ]
    assert collect_sorted_rows(
        read_parquet_output(spark, at("out/rejected")),
        "file_name",
        "line_no",
        "reject_reason",
    ) == [
        ("2008/ontime_2007_12.csv", 1, "header"),
        ("2008/ontime_2008_3.csv", 1, "header"),
        ("bad.csv", 1, "short_line"),
        ("bad.csv", 2, "short_line"),
        ("bad.csv", 3, "bad_airport"),
    ]


def test_loads_raw_files_with_custom_layout(spark, tmp_path, at):
    layout = RawLayout({name: n for n, name in enumerate(FLIGHT_FIELDS)}, width=9)
    write_text(
        tmp_path / "raw/narrow.csv",
        (",".join(flight.texts()) for flight in SAMPLE_FLIGHTS),
    )
    loaded = ingest.load_flight_table(spark, at("raw"), at("out"), layout)
    assert collect_sorted_rows(loaded, *FLIGHT_FIELDS) == collect_sorted_rows(
        make_flights_df(spark, SAMPLE_FLIGHTS)
    )


def test_normalized_files_contain_all_records(spark, raw, at):
    records = [
        record
        for (record,) in collect_sorted_rows(
            ingest.normalize_csv(spark, raw, at("out")), "record"
        )
    ]
    assert len(records) == 15 and sorted(saved_lines(spark, at("out"))) == records


def test_top_airports_from_saved_counts_match_raw_input(spark, raw, at):
    summaries.top_airports(spark, raw, at("out"), k=4)
    summaries.top_airports_from_counts(spark, at("out/counts"), at("again"), k=4)
    top = ["ORD\t9", "LAX\t6", "CMI\t3", "BOS\t1"]
    assert saved_lines(spark, at("out/top")) == saved_lines(spark, at("again")) == top
    assert sorted(saved_lines(spark, at("out/counts"))) == sorted([*top, "ATL\t1"])


def test_carrier_means_and_ranking_are_saved(spark, raw, at):
    summaries.top_carriers(spark, raw, at("out"), k=2)
    assert saved_lines(spark, at("out/top")) == ["UA\t-21.67", "AA\t-19.0"]
    assert len(saved_lines(spark, at("out/means"))) == 4


def test_airport_ranking_writes_count_first(spark, flights, at):
    summaries.rank_airports(spark, flights, at("out"))
    assert saved_lines(spark, at("out")) == [
        "9\tORD",
        "6\tLAX",
        "3\tCMI",
        "1\tATL",
        "1\tBOS",
    ]


def test_popularity_analysis_writes_curves(spark, flights, at):
    (result,) = popularity.airport_popularity_test(spark, flights, at("out")).collect()
    assert collect_sorted_rows(read_parquet_output(spark, at("out/curves")))[0] == (
        result.xmin,
        1.0,
        1.0,
        1.0,
    )


def test_saved_means_load_into_serving_table(spark, raw, at):
    means = summaries.route_arrival_delay(spark, raw, at("means"))
    assert "ORD LAX\t-16.33" in saved_lines(spark, at("means"))
    for _ in range(2):
        table = loading.load_saved_results(
            spark, ROUTE_ARRIVALS.name, at("means"), at("tables")
        )
        assert collect_sorted_rows(table) == collect_sorted_rows(means)


def test_ranking_lookups_use_saved_means(spark, raw, at):
    summaries.origin_carrier_departure_delay(spark, raw, at("carriers"))
    lookups.top_carriers_from(spark, at("carriers"), ["CMI"], at("out"))
    assert saved_lines(spark, at("out")) == ["CMI MQ\t-3.5", "CMI AA\t3.0"]
    summaries.route_departure_delay(spark, raw, at("routes"))
    lookups.top_destinations_from(spark, at("routes"), ["ORD", "JFK"], at("out"))
    assert saved_lines(spark, at("out")) == ["ORD LAX\t11.5"]


def test_route_lookup_does_not_match_reverse_route(spark, tmp_path, at):
    write_text(
        tmp_path / "means/part.txt", ["ORD LAX\t1.5", "LAX ORD\t2.5", "BOS ATL\t3.5"]
    )
    routes = [Route("LAX", "ORD"), Route("ATL", "BOS")]
    lookups.lookup_route_delay(spark, at("means"), routes, at("out"))
    assert saved_lines(spark, at("out")) == ["LAX ORD\t2.5"]


def test_best_flight_tie_prefers_am_unless_pm_is_requested(spark, tmp_path, at):
    am_line = "A B 2008-03-04 AM\tZZ 1 09:00 -4.0"
    pm_line = "A B 2008-03-04 PM\tAA 2 19:00 -4.0"
    write_text(
        tmp_path / "best/part.txt",
        [pm_line, am_line, "B A 2008-03-04 AM\tAA 3 09:00 -9"],
    )
    lookup_args = (spark, at("best"), Route("A", "B"), date(2008, 3, 4), at("out"))
    lookups.lookup_best_flight(*lookup_args)
    assert saved_lines(spark, at("out")) == [am_line]
    lookups.lookup_best_flight(*lookup_args, halves=["PM"])
    assert saved_lines(spark, at("out")) == [pm_line]


def test_catalogue_round_trips_through_text_table_export_and_bulk_load(spark, raw, at):
    catalogue = summaries.best_flights_of_year(spark, raw, 2008, at("best"))
    assert "CMI ORD 2008-03-04 AM\tAA 88 11:59 -14.0" in saved_lines(spark, at("best"))
    assert catalogue.where("airport_from = 'BOS'").isEmpty()
    name = BEST_FLIGHTS.name
    loading.load_saved_results(spark, name, at("best"), at("tables"))
    serving.export_table(spark, name, at("tables"), at("export"))
    reloaded = loading.bulk_load_exports(
        spark, name, at("export"), at("copy"), at("rejected")
    )
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(catalogue)


def test_bulk_load_keeps_last_row_per_key_and_rejects_invalid_lines(
    spark, tmp_path, at
):
    write_text(
        tmp_path / "in/2.csv", ["not,loaded,0", "AAA,BBB,9", "AAA,BBB,1", "AAA,BBB,x"]
    )
    write_text(
        tmp_path / "in/1.csv", ["a,b,c", "AAA,BBB,5", "AAA,CCC,", ",BBB,1", "AAA"]
    )
    table = loading.bulk_load_exports(
        spark, ROUTE_ARRIVALS.name, at("in"), at("t"), at("rejected")
    )
    assert collect_sorted_rows(table) == [("AAA", "BBB", 1.0), ("AAA", "CCC", None)]
    assert collect_sorted_rows(
        read_parquet_output(spark, at("rejected")), "line_text", "reject_reason"
    ) == [
        (",BBB,1", "bad_airport"),
        ("AAA", "wrong_field_count"),
        ("AAA,BBB,x", "bad_arr_delay"),
    ]


def test_unknown_table_raises(spark, at):
    with pytest.raises(ValueError, match="unknown table"):
        loading.load_saved_results(spark, "routes", at("in"), at("tables"))


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (serving.serve_top_carriers_from, CARRIER_DEPARTURES),
        (serving.serve_top_destinations_from, ROUTE_DEPARTURES),
        (serving.serve_route_arrival_delay, ROUTE_ARRIVALS),
        (serving.serve_best_trips, BEST_FLIGHTS),
    ],
)
def test_serving_table_matches_job_results_after_each_run(
    spark, flights, at, job, spec
):
    for _ in range(2):
        results = collect_sorted_rows(
            job(spark, flights, at("saved"), at("tables")), *spec.fields
        )
        assert (
            results
            and collect_sorted_rows(KeyedTable(spark, at("tables"), spec).read())
            == results
        )


def test_repeated_upsert_is_idempotent_and_writes_no_new_version(spark, flights, at):
    first, second = (
        serving.upsert_best_flights(spark, flights, at("tables")) for _ in range(2)
    )
    assert collect_sorted_rows(first, "outcome") == [("inserted",)] * 6
    assert collect_sorted_rows(second, "outcome") == [("replaced",)] * 6
    assert collect_sorted_rows(first.drop("outcome")) == collect_sorted_rows(
        second.drop("outcome")
    )
    assert files.list_matching_names(
        spark, at(f"tables/{BEST_FLIGHTS.name}"), "v*"
    ) == ["v000001"]


def test_refresh_overwrites_tables_unless_result_is_empty(spark, flights, at):
    serving.refresh_serving_tables(spark, flights, at("tables"), at("exports"))
    make_flights_df(spark, [Flight(carrier=' a,"b', arr_delay=None)]).write.parquet(
        at("diverted")
    )
    refreshed = serving.refresh_serving_tables(
        spark, at("diverted"), at("tables"), at("exports")
    )
    row_counts = dict(collect_sorted_rows(refreshed.groupBy("dataset").count()))
    assert [row_counts[spec.name] for spec in DELAY_TABLES] == [1, 1, 4]
    exported = saved_lines(spark, at(f"exports/{CARRIER_DEPARTURES.name}"))
    assert exported == ["airport,carrier,dep_delay", 'AAA," a,""b",0.0']


def test_saved_catalogue_serves_trip_and_leg_requests(spark, flights, at):
    trip = SERVED_TRIPS[0]
    create_literal_df(spark, [(7, *trip)], TRIP_REQUEST_FIELDS).write.parquet(
        at("trips")
    )
    create_literal_df(spark, [(8, *trip.legs()[1])], LEG_REQUEST_FIELDS).write.parquet(
        at("legs")
    )
    trips.save_catalogue(spark, flights, at("catalogue"))
    trip_results = trips.answer_trip_requests(
        spark, at("catalogue"), at("trips"), at("planned")
    )
    leg_results = trips.answer_leg_requests(
        spark, at("catalogue"), at("legs"), at("found")
    )
    assert collect_sorted_rows(trip_results, "request_id", "total_delay") == [
        (7, -50.0),
        (7, -38.0),
    ]
    assert collect_sorted_rows(leg_results) == [(8, "AA", "607", "19:50", -24.0)]


def test_incremental_means_count_each_file_once(spark, tmp_path, at, monkeypatch):
    def update() -> list[tuple]:
        return collect_sorted_rows(
            incremental.update_carrier_delays(spark, at("raw"), at("tables"))
        )

    late_record = Flight(flight_date=date(2007, 1, 1), arr_delay=4.0)
    write_raw_file(tmp_path / "raw/b.csv", [Flight(arr_delay=1.0)] * 3 + [late_record])
    write_raw_file(tmp_path / "raw/nothing.csv", [])
    assert update() == [("C1", 2007, 1, 1, 4.0), ("C1", 2008, 3, 1, 1.0)]

    # Overwrite the already loaded files so that reprocessing them would change the result.
    write_raw_file(tmp_path / "raw/b.csv", [Flight(arr_delay=500.0)])
    write_raw_file(tmp_path / "raw/nothing.csv", [Flight(arr_delay=500.0)])
    write_raw_file(tmp_path / "raw/a.csv", [Flight(arr_delay=9.0), late_record])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "replace", lambda *_: 1 / 0)
        update()
    assert update() == update() == [("C1", 2007, 2, 2, 4.0), ("C1", 2008, 4, 2, 3.0)]
