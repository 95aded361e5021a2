"""Tests for lost, duplicated or stale data across jobs and reruns. All input is synthetic."""

import json
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from airtally.plans import incremental, ingest, lookups, popularity, serving, summaries
from airtally.schema import CARRIER_DEPARTURES, ROUTE_ARRIVALS
from airtally.session import configured, shared_folder
from airtally.sinks import text
from airtally.sinks.external import ExternalTable
from airtally.sources.lines import read_lines, read_numbered_lines
from airtally.sources.tables import create_literal_df
from airtally.streaming.ingest import stream_ingest
from airtally.task_files import TaskFileSystem
from airtally.watchlists import Route
from tests.builders import (
    SAMPLE_FLIGHTS,
    Flight,
    make_flights_df,
    write_raw_file,
    write_text,
)
from tests.support import collect_sorted_rows, saved_lines


@pytest.fixture
def table_of(spark, tmp_path_factory):
    """Provide a factory that writes flights to a new Parquet table and returns its path."""

    def write_table(*flights: Flight) -> str:
        path = str(tmp_path_factory.mktemp("table") / "flights")
        make_flights_df(spark, flights).write.parquet(path)
        return path

    return write_table


def test_numbered_lines_are_scanned_once_and_stable_when_splits_change(spark, tmp_path):
    write_text(tmp_path / "lines.txt", map(str, range(1, 20_001)))
    small_splits = {"spark.sql.files.openCostInBytes": "1"}
    with configured(
        spark, {**small_splits, "spark.sql.leafNodeDefaultParallelism": "4"}
    ):
        lines = read_numbered_lines(spark, str(tmp_path))
    write_text(tmp_path / "lines.txt", ["changed after the scan"])
    with configured(
        spark, {**small_splits, "spark.sql.leafNodeDefaultParallelism": "6"}
    ):
        assert collect_sorted_rows(lines) == [
            (n, "lines.txt", n, str(n)) for n in range(1, 20_001)
        ]


def test_batch_and_stream_ingest_clean_up_temporary_files(spark, at, monkeypatch):
    write_raw_file(Path(at("raw/1.csv")), [Flight()])
    # Use a unique subdirectory because other sessions may be writing to the shared folder.
    temp_dir = Path(shared_folder(spark).removeprefix("file:"), uuid.uuid4().hex)
    monkeypatch.setattr("airtally.session.shared_folder", lambda spark: str(temp_dir))
    assert ingest.load_flight_table(spark, at("raw"), at("out")).count() == 1
    assert stream_ingest(spark, at("raw"), at("topic"), at("state")).wait().count() == 1
    assert temp_dir.exists() and not list(temp_dir.rglob("*.parquet"))


def test_lines_split_on_lf_and_crlf_but_not_bare_cr(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"a\rb\r\nc\n\r\nd\r\r\ne")
    actual = collect_sorted_rows(
        read_numbered_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert actual == list(enumerate(["a\rb", "c", "", "d\r", "e"], start=1))


def test_codes_with_special_characters_remain_distinct(spark, tmp_path, at):
    carriers = ["A\x00", "A\r", "A%0000", "A\ufffd", "A\uffff"]
    write_raw_file(
        tmp_path / "raw/1.csv", (Flight(carrier=carrier) for carrier in carriers)
    )
    top = summaries.top_carriers(spark, at("raw"), at("out"))
    assert collect_sorted_rows(top, "carrier") == list(zip(carriers))


def test_normalization_preserves_file_names_and_line_order(
    spark, tmp_path, at, monkeypatch
):
    monkeypatch.setattr(text, "PIECE_LINES", 3)
    write_raw_file(
        tmp_path / "raw/a b+c%41=[1]/ontime_2008_3.csv", SAMPLE_FLIGHTS[:-1] * 4
    )
    write_raw_file(tmp_path / "raw/2008/ontime_2007_12.csv", SAMPLE_FLIGHTS[-1:])
    records = ingest.normalize_csv(spark, at("raw"), at("normal"))
    before, after = (read_numbered_lines(spark, at(name)) for name in ("raw", "normal"))
    assert collect_sorted_rows(after.drop("line_text")) == collect_sorted_rows(
        before.drop("line_text")
    )
    assert collect_sorted_rows(after, "line_id", "line_text") == collect_sorted_rows(
        records, "line_id", "record"
    )

    from_raw, from_normalized = (
        collect_sorted_rows(
            summaries.best_flights_of_year(spark, at(name), 2008, at("best"))
        )
        for name in ("raw", "normal")
    )
    assert from_raw == from_normalized and len(from_raw) == 5
    yearly = incremental.update_carrier_delays(
        spark, at("normal"), at("tables"), runs=2
    )
    assert ("FL", 2007, 1, 1, 9.0) in collect_sorted_rows(yearly) and (
        "MQ",
        2008,
        8,
        1,
        -17.0,
    ) in collect_sorted_rows(yearly)


def test_stream_ingest_requires_explicit_version_of_versioned_input(
    spark, tmp_path, at
):
    write_raw_file(tmp_path / "raw/1.csv", [Flight()])
    for _ in range(2):
        ingest.normalize_csv(spark, at("raw"), at("normal"))
    assert read_lines(spark, at("normal")).count() == 2
    with pytest.raises(ValueError, match="v000002"):
        stream_ingest(spark, at("normal"), at("topic"), at("state"))
    assert (
        stream_ingest(spark, at("normal/v000002"), at("topic"), at("state"))
        .wait()
        .count()
        == 1
    )


def test_publish_is_idempotent_per_table(spark, table_of, at, caplog):
    first = table_of(Flight("AAA"))
    second = table_of(Flight("CCC"))
    counts = [
        ingest.publish_flight_messages(spark, flights, at("topic")).count()
        for flights in (first, second, first)
    ]
    assert counts == [1, 2, 2] and caplog.text.count("nothing is appended") == 1


def test_rerun_serves_updated_ranking_for_requested_origins_only(spark, table_of, at):
    def serve(origins: list[str], *flights: Flight) -> list[tuple]:
        paths = table_of(*flights), at("means"), at("tables")
        return collect_sorted_rows(
            serving.serve_top_carriers_from(spark, *paths, origins, k=1)
        )

    unchanged = Flight("LAX", carrier="C2", dep_delay=9.0)
    serve(["CMI", "LAX"], Flight("CMI"), Flight("LAX"), unchanged)
    delayed = Flight("LAX", dep_delay=500.0)
    assert serve(["LAX"], Flight("CMI"), delayed, unchanged) == [("LAX", 1, "C2", 9.0)]


def test_best_flight_lookup_handles_null_carrier_and_flight_number(spark, tmp_path, at):
    unidentified = Flight(carrier=None, flight_num=None, arr_delay=-30.0)
    delayed = Flight(sched_dep_time="1900", arr_delay=90.0)
    write_raw_file(tmp_path / "raw/2008.csv", [unidentified, delayed])
    summaries.best_flights_of_year(spark, at("raw"), 2008, at("best"))
    lookups.lookup_best_flight(
        spark, at("best"), Route("AAA", "BBB"), date(2008, 3, 4), at("out")
    )
    assert saved_lines(spark, at("out")) == ["AAA BBB 2008-03-04 AM\t  09:00 -30.0"]


def test_lookup_uses_last_valid_line_per_key(spark, tmp_path, at):
    write_text(tmp_path / "means/1.txt", ["CMI AA\t-9", "CMI BB\t10", "CMI AA\t1"])
    write_text(
        tmp_path / "means/2.txt", ["CMI AA\t9.125", "CMI BB\tNaN", "INFO job done"]
    )
    lookups.top_carriers_from(spark, at("means"), [" CMI "], at("out"))
    assert saved_lines(spark, at("out")) == ["CMI AA\t9.125", "CMI BB\t10.0"]


def test_popularity_results_from_ranking_and_flights_match(spark, table_of, at):
    flights = table_of(*SAMPLE_FLIGHTS, Flight("A B", "A\tB"))
    summaries.rank_airports(spark, flights, at("list"))
    (from_flights,) = collect_sorted_rows(
        popularity.airport_popularity_test(spark, flights, at("direct"))
    )
    (from_ranking,) = collect_sorted_rows(
        popularity.popularity_test_from_list(spark, at("list"), at("listed"))
    )
    assert from_ranking == pytest.approx((7, *from_flights))


def test_ranking_sums_saved_counts_and_keeps_ties(spark, tmp_path, at):
    counts = [
        "AAA\t999999999999",
        "CCC\t2",
        "AAA\t1",
        "BBB\t2",
        "DDD\t0",
        "Newtown\t5",
        "EEE\tx",
    ]
    write_text(tmp_path / "counts/1.txt", counts)
    summaries.rank_saved_counts(spark, at("counts"), at("list"))
    assert saved_lines(spark, at("list")) == ["1000000000000\tAAA", "2\tBBB", "2\tCCC"]


def test_replacing_external_ranking_drops_stale_rows_unless_result_is_empty(
    spark, table_of, at
):
    def replace(*flights: Flight) -> list[tuple]:
        options = {"path": at("store/{table}"), "header": "true"}
        changes = serving.replace_external_rankings(
            spark, table_of(*flights), "csv", options, k=1
        )
        return [
            row[2:]
            for row in collect_sorted_rows(changes)
            if row[0] == CARRIER_DEPARTURES.name
        ]

    assert replace(Flight()) == [("C1", None, 0.0, "entered")]
    assert replace(Flight(), Flight(carrier="C2", dep_delay=-1.0)) == [
        ("C1", 0.0, None, "dropped"),
        ("C2", None, -1.0, "entered"),
    ]
    assert replace(Flight(carrier=None)) == [("C2", -1.0, -1.0, "stayed")]
    with pytest.raises(ValueError, match="one place"):
        serving.replace_external_rankings(
            spark, table_of(Flight()), "csv", {"path": at("store")}
        )


def test_connector_overwrites_on_replace_and_appends_on_upsert(spark, at):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, log: str, overwrite: bool) -> None:
            self.log, self.overwrite = log, overwrite

        def write(self, iterator) -> WriterCommitMessage:
            with open(self.log, "a") as log:
                log.writelines(
                    f"{json.dumps([self.overwrite, *row])}\n" for row in iterator
                )
            return WriterCommitMessage()

    class RecordingStore(DataSource):
        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return RecordingWriter(self.options["log"], overwrite)

    spark.dataSource.register(RecordingStore)
    table = ExternalTable(
        spark, ROUTE_ARRIVALS, "RecordingStore", {"log": at("{table}")}
    )
    full_df = create_literal_df(
        spark, [("A", "B", 1.0), ("A", "C", 2.0)], ROUTE_ARRIVALS.fields
    )
    table.replace(full_df.limit(0))
    table.replace(full_df.coalesce(1))
    table.upsert(full_df.where("arr_delay = 2"), full_df)
    logged = list(
        map(json.loads, Path(at(ROUTE_ARRIVALS.name)).read_text().splitlines())
    )
    assert logged == [
        [True, "A", "B", 1.0],
        [True, "A", "C", 2.0],
        [False, "A", "C", 2.0],
    ]


def test_task_filesystem_uses_session_s3_config(spark):
    # The endpoint is a placeholder; no connection is made.
    with configured(
        spark, {"fs.s3a.endpoint": "store.example", "fs.s3a.endpoint.region": "moon"}
    ):
        task_fs = TaskFileSystem.of(spark)
    s3_fs, path = task_fs.locate("s3a://bucket/a%20b.zip")
    assert task_fs.s3_options == {
        "endpoint_override": "store.example",
        "region": "moon",
    }
    assert (s3_fs.region, path) == ("moon", "bucket/a b.zip")
