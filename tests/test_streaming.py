"""Test streaming jobs across multiple batches, restarts and retries using synthetic messages."""

import itertools
import logging
import os
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.operators.inspection import topic_totals
from airtally.queries import streams as queries
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    ROUTE_ARRIVALS,
    TRIP_REQUEST_FIELDS,
)
from airtally.session import configured
from airtally.sinks.append import AppendLog
from airtally.sinks.tables import KeyedTable
from airtally.sources.tables import LATE_FILE_DAYS_SETTING, create_literal_df
from airtally.sources.topics import open_topic
from airtally.streaming import boards, chain, ingest, inspection, live_tables, loaders
from airtally.streaming.runner import Pace
from airtally.watchlists import Route, Trip
from tests.builders import (
    SAMPLE_FLIGHTS,
    Flight,
    make_flights_df,
    write_raw_file,
    write_text,
)
from tests.support import collect_sorted_rows, saved_lines, read_table_rows

ONE_FILE_PER_BATCH = Pace(max_bytes=1)
EPOCH = datetime(2008, 3, 10, tzinfo=UTC)
TRIP = Trip("CMI", "ORD", "LAX", date(2008, 3, 4))


class Workspace:
    """A test source topic and the working directories of the job that consumes it."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.ids = itertools.count(1)
        (root / "source").mkdir()

    def send(
        self, *messages: Flight | str | None, topic: str = "flights", day: int = 0
    ) -> None:
        """Append the messages as one Parquet file, which is read as one micro-batch."""
        message_ids = [next(self.ids) for _ in messages]
        payloads = [m.payload() if isinstance(m, Flight) else m for m in messages]
        columns = {
            "message_id": message_ids,
            "topic": [topic] * len(message_ids),
            "sent_at": [EPOCH + timedelta(days=day)] * len(message_ids),
            "payload": pa.array(payloads, pa.string()),
        }
        path = self.root / "source" / f"{message_ids[0]}.parquet"
        pq.write_table(pa.table(columns), path)
        os.utime(path, (message_ids[0], message_ids[0]))

    def run(self, job, *dir_names: str, **options) -> list[tuple]:
        """Start or resume ``job``, process all available input and return the sorted result."""
        paths = {name: self.path(name) for name in ("source", "checkpoint", *dir_names)}
        return collect_sorted_rows(
            job(self.spark, pace=ONE_FILE_PER_BATCH, **paths, **options).wait()
        )

    def path(self, name: str) -> str:
        return str(self.root / name)

    def report(self) -> list[str]:
        return saved_lines(self.spark, self.root / "report/text")

    def published(self) -> list[str]:
        messages_df = open_topic(self.spark, self.path("results")).read()
        return [
            payload
            for _, payload in collect_sorted_rows(messages_df, "sent_at", "payload")
        ]


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a job and fails it after the write but before the batch commit."""

    def run(sink_class: type, method_name: str, start_job) -> None:
        original_write = getattr(sink_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("lost the machine")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost the machine"
        ):
            patch.setattr(sink_class, method_name, write_then_fail)
            start_job()

    return run


def test_top_airports_resume_without_recounting(work):
    work.send(None, "too short")
    assert work.run(boards.stream_top_airports, "report", k=2) == []
    work.send(*SAMPLE_FLIGHTS[:4])
    work.run(boards.stream_top_airports, "report", k=2)
    assert work.report() == ["ORD  4", "CMI  3"]
    work.send(*SAMPLE_FLIGHTS[4:])
    assert work.run(boards.stream_top_airports, "report", k=2) == [
        (1, "ORD", 9),
        (2, "LAX", 6),
    ]
    assert work.report() == ["ORD  9", "LAX  6"]


def test_carrier_reenters_top_k_with_full_history(work):
    work.send(*[Flight(carrier="A", arr_delay=5.0)] * 3)
    work.send(Flight(carrier="B", arr_delay=1.0))
    assert work.run(boards.stream_top_carriers, "report", k=1) == [(1, "B", 1, 1.0)]
    work.send(Flight(carrier="A", flight_date=date(1990, 1, 1), arr_delay=-14.0))
    assert work.run(boards.stream_top_carriers, "report", k=1) == [(1, "A", 4, 0.25)]
    assert work.report() == ["(A, 4)  0.25"]


def test_rankings_per_origin_are_reported_and_published_as_full_snapshots(work):
    work.send(*SAMPLE_FLIGHTS[:3])
    work.send(*SAMPLE_FLIGHTS[3:])
    work.run(
        boards.stream_top_carriers_per_origin,
        "report",
        "results",
        origins=["ORD", "CMI"],
    )
    assert work.report() == [
        *("--- CMI ---", "(MQ: -3.5)", "(AA: 3.0)"),
        *("--- ORD ---", "(AA: 10.0)", "(UA: 12.0)"),
    ]
    cmi_payloads = ["CMI AA 3.0", "CMI MQ -3.5"]
    assert work.published() == [
        *cmi_payloads,
        *cmi_payloads,
        "ORD AA 10.0",
        "ORD UA 12.0",
    ]


def test_retried_batch_is_not_counted_or_published_twice(work, crash_after):
    def run():
        routes = [Route("AAA", "BBB")]
        return work.run(
            boards.stream_route_arrival_delay, "report", "results", routes=routes
        )

    work.send(Flight(arr_delay=0.0001), Flight("BBB", "AAA"))
    crash_after(AppendLog, "append", run)
    work.send(Flight())
    assert run() == [("AAA", "BBB", 0.00005)]
    assert work.published() == ["AAA BBB 0.0001", "AAA BBB 0.00005"]
    assert work.report() == ["AAA -> BBB: 0.00005"]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_tie_break_is_independent_of_batch_order(work, order):
    for index in order:
        work.send(SAMPLE_FLIGHTS[index], SAMPLE_FLIGHTS[2])
        work.run(boards.stream_best_flights, "report", "results", trips=[TRIP])
    expected_line = (
        "CMI -> ORD on 2008-03-04: Flight: AA 88 at 11:59. Arrival Delay: -14.0"
    )
    assert work.report() == [expected_line]
    assert work.published()[-1] == "CMI ORD 2008-03-04 AM AA 88 11:59 -14.0"


def test_latest_snapshot_is_kept_regardless_of_arrival_order(work):
    table_name = CARRIER_DEPARTURES.name
    work.send("AAA OLD 1", topic=table_name, day=1)
    work.send("AAA C1 1", "AAA C2 2", topic=table_name, day=3)
    work.run(loaders.stream_load_snapshots, "tables", table=table_name)
    work.send("AAA LATE 1", topic=table_name, day=2)
    work.send("AAA C1 0.5", "BBB C3 3", topic=table_name, day=3)
    work.send("AAA C1 NaN", None, topic=table_name, day=4)
    work.send("AAA BBB 1", topic=ROUTE_ARRIVALS.name, day=5)
    rows = work.run(loaders.stream_load_snapshots, "tables", table=table_name)
    assert rows == [("AAA", "C1", 0.5), ("AAA", "C2", 2.0), ("BBB", "C3", 3.0)]


def test_older_update_does_not_overwrite_newer_update(work, crash_after):
    def run():
        return work.run(
            loaders.stream_load_updates, "tables", table=ROUTE_ARRIVALS.name
        )

    work.send("AAA BBB 9", "AAA BBB 2", topic=ROUTE_ARRIVALS.name, day=2)
    crash_after(KeyedTable, "upsert", run)
    work.send("AAA BBB 1", "BBB AAA 1", topic=ROUTE_ARRIVALS.name, day=1)
    assert run() == [("AAA", "BBB", 2.0), ("BBB", "AAA", 1.0)]


def test_messages_are_deduplicated_across_batches_and_retries(work, crash_after):
    def run():
        return work.run(ingest.stream_drop_resent_messages, "topic")

    work.send("a", "a", "A", "", None)
    crash_after(AppendLog, "append", run)
    work.send("a", "a ", day=900)
    run()
    work.send("a ", "b", "A")
    assert [(row[0], row[-1]) for row in run()] == [
        (1, "a"),
        (3, "A"),
        (7, "a "),
        (9, "b"),
    ]


def test_ingest_reads_late_files_with_old_modification_times(spark, work):
    def run():
        paths = (work.path(name) for name in ("source", "topic", "checkpoint"))
        return collect_sorted_rows(
            ingest.stream_ingest(spark, *paths).wait(), "payload"
        )

    write_raw_file(work.root / "source/new.csv", [Flight("NEW")])
    run()
    write_raw_file(work.root / "source/old.csv", [Flight("OLD")])
    os.utime(work.root / "source/old.csv", (EPOCH.timestamp(),) * 2)
    assert run() == [(Flight("NEW").payload(),), (Flight("OLD").payload(),)]


def test_lateness_threshold_skips_only_older_files_without_reprocessing(spark, work):
    def ingest_file(origin: str, day: int) -> list[tuple]:
        write_raw_file(work.root / f"source/{origin}.csv", [Flight(origin)])
        mtime = (EPOCH + timedelta(days=day)).timestamp()
        os.utime(work.root / f"source/{origin}.csv", (mtime, mtime))
        paths = (work.path(name) for name in ("source", "topic", "checkpoint"))
        with configured(spark, {LATE_FILE_DAYS_SETTING: "30"}):
            return collect_sorted_rows(
                ingest.stream_ingest(spark, *paths).wait(), "payload"
            )

    accepted_files = {"AAA": 0, "BBB": 100, "CCC": 71}
    for origin, day in accepted_files.items():
        ingest_file(origin, day)
    assert ingest_file("OLD", 69) == [
        (Flight(origin).payload(),) for origin in accepted_files
    ]


def test_ingested_ids_are_unique_across_batches_and_stable_on_retry(
    spark, work, crash_after
):
    def run(run_name: str = "retried"):
        paths = (
            work.path(folder)
            for folder in ("source", f"{run_name}/topic", f"{run_name}/state")
        )
        topic = ingest.stream_ingest(spark, *paths, pace=ONE_FILE_PER_BATCH).wait()
        return collect_sorted_rows(topic, "message_id", "payload")

    flights = [Flight(carrier="C\r"), Flight(), Flight()]
    for file_number in (1, 2):
        write_raw_file(work.root / f"source/{file_number}.csv", flights)
        os.utime(work.root / f"source/{file_number}.csv", (file_number, file_number))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        crash_after(AppendLog, "append", run)
    assert run() == run("unbroken")
    assert list(dict(run()).values()) == [flight.payload() for flight in flights * 2]


def test_leaderboard_state_uses_session_shuffle_partitions(spark, work):
    work.send(Flight())
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        work.run(boards.stream_top_airports, "report")
    assert len(list(work.root.glob("checkpoint/state/0/[0-9]"))) == 5


@pytest.mark.parametrize(
    "job, output",
    [
        (boards.stream_top_carriers, "report"),
        (live_tables.stream_daily_airport_delays, "tables"),
    ],
)
def test_stream_resumes_after_checkpoint_file_manager_changes(spark, work, job, output):
    package = "org.apache.spark.sql.execution.streaming.checkpointing"
    manager_class = f"{package}.FileContextBasedCheckpointFileManager"
    work.send(Flight(dep_delay=10.0, arr_delay=10.0))
    with configured(
        spark, {"spark.sql.streaming.checkpointFileManagerClass": manager_class}
    ):
        work.run(job, output)
    work.send(Flight(dep_delay=25.0, arr_delay=25.0))
    (resumed_row,) = work.run(job, output)
    assert 17.5 in resumed_row


def test_late_messages_update_past_daily_aggregates(work):
    past_date = date(1999, 1, 1)
    work.send(Flight(flight_date=past_date, dep_delay=None), Flight(dep_delay=None))
    work.run(live_tables.stream_daily_airport_delays, "tables")
    work.send(
        *(Flight(flight_date=past_date, dep_delay=delay) for delay in (-1.0, -2.0))
    )
    assert work.run(live_tables.stream_daily_airport_delays, "tables") == [
        ("AAA", past_date, 3, 2, -1.5, -1.0),
        ("AAA", date(2008, 3, 4), 1, 0, None, None),
    ]


def test_backfilled_flights_are_counted_once(spark, work, crash_after):
    def run():
        return work.run(live_tables.stream_backfilled_route_delays, "flights", "tables")

    historical_flights = [Flight(arr_delay=2.0)] * 2 + [Flight("CCC", arr_delay=7.0)]
    make_flights_df(spark, historical_flights).write.parquet(work.path("flights"))
    work.send(Flight(arr_delay=6.0), Flight("DDD", arr_delay=1.0))
    crash_after(KeyedTable, "upsert", run)
    work.send(Flight(arr_delay=10.0))
    assert run() == [
        ("AAA", "BBB", 4, 5.0),
        ("CCC", "BBB", 1, 7.0),
        ("DDD", "BBB", 1, 1.0),
    ]


def test_late_message_reranks_only_affected_windows(work):
    def get_top_airports():
        rows = work.run(
            live_tables.stream_sliding_airport_traffic, "tables", days=2, k=1
        )
        return [
            (start.day, airport, movements) for start, _, airport, movements in rows
        ]

    work.send(Flight("AAA", "BBB"), day=1)
    assert get_top_airports() == [(10, "BBB", 1), (11, "BBB", 1)]
    work.send(Flight("AAA", "CCC"), day=0)
    assert get_top_airports() == [(9, "CCC", 1), (10, "AAA", 2), (11, "BBB", 1)]


def test_better_flights_update_trips_and_new_requests_are_backfilled(spark, work):
    def add_request(request_id: int) -> None:
        request_df = create_literal_df(
            spark, [(request_id, *TRIP)], TRIP_REQUEST_FIELDS
        )
        request_df.write.parquet(work.path("requests"), mode="append")

    def get_total_delays():
        rows = work.run(live_tables.stream_requested_trips, "requests", "tables")
        return [(row[0], row[-1]) for row in rows]

    add_request(1)
    work.send(SAMPLE_FLIGHTS[0])
    work.send(SAMPLE_FLIGHTS[5])
    assert get_total_delays() == [(1, -9.0)]
    work.send(SAMPLE_FLIGHTS[4])
    assert get_total_delays() == [(1, -38.0)]
    add_request(2)
    assert get_total_delays() == [(1, -38.0), (2, -38.0)]


def test_leg_update_reads_requests_and_best_flights_for_affected_dates_only(
    spark, work, monkeypatch
):
    unrelated_trip = Trip("BOS", "ATL", "LAX", date(2007, 12, 31))
    all_requests_df = create_literal_df(
        spark, [(1, *TRIP), (2, *unrelated_trip)], TRIP_REQUEST_FIELDS
    )
    all_requests_df.write.parquet(work.path("requests"))
    work.send(*SAMPLE_FLIGHTS)
    work.send(SAMPLE_FLIGHTS[4]._replace(arr_delay=-50.0))
    calls = []
    original_requested_trips = live_tables.requested_trips

    def spy_requested_trips(best_flights_df, requests_df, rules):
        calls.append(
            (
                collect_sorted_rows(best_flights_df.select("given_date").distinct()),
                collect_sorted_rows(requests_df, "request_id"),
            )
        )
        return original_requested_trips(best_flights_df, requests_df, rules)

    monkeypatch.setattr(live_tables, "requested_trips", spy_requested_trips)
    (trip_row,) = work.run(live_tables.stream_requested_trips, "requests", "tables")
    assert trip_row[-1] == -64.0
    assert calls[-1] == ([(date(2008, 3, 4),), (date(2008, 3, 6),)], [(1,)])


def test_peek_logs_every_batch_and_topic(spark, work):
    work.send(*"abcdefghijkl", topic="one")
    work.send(None, topic="two")
    work.send("m", topic="unwatched")
    work.send("n", "o", topic="one")
    paths = {name: work.path(name) for name in ("source", "output", "checkpoint")}
    log_df = inspection.stream_peek(
        spark, topics=["one", "two"], pace=ONE_FILE_PER_BATCH, **paths
    ).wait()
    assert collect_sorted_rows(log_df, "batch_id", "messages", "sample.payload") == [
        (0, 12, list("abcdefghij")),
        (1, 1, [None]),
        (3, 2, ["n", "o"]),
    ]
    assert collect_sorted_rows(topic_totals(log_df)) == [
        ("one", 14, [15, 16]),
        ("two", 1, [13]),
    ]


def test_word_counts_reset_for_each_batch(work):
    write_text(work.root / "source/1.txt", ["to be  to"])
    work.run(inspection.stream_word_count, "output")
    write_text(work.root / "source/2.txt", ["to"])
    word_counts = work.run(inspection.stream_word_count, "output")
    assert word_counts == [(0, "", 1), (0, "be", 1), (0, "to", 2), (1, "to", 1)]


@pytest.mark.parametrize("pace", [ONE_FILE_PER_BATCH, Pace(every="200 milliseconds")])
def test_pipeline_resumes_after_restart_and_drops_carriers_outside_top_k(
    spark, work, pace
):
    def run():
        paths = map(work.path, ("source", "topics", "report", "tables", "checkpoint"))
        job = chain.stream_files_to_rankings(spark, *paths, k=1, pace=pace)
        for query in job.queries:
            query.processAllAvailable()
        job.stop()
        return collect_sorted_rows(job.wait())

    write_raw_file(
        work.root / "source/1.csv", [Flight(), Flight(carrier="C2", dep_delay=1.0)]
    )
    assert run() == [("AAA", 1, "C1", 0.0)]
    write_raw_file(
        work.root / "source/2.csv", [Flight(dep_delay=9.0), Flight(carrier="C2")]
    )
    assert run() == [("AAA", 1, "C2", 0.5)]
    assert open_topic(spark, work.path("topics/flights")).read().count() == 4


def test_destination_pipeline_overwrites_ranking_in_external_store(spark, work):
    def run():
        paths = map(work.path, ("source", "topics", "report", "tables", "checkpoint"))
        store_config = {"connector": "json", "options": {"path": work.path("store")}}
        return collect_sorted_rows(
            chain.stream_files_to_destination_rankings(
                spark, *paths, k=1, **store_config
            ).wait()
        )

    write_raw_file(
        work.root / "source/1.csv", [Flight(), Flight(dest="CCC", dep_delay=1.0)]
    )
    assert run() == [("AAA", 1, "BBB", 0.0)]
    write_raw_file(work.root / "source/2.csv", [Flight(carrier=None, dep_delay=9.0)])
    assert run() == [("AAA", 1, "CCC", 1.0)]
    stored_lines = saved_lines(spark, work.root / "store")
    assert stored_lines == ['{"airport":"AAA","airport_to":"CCC","dep_delay":1.0}']


def test_route_pipeline_counts_each_line_once_and_logs_batches(spark, work, caplog):
    def run():
        paths = map(work.path, ("source", "topics", "tables", "checkpoint"))
        store_config = {"connector": "orc", "options": {"path": work.path("store")}}
        return collect_sorted_rows(
            chain.stream_files_to_route_delays(spark, *paths, **store_config).wait()
        )

    seed_rows = [("AAA", "BBB", 99.0), ("OLD", "OLD", None)]
    table = KeyedTable(spark, work.path("tables"), ROUTE_ARRIVALS)
    table.seed(create_literal_df(spark, seed_rows, ROUTE_ARRIVALS.fields))
    write_raw_file(
        work.root / "source/1.csv", [Flight(arr_delay=1.0), Flight(carrier="C 1")]
    )
    run()
    write_raw_file(
        work.root / "source/2.csv", [Flight(flight_date="bad", arr_delay=4.0)] * 2
    )
    with caplog.at_level(logging.INFO, "airtally"):
        assert run() == [("AAA", "BBB", 3.0), seed_rows[1]]
    assert "Batch 1 has 1 rows\n  AAA BBB 3.0" in caplog.messages


def test_best_flight_pipeline_keeps_latest_result_with_null_carrier_and_flight_num(
    spark, work
):
    def run():
        paths = map(work.path, ("topics", "tables", "checkpoint"))
        job = chain.stream_files_to_best_flights(
            spark, work.path("source"), 2008, *paths
        )
        return collect_sorted_rows(job.wait(), *BEST_FLIGHTS.values)

    write_raw_file(
        work.root / "source/1.csv", [Flight(), Flight(flight_date=date(2007, 3, 4))]
    )
    assert run() == [("C1", "1", "09:00", 0.0)]
    unidentified_flight = Flight(carrier=None, flight_num=None)
    write_raw_file(
        work.root / "source/2.csv", [unidentified_flight, Flight(arr_delay=5.0)]
    )
    assert run() == [(None, None, "09:00", 0.0)]


def test_each_flight_payload_is_republished_once(spark, data_dir):
    payload_by_id = {
        row["message_id"]: row["payload"]
        for row in read_table_rows(data_dir, "flight_messages")
    }
    rows = collect_sorted_rows(queries.stream_drop_resent_messages(spark, data_dir))
    assert [payload for payload, _ in rows] == sorted(
        set(filter(None, payload_by_id.values()))
    )
    assert all(payload_by_id[message_id] == payload for payload, message_id in rows)


def test_peek_counts_every_message_in_result_topics(spark, data_dir):
    topic_by_id = {
        row["message_id"]: row["topic"]
        for row in read_table_rows(data_dir, "result_messages")
    }
    rows = collect_sorted_rows(queries.stream_peek(spark, data_dir))
    assert {topic: count for topic, count, _ in rows} == Counter(topic_by_id.values())
    for topic, count, sample_ids in rows:
        assert [topic_by_id[message_id] for message_id in set(sample_ids)] == [
            topic
        ] * min(count, 10)
