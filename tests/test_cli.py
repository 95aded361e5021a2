"""Tests for the command-line interface."""

import inspect
import json
from datetime import date

import pytest

from airtally.cli import JOBS, OPTION_HELP, build_parser, main
from airtally.schema import ONTIME_LAYOUT
from airtally.watchlists import Trip
from tests.builders import SAMPLE_FLIGHTS, write_raw_file
from tests.support import collect_sorted_rows, saved_lines


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_every_option_has_help_text():
    parameters = {name for job in JOBS for name in inspect.signature(job).parameters}
    assert parameters - {"spark", "pace"} == OPTION_HELP.keys()


@pytest.mark.parametrize(
    "arguments",
    [
        "unpack-csv-archives --archives in --report out",
        "serve-route-arrival-delay --flights a --means b --tables c --routes CMI",
        "push-table --table a --tables b --connector c --options keyspace",
    ],
)
def test_rejects_missing_and_malformed_options(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_trips_and_layouts_are_parsed():
    parse = build_parser().parse_args
    command = "serve-best-trips --flights a --catalogue b --tables c --trips".split()
    assert parse([*command, " CMI - ORD-LAX@2008-03-04"]).trips == [
        Trip("CMI", "ORD", "LAX", date(2008, 3, 4))
    ]
    command = "top-airports --raw a --output b --layout".split()
    assert parse([*command, json.dumps(vars(ONTIME_LAYOUT))]).layout == ONTIME_LAYOUT


def test_jobs_consume_upstream_outputs(spark, tmp_path, capsys):
    write_raw_file(tmp_path / "raw/march.csv", SAMPLE_FLIGHTS)
    for command in (
        "load-flight-table --raw @/raw --output @/loaded",
        "serve-route-arrival-delay --flights @/loaded/flights --means @/means --tables @/tables",
        "push-table --table airport_airport_arrival --tables @/tables --connector orc"
        " --options path=@/external",
        "publish-flight-messages --flights @/loaded/flights --topic @/topic",
        "stream-top-airports --source @/topic --report @/top --checkpoint @/state --k 1 --show 5",
    ):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
    assert collect_sorted_rows(spark.read.orc(str(tmp_path / "external"))) == [
        ("CMI", "ORD", -16.0)
    ]
    assert saved_lines(spark, tmp_path / "top/text") == ["ORD  9"]
    assert "ORD" in capsys.readouterr().out


def test_queries_run_by_name(spark, data_dir, tmp_path, capsys):
    command = [
        "run-query",
        "--data",
        data_dir,
        "--output",
        str(tmp_path),
        "--show",
        "1",
        "--name",
    ]
    main([*command, "popularity_ccdf"], spark)
    assert "ccdf" in capsys.readouterr().out
    with pytest.raises(ValueError, match="unknown query"):
        main([*command, "table_path"], spark)
