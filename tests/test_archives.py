"""Tests for the archive jobs, using ``zipfile`` and ``csv`` as the reference implementation."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally.plans import archives as jobs
from airtally.plans.ingest import normalize_csv
from airtally.plans.summaries import best_flights_of_year, top_airports
from airtally.queries import archives as queries
from airtally.session import configured
from airtally.sources import archives as sources
from airtally.sources.tables import read_flights
from airtally.versions import resolve_current_version
from tests.builders import Flight, zip_bytes
from tests.support import collect_sorted_rows, read_table_rows

Members = dict[str, bytes | None]


@pytest.fixture(scope="module")
def delivered(data_dir) -> dict[str, Members | None]:
    """Map each zip archive path to its members. None marks an unreadable archive or member."""
    members_by_archive = {}
    for row in read_table_rows(data_dir, "flight_archives"):
        if row["archive_path"].endswith(".zip"):
            members_by_archive[row["archive_path"]] = unzip(row["file_bytes"])
    return members_by_archive


@pytest.fixture(scope="module")
def delivery_folder(data_dir, tmp_path_factory) -> str:
    """Write the input archives to a temporary directory and return its path."""
    folder = tmp_path_factory.mktemp("delivery")
    for row in read_table_rows(data_dir, "flight_archives"):
        path = folder / row["archive_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"])
    return str(folder)


@pytest.fixture(params=["table", "folder"])
def either_way(request, spark, delivery_folder, monkeypatch) -> Iterator[None]:
    """Run a test on the table, and on files split across tasks and over the binaryFile limit."""
    if request.param == "folder":
        monkeypatch.setattr(sources, "MIN_SHARE_BYTES", 1)
        monkeypatch.setattr(queries, "table_path", lambda *_: delivery_folder)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        yield


@pytest.fixture
def archive_folder(tmp_path) -> Path:
    """Create a directory of synthetic archives, some of them intentionally corrupt."""
    text = Flight(arr_delay=3.0).raw_line() + '\r\n"a",""\n'
    file_contents = {
        "2008/a b+c%_2008_1.zip": zip_bytes(("../x.csv", text), ("read.me", "hi")),
        "2008/deep/latin_2008_02.zip": zip_bytes(("y.csv", "café\n".encode("latin-1"))),
        "2008/empty.zip": b"",
        "2008/cut.zip": zip_bytes(("z.csv", text))[:50],
        "2008/notes.txt": b"not an archive",
    }
    for name, data in file_contents.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return tmp_path / "in box"


def unzip(data: bytes) -> Members | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile:
        return None
    members = {}
    for entry in archive.infolist():
        try:
            members[entry.filename] = archive.read(entry)
        except zipfile.BadZipFile:
            members[entry.filename] = None
    return {
        name: content for name, content in members.items() if not name.endswith("/")
    }


def parse_csv_records(content: bytes | None) -> list[list[str]] | None:
    if content is None or content.decode(errors="ignore").encode() != content:
        return None
    csv.field_size_limit(10**9)
    text = re.sub("\r(?!\n)", "<CR>", content.decode())
    records = csv.reader(io.StringIO(text, newline=""))
    return [
        [field.replace("<CR>", "\r") for field in record]
        for record in records
        if record
    ]


def iter_csv_members(members_by_archive):
    for path, members in members_by_archive.items():
        yield from (
            (path, name, data)
            for name, data in (members or {}).items()
            if "csv" in name
        )


def read_files_recursively(folder: Path) -> list[bytes]:
    return sorted(path.read_bytes() for path in folder.rglob("*") if path.is_file())


def test_extracted_records(spark, data_dir, delivered, either_way):
    expected = [
        (path, name, record_no, record)
        for path, name, content in iter_csv_members(delivered)
        for record_no, record in enumerate(parse_csv_records(content) or [], start=1)
    ]
    assert collect_sorted_rows(
        queries.extract_archive_records(spark, data_dir)
    ) == sorted(expected)


def test_unpacked_members(spark, data_dir, delivered, either_way):
    expected = [
        (path, name, len(content), hashlib.sha256(content).hexdigest())
        for path, name, content in iter_csv_members(delivered)
        if content is not None
    ]
    assert collect_sorted_rows(queries.unpack_csv_archives(spark, data_dir)) == sorted(
        expected
    )


def test_cleaning_report(spark, data_dir, delivered, either_way):
    expected = []
    for path, members in delivered.items():
        records = {
            name: parse_csv_records(content)
            for name, content in (members or {}).items()
        }
        failed = sorted(name for name, parsed in records.items() if parsed is None)
        status = "ERROR" if failed or members is None else "OK"
        record_count = sum(len(parsed or []) for parsed in records.values())
        expected.append((path, status, len(records), failed, record_count))
    assert collect_sorted_rows(
        queries.clean_archives(spark, data_dir).drop("message")
    ) == sorted(expected)


def test_route_table_from_archives(spark, data_dir, delivered):
    delays = defaultdict(list)
    for _, _, content in iter_csv_members(delivered):
        for f in parse_csv_records(content) or []:
            if (
                len(f) > 36
                and len(f[11]) == len(f[17]) == 3
                and re.fullmatch(r"-?[\d.]+", f[36])
            ):
                delays[f[11], f[17]].append(Decimal(f[36]))
    existing_rows = read_table_rows(data_dir, "served_routes")
    expected = {
        (row["airport"], row["airport_to"]): row["arr_delay"] for row in existing_rows
    }
    for route, values in delays.items():
        mean = sum(values) / len(values)
        expected[route] = float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.archives_to_route_table(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=0, nan_ok=True)


def test_large_archive_is_split_across_partitions(spark, delivery_folder, monkeypatch):
    monkeypatch.setattr(sources, "MIN_SHARE_BYTES", 1)
    archives = sources.read_archives(spark, delivery_folder)
    assert "binary" not in dict(archives.dtypes).values()
    assignments = collect_sorted_rows(archives, "archive_path", F.spark_partition_id())
    assert (
        len({partition for path, partition in assignments if path == "odd/damaged.zip"})
        > 1
    )
    assert len(set(assignments)) == len(assignments)


def test_manifest_includes_empty_files(spark, archive_folder, tmp_path):
    manifest = jobs.archive_manifest(spark, str(archive_folder), str(tmp_path / "out"))
    assert collect_sorted_rows(manifest) == [
        (name, (archive_folder / name).stat().st_size, year, month)
        for name, year, month in [
            ("2008/a b+c%_2008_1.zip", 2008, 1),
            ("2008/cut.zip", None, None),
            ("2008/deep/latin_2008_02.zip", 2008, 2),
            ("2008/empty.zip", None, None),
        ]
    ]


def test_manifest_is_empty_without_archives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert jobs.archive_manifest(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).isEmpty()


def test_unpack_writes_exact_copies_for_downstream_jobs(
    spark, archive_folder, tmp_path, caplog
):
    landing = tmp_path / "landing zone"
    report = str(tmp_path / "report")
    for _ in range(2):
        unpacked = jobs.unpack_csv_archives(
            spark, str(archive_folder), str(landing), report
        )
    digests = sorted(
        (hashlib.sha256(data).hexdigest(),) for data in read_files_recursively(landing)
    )
    assert len(digests) == 2 and collect_sorted_rows(unpacked, "sha256") == digests
    assert "2008/cut.zip" in caplog.text and "2008/empty.zip" in caplog.text
    top = top_airports(spark, str(landing), str(tmp_path / "top"))
    assert collect_sorted_rows(top) == [(1, "BBB", 1), (2, "AAA", 1)]


def test_normalizing_unpacked_files_preserves_catalogue(spark, tmp_path, at):
    members = {
        "a 2008.csv": Flight().raw_line(),
        "b 2007.csv": Flight("OLD").raw_line(),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/2008.zip").write_bytes(zip_bytes(*members.items()))
    jobs.unpack_csv_archives(spark, at("in"), at("raw"), at("report"))
    normalize_csv(spark, at("raw"), at("normal"))
    for folder in ("raw", "normal"):
        catalogue = best_flights_of_year(spark, at(folder), 2008, at("best"))
        assert collect_sorted_rows(catalogue, "airport_from", "carrier") == [
            ("AAA", "C1")
        ]


def test_unpack_raises_on_missing_directories(spark, archive_folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.unpack_csv_archives(
            spark, str(tmp_path / "none"), str(tmp_path), str(tmp_path)
        )
    with pytest.raises(ValueError, match="required"):
        jobs.unpack_csv_archives(spark, str(archive_folder), "", str(tmp_path))


def test_cleaning_writes_only_valid_members(spark, archive_folder, tmp_path):
    jobs.clean_archives(
        spark, str(archive_folder), str(tmp_path / "out"), str(tmp_path / "report")
    )
    flights, notes = read_files_recursively(tmp_path / "out")
    assert notes == b"hi\r\n"
    assert b',AAA,"Port ""Old"" Town, ZZ",' in flights and flights.endswith(
        b"\r\na,\r\n"
    )


def test_cleaning_converts_declared_encoding_to_utf8(spark, archive_folder, tmp_path):
    output = tmp_path / "out"
    report = str(tmp_path / "report")
    jobs.clean_archives(
        spark, str(archive_folder), str(output), report, encoding="latin-1"
    )
    assert "café\r\n".encode() in read_files_recursively(output)


def test_unknown_encoding_fails_entire_job(spark, archive_folder, tmp_path):
    with pytest.raises(LookupError):
        jobs.clean_archives(
            spark, str(archive_folder), str(tmp_path), str(tmp_path), "utf-9"
        )


def test_route_job_reports_failures_and_is_idempotent(spark, archive_folder, tmp_path):
    output = tmp_path / "out"
    tables = str(tmp_path / "tables")
    for _ in range(2):
        table = jobs.archives_to_route_table(
            spark, str(archive_folder), str(output), tables
        )
        assert collect_sorted_rows(table) == [("AAA", "BBB", 3.0)]
    report = spark.read.parquet(resolve_current_version(spark, str(output / "report")))
    assert collect_sorted_rows(report, "status", "failed_members", "records") == [
        ("ERROR", [], 0),
        ("ERROR", [], 0),
        ("ERROR", ["y.csv"], 0),
        ("OK", [], 2),
    ]
    assert collect_sorted_rows(read_flights(spark, str(output / "flights"))) == [
        Flight(arr_delay=3.0)
    ]
