"""Zip archive extraction on executors.

Spark has no zip reader, so this step runs in Python. Archives are processed independently, and
members are streamed, never loaded fully into memory. Each member is validated in full before use,
so a corrupt member produces no partial output and does not block the others.

The operators take the rows of ``read_archives`` and return *outcomes*: rows of ``archive_path``,
``member``, ``error`` and operator-specific columns. Each archive has one row with a null ``member``
that records whether it could be opened. Each member has one row, with an ``error`` if it failed.
"""

import codecs
import csv
import hashlib
import io
import itertools
import posixpath
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import IO, Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import files
from airtally.task_files import TaskFileSystem

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_NAME_SUBSTRING = "csv"
"""Members whose name includes this substring contain flight records."""

CHUNK_SIZE = 1024**2
ROWS_PER_BATCH = 4096
MAX_NAME_LENGTH = 200

Outcome = dict[str, Any]
MemberReader = Callable[[str, str, IO[bytes]], Iterable[Outcome]]


def extract_records(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Return CSV member outcomes, plus a row with ``record_no`` and ``fields`` for each record."""

    def read_member(
        archive_path: str, member: str, content: IO[bytes]
    ) -> Iterator[Outcome]:
        yield {"record_no": None}
        for record_no, fields in enumerate(
            _read_csv_records(content, encoding), start=1
        ):
            yield {"record_no": record_no, "fields": fields}

    columns_ddl = "record_no bigint, fields array<string>"
    return _map_members(
        archives, read_member, columns_ddl, CSV_NAME_SUBSTRING, encoding
    )


def copy_csv_members(archives: DataFrame, output_dir: str) -> DataFrame:
    """Copy CSV members unchanged to ``output_dir``. Outcomes add ``byte_count`` and ``sha256``."""
    spark = archives.sparkSession
    storage = TaskFileSystem.of(spark)
    root = files.qualify_uri(spark, output_dir)

    def copy_member(
        archive_path: str, member: str, content: IO[bytes]
    ) -> Iterator[Outcome]:
        digest, size = hashlib.sha256(), 0
        with _atomic_write(storage, root, archive_path, member) as target:
            while chunk := content.read(CHUNK_SIZE):
                digest.update(chunk)
                size += target.write(chunk)
        yield {"byte_count": size, "sha256": digest.hexdigest()}

    return _map_members(
        archives,
        copy_member,
        "byte_count bigint, sha256 string",
        CSV_NAME_SUBSTRING,
        None,
    )


def clean_members(
    archives: DataFrame, output_dir: str, encoding: str = "utf-8"
) -> DataFrame:
    """Write all members to ``output_dir`` as minimally quoted UTF-8 CSV, counting ``records``."""
    spark = archives.sparkSession
    storage = TaskFileSystem.of(spark)
    root = files.qualify_uri(spark, output_dir)

    def clean_member(
        archive_path: str, member: str, content: IO[bytes]
    ) -> Iterator[Outcome]:
        count = 0
        with (
            _atomic_write(storage, root, archive_path, member) as target,
            io.TextIOWrapper(target, "utf-8", newline="") as text_stream,
        ):
            writer = csv.writer(text_stream)
            for fields in _read_csv_records(content, encoding):
                writer.writerow(fields)
                count += 1
        yield {"records": count}

    return _map_members(archives, clean_member, "records bigint", "", encoding)


def archive_report(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes that have a ``records`` count into one row per archive.

    ``status`` is ``ERROR`` if the archive or any member failed, and ``message`` gives one reason.
    """
    failed = F.col("error").isNotNull()
    reason = F.when(failed, F.concat_ws(": ", "member", "error"))
    return outcomes.groupBy("archive_path").agg(
        F.when(F.bool_or(failed), "ERROR").otherwise("OK").alias("status"),
        F.count("member").cast("int").alias("members"),
        F.sort_array(F.collect_list(F.when(failed, F.col("member")))).alias(
            "failed_members"
        ),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.min(reason), F.lit("success")).alias("message"),
    )


def _map_members(
    archives: DataFrame,
    reader: MemberReader,
    columns_ddl: str,
    name_filter: str,
    encoding: str | None,
) -> DataFrame:
    """Apply ``reader`` to each valid member whose name contains ``name_filter``.

    Members are assigned round-robin to an archive's shards (the ``share`` column). A compressed
    member is not splittable, so each is parsed by a single task.
    """
    if encoding:
        codecs.lookup(
            encoding
        )  # An unknown encoding must fail the job rather than each member.
    schema = StructType.fromDDL(
        f"archive_path string, member string, error string, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    storage = TaskFileSystem.of(archives.sparkSession)

    def process_member(
        path: str, archive: zipfile.ZipFile, member: str
    ) -> Iterator[Outcome]:
        try:
            _validate_member(archive, member, encoding)
        except _CorruptInputError as error:
            yield {"error": str(error)}
            return
        with archive.open(member) as content:
            yield from reader(path, member, content)

    def process_archive(
        path: str, data: IO[bytes], shard: int, num_shards: int
    ) -> Iterator[Outcome]:
        try:
            with _wrap_read_errors():
                archive = zipfile.ZipFile(data)
            names, open_error = dict.fromkeys(archive.namelist()), None
        except _CorruptInputError as error:
            names, open_error = (), str(error)
        if shard == 0:
            yield {"archive_path": path, "error": open_error}
        members = (
            name for name in names if name_filter in name and not name.endswith("/")
        )
        for member in itertools.islice(members, shard, None, num_shards):
            rows = process_member(path, archive, member)
            yield from ({"archive_path": path, "member": member, **row} for row in rows)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Outcome]:
        for batch in batches:
            for path, content, shard, num_shards in zip(*batch.columns):
                with _open_archive(storage, content) as data:
                    yield from process_archive(
                        path.as_py(), data, shard.as_py(), num_shards.as_py()
                    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        outcomes = process_batches(batches)
        while rows := list(itertools.islice(outcomes, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    inputs = archives.select("archive_path", "content", "share", "shares")
    return inputs.mapInArrow(extract_partition, schema)


class _CorruptInputError(Exception):
    """The input data is corrupt, so retrying the task would not help."""


class _ErrorTrackingFile(io.RawIOBase):
    """A seekable file that records storage errors, which ``zipfile`` would otherwise mask."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0
        self.failure: OSError | None = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the archive")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._source.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            self.failure = error
            raise
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def _open_archive(storage: TaskFileSystem, content: pa.Scalar) -> Iterator[IO[bytes]]:
    """Open a URI or inline bytes. Storage errors fail the task and do not count as corruption."""
    if isinstance(content, pa.StringScalar):
        fs, path = storage.locate(content.as_py())
        source = fs.open_input_file(path)
    else:
        source = pa.BufferReader(content.as_buffer())
    with source:
        tracked_file = _ErrorTrackingFile(source)
        yield io.BufferedReader(tracked_file, CHUNK_SIZE)
    if tracked_file.failure:
        raise tracked_file.failure


@contextmanager
def _wrap_read_errors() -> Iterator[None]:
    """Treat any error but ``MemoryError`` as corrupt input; bad zips raise many unrelated types."""
    try:
        yield
    except MemoryError:
        raise
    except Exception as error:
        raise _CorruptInputError(f"{type(error).__name__}: {error}") from error


def _validate_member(
    archive: zipfile.ZipFile, member: str, encoding: str | None
) -> None:
    with _wrap_read_errors(), archive.open(member) as content:
        stream = (
            io.TextIOWrapper(content, encoding, newline="") if encoding else content
        )
        while stream.read(CHUNK_SIZE):
            pass


def _read_csv_records(content: IO[bytes], encoding: str) -> Iterator[list[str]]:
    """Yield a member's CSV records, delimited by unquoted LF or CRLF. Empty lines are skipped."""
    # The csv module treats a bare CR as a line terminator, so temporarily replace it with a
    # surrogate, which decoded text never contains.
    placeholder, has_placeholders = "\udc0d", False

    def iter_escaped_lines() -> Iterator[str]:
        nonlocal has_placeholders
        for line in io.TextIOWrapper(content, encoding, newline="\n"):
            bare_cr_count = line.count("\r") - line.endswith("\r\n")
            has_placeholders = has_placeholders or bare_cr_count > 0
            yield line.replace("\r", placeholder, bare_cr_count)

    csv.field_size_limit(2**31 - 1)
    for fields in filter(None, csv.reader(iter_escaped_lines())):
        yield (
            [field.replace(placeholder, "\r") for field in fields]
            if has_placeholders
            else fields
        )


@contextmanager
def _atomic_write(
    storage: TaskFileSystem, root: str, archive_path: str, member: str
) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it to ``root/archive_path/member``.

    A retried task overwrites the same file, and directory watchers never see a partial file.
    """
    fs, base = storage.locate(root)
    output_dir = posixpath.join(
        base, *map(_safe_name, filter(None, archive_path.split("/")))
    )
    fs.create_dir(output_dir)
    temp_path = posixpath.join(output_dir, f".{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_SIZE
    ) as target:
        yield target
    fs.move(temp_path, posixpath.join(output_dir, _safe_name(member)))


def _safe_name(name: str) -> str:
    """Escape a name to prevent path traversal, keep it visible to Spark and limit its length."""
    escaped = quote(name, safe="")
    if not escaped or len(escaped) > MAX_NAME_LENGTH:
        return f"{hashlib.sha256(escaped.encode()).hexdigest()}-{escaped[-MAX_NAME_LENGTH // 2 :]}"
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped
