"""Readers that return text input as one row per line.

Every reader takes either a folder of text files, read recursively, or a *line table*: a path ending
in ``.parquet`` that holds the same lines with the columns of ``LINE_FIELDS``. In a file, a line
ends at LF or CRLF, and a lone CR is treated as text.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally import files
from airtally.operators.joins import broadcast_if_small
from airtally.schema import LINE_FIELDS
from airtally.session import checkpoint_dataframe, allocate_run_folders
from airtally.sinks.tables import materialize
from airtally.sinks.text import SOURCE_FILE
from airtally.sources.tables import file_stream, is_table, read_table, stream_table
from airtally.versions import require_unversioned_path, resolve_current_version

Parser = Callable[[DataFrame], DataFrame]
"""Adds or replaces columns of the lines, preserving all rows and all columns but ``line_text``."""

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_SPLIT_KEY_COLUMNS = ("file_name", "file_path", "split_start")


def read_lines(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """Read ``file_name`` and ``line_text``. A filter on ``file_name`` prunes whole files.

    ``dataset`` filters a line table that holds several datasets; any other input is read in full.
    """
    lines = (
        _read_line_table(spark, path, dataset)
        if is_table(path)
        else _read_folder(spark, path)
    )
    return lines.select("file_name", "line_text")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    dataset: str | None = None,
    parse: Parser = lambda lines: lines,
    scratch: str | None = None,
) -> DataFrame:
    """Like ``read_lines``, with a 1-based ``line_no`` per file and ``line_id`` in load order.

    A folder is scanned and parsed once, by ``number_lines``. The caller can pass a ``scratch``
    folder and delete it once the lines are no longer needed.
    """
    if is_table(path):
        return parse(_read_line_table(spark, path, dataset))
    scratch = scratch or allocate_run_folders(spark, "lines")["lines"]
    return number_lines(_read_folder(spark, path), parse, scratch)


def number_lines(lines: DataFrame, parse: Parser, scratch: str) -> DataFrame:
    """Parse and number the lines of a folder, or of one of its micro-batches, in file name order.

    The parsed lines are materialized in ``scratch`` with their position in their file split.
    Counting and numbering both read that copy, since another scan of the files may split them
    differently. The lines themselves are not shuffled.
    """
    parsed_df = parse(lines.withColumn("position", F.monotonically_increasing_id()))
    staged_df = materialize(parsed_df, scratch)
    split_stats = staged_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    global_running_count = F.sum("size").over(Window.orderBy(*_SPLIT_KEY_COLUMNS))
    file_running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy(*_SPLIT_KEY_COLUMNS)
    )
    offsets = split_stats.select(
        *_SPLIT_KEY_COLUMNS,
        (global_running_count - F.col("last")).alias("id_offset"),
        (file_running_count - F.col("last")).alias("no_offset"),
    )

    def apply_offset(offset_column: str) -> Column:
        missing_offset_error = F.raise_error(
            F.concat(F.lit("uncounted lines in "), "file_name")
        )
        return F.col("position") + F.coalesce(offset_column, missing_offset_error)

    return staged_df.join(
        broadcast_if_small(checkpoint_dataframe(offsets)),
        list(_SPLIT_KEY_COLUMNS),
        "left",
    ).select(
        apply_offset("id_offset").alias("line_id"),
        "file_name",
        apply_offset("no_offset").alias("line_no"),
        *staged_df.drop(*_SPLIT_KEY_COLUMNS, "position").columns,
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_name`` of an input with its ``uris``, without reading any line text."""
    if is_table(path):
        return (
            read_lines(spark, path)
            .select("file_name")
            .distinct()
            .withColumn("uris", F.array())
        )
    folder = resolve_current_version(spark, path)
    uris = files.list_input_uris(spark.read.text(folder, **_TEXT_OPTIONS))
    file_name = _file_name(spark, F.col("uri"), folder).alias("file_name")
    return uris.groupBy(file_name).agg(F.collect_list("uri").alias("uris"))


def read_listed_lines(spark: SparkSession, path: str, files_df: DataFrame) -> DataFrame:
    """Read the lines of a bounded subset of ``list_files``. No other file is listed or opened."""
    if is_table(path):
        min_name, max_name = files_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        in_range_df = read_lines(spark, path).where(
            F.col("file_name").between(min_name, max_name)
        )
        return in_range_df.join(F.broadcast(files_df), "file_name", "left_semi")
    uris = files_df.select(F.explode("uris")).collect()
    escaped_paths = [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri)) for (uri,) in uris
    ]
    lines = _select_line_columns(
        spark.read.text(escaped_paths, **_TEXT_OPTIONS),
        resolve_current_version(spark, path),
    )
    return lines.select("file_name", "line_text")


def stream_lines(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Stream ``line_text`` from existing and new files at ``path``.

    A line table also supplies ``line_id``; a folder supplies the columns ``number_lines`` needs.
    """
    if is_table(path):
        return stream_table(spark, path, LINE_FIELDS, max_bytes).select(
            "line_id", "line_text"
        )
    require_unversioned_path(spark, path)
    return _select_line_columns(
        file_stream(spark, max_bytes).text(path, **_TEXT_OPTIONS), path
    )


def relative_name(spark: SparkSession, uri: Column, folder: str) -> Column:
    """Return the path relative to ``folder``, or the full path if ``folder`` is a glob or a file."""
    prefix = unquote(urlsplit(files.qualify_uri(spark, folder)).path).rstrip("/") + "/"
    path = _percent_decode(F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", ""))
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def _file_name(spark: SparkSession, uri: Column, folder: str) -> Column:
    """Return the file name, mapping chunks from ``write_lines_by_file`` to their source file."""
    relative_path = relative_name(spark, uri, folder)
    chunk_pattern = rf"\A(?:.*/)?{SOURCE_FILE}=([^/]+)/piece=[0-9]+/[^/]+\z"
    source_name = _percent_decode(
        _percent_decode(F.regexp_extract(uri, chunk_pattern, 1))
    )
    return F.when(uri.rlike(chunk_pattern), source_name).otherwise(relative_path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _read_line_table(spark: SparkSession, path: str, dataset: str | None) -> DataFrame:
    if dataset is None:
        return read_table(spark, path, LINE_FIELDS)
    lines = read_table(spark, path, {**LINE_FIELDS, "dataset": "string"})
    return lines.where(F.isnull("dataset") | (F.col("dataset") == dataset)).select(
        *LINE_FIELDS
    )


def _read_folder(spark: SparkSession, path: str) -> DataFrame:
    folder = resolve_current_version(spark, path)
    return _select_line_columns(spark.read.text(folder, **_TEXT_OPTIONS), folder)


def _select_line_columns(scan: DataFrame, folder: str) -> DataFrame:
    line = F.col("value")
    uri = F.col("_metadata.file_path")
    return scan.select(
        _file_name(scan.sparkSession, uri, folder).alias("file_name"),
        uri.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )
