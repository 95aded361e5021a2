"""Text writers for results: tab-separated key and value groups, and CSV with a header."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.csv import DIALECT
from airtally.functions.text import join_fields, format_plain_decimal
from airtally.versions import VersionedFolder

SOURCE_FILE = "source_file"
PIECE_LINES = 1_000_000


def write_lines(df: DataFrame, line: Column, folder: VersionedFolder) -> None:
    """Write one UTF-8 line per row as a new version of the folder, preserving row order."""
    version = folder.begin()
    df.select(line).write.text(folder.path_of(version))
    folder.commit(version)


def write_lines_by_file(
    lines: DataFrame, line: Column, folder: VersionedFolder
) -> None:
    """Like ``write_lines`` for numbered lines, preserving each file's name and line order.

    Each file becomes a partition ``source_file=<name>`` of numbered chunks, so that tasks can write
    it in parallel. The line readers reassemble the chunks under the original file name.
    """
    chunk_id = F.lpad(F.floor(F.col("line_no") / PIECE_LINES).cast("string"), 13, "0")
    sorted_df = (
        lines.withColumns(
            {SOURCE_FILE: F.col("file_name"), "piece": chunk_id, "line": line}
        )
        .repartition(SOURCE_FILE, "piece")
        .sortWithinPartitions(SOURCE_FILE, "piece", "line_no")
        .select(SOURCE_FILE, "piece", "line")
    )
    version = folder.begin()
    sorted_df.write.partitionBy(SOURCE_FILE, "piece").text(folder.path_of(version))
    folder.commit(version)


def write_result_text(
    df: DataFrame, keys: Iterable[str], values: Iterable[str], path: str
) -> None:
    """Write ``key key<TAB>value value`` lines, the format that the saved-text loaders read."""
    dtypes = dict(df.dtypes)
    line = F.concat_ws("\t", join_fields(keys, dtypes), join_fields(values, dtypes))
    write_lines(df, line, VersionedFolder(df.sparkSession, path))


def write_result_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that each have a header row, as the bulk loader expects."""
    formatted_doubles = {
        name: format_plain_decimal(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    folder = VersionedFolder(df.sparkSession, path)
    version = folder.begin()
    df.withColumns(formatted_doubles).write.options(**DIALECT).csv(
        folder.path_of(version), header=True
    )
    folder.commit(version)
