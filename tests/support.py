"""Test helpers for reading and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from airtally.sources.tables import create_literal_df
from airtally.versions import resolve_current_version
from tests.builders import Flight


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column expression to each value."""
    df = create_literal_df(spark, zip(values), {"value": data_type})
    return [row[0] for row in df.select(expression(df["value"])).collect()]


def saved_lines(spark: SparkSession, path: Path | str) -> list[str]:
    """Read the lines of a job's current text output version, in part-file order."""
    parts = sorted(Path(resolve_current_version(spark, str(path))).rglob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_valid_flights(data_dir: str) -> list[Flight]:
    """Read flights whose airport codes are both valid, replacing non-finite delays with None."""

    def finite_or_none(delay: float | None) -> float | None:
        return delay if delay is not None and abs(delay) < float("inf") else None

    return [
        flight._replace(
            dep_delay=finite_or_none(flight.dep_delay),
            arr_delay=finite_or_none(flight.arr_delay),
        )
        for flight in (Flight(**row) for row in read_table_rows(data_dir, "flights"))
        if len(flight.origin or "") == len(flight.dest or "") == 3
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that rows match DuckDB's in any order, comparing doubles to 11 significant digits."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = _to_multiset(cursor.fetchall())
    assert sorted(df.columns) == sorted(columns)
    actual = _to_multiset(df.select(*columns).collect())
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (unexpected, missing) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )
