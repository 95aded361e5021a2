"""Airport and route traffic counts. Flights with a missing date or delays are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.schedule import is_airport_code
from airtally.functions.text import matches
from airtally.operators.flights import airport_movements, valid_airports
from airtally.operators.ranking import TOP_K, top_k
from airtally.operators.saved_results import parse_result_text
from airtally.schema import Fields

COUNT_FIELDS: Fields = {"airport": "string", "movements": "bigint"}


def airport_traffic(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count departures plus arrivals per airport, as ``movements``."""
    return (
        airport_movements(flights)
        .groupBy(*by, "airport")
        .agg(F.count("*").alias("movements"))
    )


def route_traffic(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``flights`` per directed route."""
    return (
        valid_airports(flights)
        .groupBy(*by, "origin", "dest")
        .agg(F.count("*").alias("flights"))
    )


def traffic_from_counts(lines: DataFrame) -> DataFrame:
    """Sum saved ``airport<TAB>count`` lines per airport, skipping invalid airport codes."""
    counts = parse_result_text(lines, COUNT_FIELDS).where(
        is_airport_code(F.col("airport"))
    )
    return counts.groupBy("airport").agg(F.sum("movements").alias("movements"))


def traffic_from_popularity_list(lines: DataFrame) -> DataFrame:
    """Parse positive ``movements`` from ``count<TAB>airport`` lines, skipping all other lines."""
    count = F.substring_index("line_text", "\t", 1)
    is_valid_line = F.col("line_text").contains("\t") & matches(count, "[0-9]+")
    movements = lines.where(is_valid_line).select(
        count.try_cast("bigint").alias("movements")
    )
    return movements.where(F.col("movements") > 0)


def top_airports(
    traffic: DataFrame, k: int = TOP_K, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` busiest airports, breaking ties by descending airport code."""
    return top_k(traffic, [F.desc("movements"), F.desc("airport")], k, per)


def rank_airports(traffic: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Assign each airport a dense rank by traffic.

    If ``keep_ties`` is false, only the alphabetically first code per rank is kept. The window sorts
    distinct counts rather than airports, which limits it to sqrt(2N) rows for N movements.
    """
    if not keep_ties:
        traffic = traffic.groupBy("movements").agg(F.min("airport").alias("airport"))
    rank = F.row_number().over(Window.orderBy(F.desc("movements")))
    ranks = traffic.select("movements").distinct().withColumn("rank", rank)
    return traffic.join(ranks, "movements").select("rank", "airport", "movements")


def with_sliding_windows(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Explode each row into one per sliding window containing its ``day``, adding ``window_start``."""
    window_starts = F.sequence(F.date_sub("day", window_days - 1), F.col("day"))
    return daily_df.withColumn("window_start", F.explode(window_starts))


def top_airports_per_window(windowed_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top airports per window, from daily counts exploded by ``with_sliding_windows``."""
    totals = windowed_df.groupBy("window_start", "airport").agg(
        F.sum("movements").alias("movements")
    )
    return top_airports(totals, k, per=["window_start"])


def busiest_routes(flights: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all flights.

    The counts are exact. Partial aggregation already reduces each task's output to one row per
    route and, unlike a frequent-items sketch, does not require a final merge in a single task.
    """
    routes = route_traffic(flights)
    return routes.select(
        F.col("origin").alias("airport"),
        F.col("dest").alias("airport_to"),
        "flights",
        routes.agg(F.sum("flights")).scalar().alias("total_flights"),
    ).where(F.col("flights") / F.col("total_flights") >= min_share)
