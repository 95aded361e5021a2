"""Jobs that aggregate flights into counts, means and rankings, and write the results as text.

Each line is ``keys<TAB>values``, with space-separated fields on either side of the tab.
``load_saved_results`` and ``top_airports_from_counts`` read this format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import files
from airtally.operators import delays, traffic
from airtally.operators.best_flights import best_flights
from airtally.operators.ranking import TOP_K
from airtally.operators.raw import parse_flights
from airtally.schema import BEST_FLIGHTS, ONTIME_LAYOUT, RawLayout
from airtally.session import checkpoint_dataframe
from airtally.sinks.text import write_result_text
from airtally.sources.lines import read_lines
from airtally.sources.tables import read_flights


def top_airports(
    spark: SparkSession,
    raw: str,
    output: str,
    k: int = TOP_K,
    layout: RawLayout = ONTIME_LAYOUT,
) -> DataFrame:
    """Find the busiest airports by total arrivals and departures in raw CSV files.

    Writes all airport counts to ``output/counts`` and the top ``k`` to ``output/top``.
    """
    counts = checkpoint_dataframe(
        traffic.airport_traffic(parse_flights(read_lines(spark, raw), layout))
    )
    write_result_text(counts, ["airport"], ["movements"], files.join(output, "counts"))
    return _write_top_airports(counts, k, files.join(output, "top"))


def top_airports_from_counts(
    spark: SparkSession, counts: str, output: str, k: int = TOP_K
) -> DataFrame:
    """Find the busiest airports in saved count files, which may contain invalid keys."""
    totals = checkpoint_dataframe(
        traffic.traffic_from_counts(read_lines(spark, counts, "airport_counts"))
    )
    return _write_top_airports(totals, k, output)


def rank_airports(
    spark: SparkSession, flights: str, output: str, keep_ties: bool = True
) -> DataFrame:
    """Write all airports in the flight table as ``count<TAB>airport``, busiest first."""
    counts = traffic.airport_traffic(read_flights(spark, flights))
    return _write_popularity_list(counts, output, keep_ties)


def rank_saved_counts(spark: SparkSession, counts: str, output: str) -> DataFrame:
    """Write the ``rank_airports`` output from saved count files, which may contain invalid keys."""
    totals = traffic.traffic_from_counts(read_lines(spark, counts, "airport_counts"))
    return _write_popularity_list(
        totals.where(F.col("movements") > 0), output, keep_ties=True
    )


def top_carriers(
    spark: SparkSession,
    raw: str,
    output: str,
    k: int = TOP_K,
    layout: RawLayout = ONTIME_LAYOUT,
) -> DataFrame:
    """Find the carriers with the lowest mean arrival delay in raw CSV files.

    Writes all carrier means to ``output/means`` and the top ``k`` to ``output/top``.
    """
    means = _save_means(
        spark, delays.CARRIER_ARRIVAL, raw, files.join(output, "means"), layout
    )
    top = delays.top_carriers(means, k)
    write_result_text(top, ["carrier"], ["arr_delay"], files.join(output, "top"))
    return top


def origin_carrier_departure_delay(
    spark: SparkSession, raw: str, output: str, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Save the mean departure delay per origin and carrier from raw CSV files."""
    return _save_means(spark, delays.ORIGIN_CARRIER_DEPARTURE, raw, output, layout)


def route_departure_delay(
    spark: SparkSession, raw: str, output: str, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Save the mean departure delay per directed route from raw CSV files."""
    return _save_means(spark, delays.ROUTE_DEPARTURE, raw, output, layout)


def route_arrival_delay(
    spark: SparkSession, raw: str, output: str, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Save the mean arrival delay per directed route from raw CSV files."""
    return _save_means(spark, delays.ROUTE_ARRIVAL, raw, output, layout)


def best_flights_of_year(
    spark: SparkSession,
    raw: str,
    year: int,
    output: str,
    layout: RawLayout = ONTIME_LAYOUT,
) -> DataFrame:
    """Save the best flight per route, date and AM/PM slot from one year's raw CSV files.

    Files are selected only by name (``*<year>*.csv``); non-matching files are never opened.
    """
    file_name = F.col("file_name")
    year_str = str(year)
    # The first filter can be pushed down to any scan; the second excludes paths where the year
    # appears only in a directory name.
    lines = (
        read_lines(spark, raw)
        .where(file_name.contains(year_str) & file_name.endswith(".csv"))
        .where(F.substring_index(file_name, "/", -1).contains(year_str))
    )
    catalogue_df = checkpoint_dataframe(best_flights(parse_flights(lines, layout)))
    write_result_text(catalogue_df, BEST_FLIGHTS.keys, BEST_FLIGHTS.values, output)
    return catalogue_df


def _save_means(
    spark: SparkSession,
    measure: delays.DelayMeasure,
    raw: str,
    output: str,
    layout: RawLayout,
) -> DataFrame:
    flights = parse_flights(read_lines(spark, raw), layout)
    means = checkpoint_dataframe(measure.means(flights).drop("flights"))
    write_result_text(means, measure.keys, [measure.delay], output)
    return means


def _write_popularity_list(
    counts: DataFrame, output: str, keep_ties: bool
) -> DataFrame:
    ranking = traffic.rank_airports(checkpoint_dataframe(counts), keep_ties)
    write_result_text(
        ranking.orderBy("rank", "airport"), ["movements"], ["airport"], output
    )
    return ranking


def _write_top_airports(counts: DataFrame, k: int, output: str) -> DataFrame:
    top = traffic.top_airports(counts, k)
    write_result_text(top, ["airport"], ["movements"], output)
    return top
