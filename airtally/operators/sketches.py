"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.flights import valid_airports, with_known_delay

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def route_delay_percentiles(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate median and tail percentiles of arrival delay per route.

    Each estimate is an observed delay, with a rank error of at most ``flights / accuracy``.
    """
    estimates = F.percentile_approx("arr_delay", list(QUANTILES.values()), accuracy)
    return (
        with_known_delay(flights, "arr_delay")
        .groupBy(F.col("origin").alias("airport"), F.col("dest").alias("airport_to"))
        .agg(
            F.count("*").alias("flights"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def count_airport_services(flights: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the distinct (carrier, flight number, destination) ``services`` per origin airport.

    Each airport has one row per year and one with ``period`` set to ``ALL``, which merges the
    yearly HyperLogLog sketches. The standard error is about ``2 ** (-precision / 2)``.
    """
    service_hash = F.xxhash64(
        "carrier", F.octet_length("carrier"), "flight_num", "dest"
    )
    yearly_sketches = (
        valid_airports(flights)
        .dropna(subset=["flight_date", "carrier", "flight_num"])
        .groupBy(F.col("origin").alias("airport"), F.year("flight_date").alias("year"))
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(service_hash, precision).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("ALL")))
        )
        .groupBy("airport", "period")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("services"),
        )
    )
