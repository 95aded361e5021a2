"""Path searches over the route network.

Flights are first aggregated by route, or by route and day, so only that scan scales with the
number of flights. The searches then run as iterative joins and checkpoint intermediate state.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.delays import TICKS_PER_MINUTE, to_ticks
from airtally.operators.flights import valid_airports, with_known_delay
from airtally.operators.joins import broadcast_if_small, fits_broadcast
from airtally.session import checkpoint_dataframe, get_shuffle_partitions
from airtally.watchlists import STOPOVER_DAYS

PASSES_PER_CHECKPOINT = 4


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of ``legs`` from each airport to every other reachable airport."""
    routes = checkpoint_dataframe(
        _drop_self_loops(flights).select("origin", "dest").distinct()
    )

    def add_leg(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn("next_cost", F.col("cost") + 1)

    return _shortest_paths(routes, F.lit(1), add_leg).withColumnRenamed("cost", "legs")


def earliest_arrival(
    flights: DataFrame, start: date, stay_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Return the earliest ``arrival_date`` from each airport to every other reachable airport.

    Itineraries depart on or after ``start``, use only flights that arrived, and allow at
    least ``stay_days`` at each stopover.
    """
    eligible = with_known_delay(flights, "arr_delay").where(
        F.col("flight_date") >= start
    )
    # Each array has at most one entry per calendar day, regardless of the route's traffic.
    timetables = checkpoint_dataframe(
        _drop_self_loops(eligible)
        .select("origin", "dest", "flight_date")
        .distinct()
        .groupBy("origin", "dest")
        .agg(F.sort_array(F.collect_list("flight_date")).alias("days"))
    )
    max_days = timetables.agg(F.max(F.array_size("days"))).first()[0] or 1

    def find_next_flight(df: DataFrame) -> DataFrame:
        # Binary search the timetable, unrolled so that it compiles with the surrounding join.
        earliest_departure = F.date_add("cost", stay_days)
        offset = F.col("missed")
        df = df.withColumn("missed", F.lit(0))
        for stride in (2**power for power in reversed(range(max_days.bit_length()))):
            is_too_early = F.get("days", offset + (stride - 1)) < earliest_departure
            df = df.withColumn(
                "missed", offset + F.when(is_too_early, stride).otherwise(0)
            )
        return df.withColumn("next_cost", F.get("days", offset))

    paths = _shortest_paths(timetables, F.get("days", 0), find_next_flight)
    return paths.withColumnRenamed("cost", "arrival_date")


def best_multi_leg_trips(
    flights: DataFrame, max_legs: int = 5, gap_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Return the minimum trip ``total_delay`` per origin, start date and number of ``legs``.

    Consecutive legs are exactly ``gap_days`` apart. Dynamic programming avoids enumerating all
    trips: the best n-leg trip is one flight plus the best (n - 1)-leg trip from its destination.
    """
    departure_keys = ["start_date", "origin"]
    edges = checkpoint_dataframe(
        with_known_delay(flights, "arr_delay")
        .where(F.col("flight_date").isNotNull())
        .groupBy("origin", "dest", F.col("flight_date").alias("start_date"))
        .agg(to_ticks(F.min("arr_delay")).alias("ticks"))
        # Cluster by departure once, so partial aggregation shrinks the shuffle at every level.
        .repartition(get_shuffle_partitions(flights.sparkSession), *departure_keys)
        .sortWithinPartitions(departure_keys)
    )

    def select_best(trips: DataFrame, ticks: Column, dest_col: str) -> DataFrame:
        trip = F.struct(ticks.alias("ticks"), F.col(dest_col).alias("final_airport"))
        return checkpoint_dataframe(
            trips.groupBy(departure_keys).agg(F.min(trip).alias("tour"))
        )

    levels = [select_best(edges, F.col("ticks"), "dest")]
    # Every longer trip extends a shorter one, so no level has more rows than the first.
    can_broadcast = fits_broadcast(levels[0])
    while len(levels) < max_legs:
        onward = levels[-1].select(
            F.col("origin").alias("dest"),
            F.date_sub("start_date", gap_days).alias("start_date"),
            "tour",
        )
        trips = edges.join(
            F.broadcast(onward) if can_broadcast else onward, ["dest", "start_date"]
        )
        levels.append(
            select_best(
                trips, F.col("ticks") + F.col("tour.ticks"), "tour.final_airport"
            )
        )

    numbered = (
        level.withColumn("legs", F.lit(n)) for n, level in enumerate(levels, start=1)
    )
    return reduce(DataFrame.union, numbered).select(
        "origin",
        "start_date",
        "legs",
        (F.col("tour.ticks") / TICKS_PER_MINUTE).alias("total_delay"),
        "tour.final_airport",
    )


def _drop_self_loops(flights: DataFrame) -> DataFrame:
    return valid_airports(flights).where(F.col("origin") != F.col("dest"))


def _shortest_paths(
    routes: DataFrame,
    initial_cost: Column,
    add_next_cost: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum ``cost`` per ``origin`` and ``dest`` by relaxing edges to convergence.

    ``initial_cost`` is the cost of a direct route. ``add_next_cost`` receives paths joined to
    outgoing routes and adds ``next_cost``, which is null where a route cannot be taken.

    Each pass extends only the paths improved by the previous pass. Paths are partitioned by
    origin, which never changes, so passes need no shuffle when the routes are broadcast.
    """
    route_edges = routes.withColumnsRenamed({"origin": "stop", "dest": "next_stop"})
    # A row with a null next_stop preserves the existing path alongside its extensions.
    passthrough = route_edges.select("stop").distinct()
    edges = broadcast_if_small(
        checkpoint_dataframe(
            route_edges.unionByName(passthrough, allowMissingColumns=True)
        )
    )

    is_passthrough = F.isnull("next_stop")
    cost = F.col("cost")
    min_cost = F.min(F.when(is_passthrough, cost).otherwise(F.col("next_cost")))
    improved = ~min_cost.eqNullSafe(F.min(F.when(is_passthrough, cost)))

    def relax(paths: DataFrame) -> DataFrame:
        # Unimproved paths get a join key that matches no stop. Null keys would cause skew.
        join_key = F.when(F.col("improved"), F.col("dest")).otherwise(
            F.concat("origin", "dest")
        )
        return (
            add_next_cost(paths.join(edges, join_key == F.col("stop"), "left"))
            .groupBy("origin", F.coalesce("next_stop", "dest").alias("dest"))
            .agg(min_cost.alias("cost"), improved.alias("improved"))
        )

    direct_paths = routes.select("origin", "dest", initial_cost.alias("cost"))
    paths = direct_paths.withColumn("improved", F.lit(True))
    while not paths.where("improved").isEmpty():
        paths = paths.repartition(get_shuffle_partitions(routes.sparkSession), "origin")
        for _ in range(PASSES_PER_CHECKPOINT):
            paths = relax(paths)
        paths = checkpoint_dataframe(paths)
    return paths.where(cost.isNotNull() & (F.col("origin") != F.col("dest"))).drop(
        "improved"
    )
