"""Two-leg trips. Flights are reduced to the best per leg before the legs are joined.

Under the ``am_pm`` rule, a trip is a morning flight followed by an afternoon flight ``gap_days``
later. The ``any`` rule uses the best flight of each day. The two legs are selected independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.schedule import is_airport_code
from airtally.operators.best_flights import (
    DAY_KEY,
    SLOT_KEY,
    best_flight_of_day,
    best_of_each_day,
    flight_sort_key,
    half_day_winners,
)
from airtally.operators.flights import filter_routes, valid_airports
from airtally.operators.joins import lookup_requests, fits_hash_tables
from airtally.schema import BEST_FLIGHTS, LEG_REQUEST_FIELDS
from airtally.session import (
    checkpoint_dataframe,
    get_int_setting,
    get_shuffle_partitions,
)
from airtally.sources.tables import create_literal_df
from airtally.watchlists import STOPOVER_DAYS, Route, Trip

# The half-days that each rule allows for the first and for the second leg.
TRIP_RULES = {
    "am_pm": (("AM",), ("PM",)),
    "any": (("AM", "PM"), ("AM", "PM")),
}

HUB_SPLITS_SETTING = "spark.airtally.hubSplits"
DEFAULT_HUB_SPLITS = 4
"""Number of salt buckets per stopover airport and start date."""


def build_two_leg_trips(
    catalogue: DataFrame, rule: str = "am_pm", gap_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Build all two-leg trips from the catalogue, including round trips.

    The result is far larger than the catalogue and skewed towards a few hubs, so the join key
    includes the start date and a salt hashed from the origin. An explicit partition count prevents
    Spark from coalescing partitions based on their small input size.
    """
    join_keys = ["stopover", "start_date", "split"]
    num_partitions = get_shuffle_partitions(catalogue.sparkSession)
    num_salts = get_int_setting(
        catalogue.sparkSession, HUB_SPLITS_SETTING, DEFAULT_HUB_SPLITS
    )
    origin_salt = F.pmod(F.hash("origin"), F.lit(num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    best_flights = best_of_each_day(catalogue) if rule == "any" else catalogue
    first_legs, second_legs = _build_leg_candidates(
        best_flights, flight_sort_key(), rule, gap_days
    )
    first_legs = first_legs.withColumn("split", origin_salt)
    second_legs = second_legs.withColumn("split", all_salts)
    return (
        first_legs.repartition(num_partitions, *join_keys)
        .join(
            second_legs.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .select("origin", "stopover", "dest", "start_date", *_trip_columns())
    )


def explode_request_legs(
    requests: DataFrame, gap_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Explode each complete trip request into one row per leg, numbered by ``leg_no``."""

    def build_leg(leg_no: int, origin_col: str, dest_col: str, day: Column) -> Column:
        values = (F.lit(leg_no), F.col(origin_col), F.col(dest_col), day)
        return F.struct(
            *(value.alias(name) for value, name in zip(values, ("leg_no", *DAY_KEY)))
        )

    legs = F.array(
        build_leg(1, "origin", "stopover", F.col("start_date")),
        build_leg(2, "stopover", "dest", F.date_add("start_date", gap_days)),
    )
    return requests.where(_is_complete_request()).select("*", F.inline(legs))


def find_affected_requests(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requests with a leg matching a catalogue row's route and date, possibly duplicated."""
    return lookup_requests(explode_request_legs(requests), catalogue, DAY_KEY).select(
        *requests.columns
    )


def requested_trips(
    candidates: DataFrame,
    requests: DataFrame,
    rules: Sequence[str] = tuple(TRIP_RULES),
    gap_days: int = STOPOVER_DAYS,
) -> DataFrame:
    """Return the best trip per request and ``trip_rule``, where both legs have a flight."""

    def select_best_leg(leg_no: int, rule: str) -> Column:
        best_allowed = F.array_min(F.array(*TRIP_RULES[rule][leg_no - 1]))
        return F.min(F.when(F.col("leg_no") == leg_no, best_allowed))

    def build_trip(rule: str) -> Column:
        first_leg = select_best_leg(1, rule).alias("first")
        second_leg = select_best_leg(2, rule).alias("second")
        return F.struct(F.lit(rule).alias("trip_rule"), first_leg, second_leg)

    legs = explode_request_legs(requests, gap_days).select(
        "request_id", "leg_no", *DAY_KEY
    )
    return (
        lookup_requests(legs, candidates, DAY_KEY, half_day_winners)
        .groupBy("request_id")
        .agg(F.array(*map(build_trip, rules)).alias("trips"))
        .select("request_id", F.inline("trips"))
        .dropna(subset=["first", "second"])
        .select("request_id", "trip_rule", *_trip_columns())
    )


def find_unanswered_requests(
    candidates: DataFrame, requests: DataFrame, gap_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Return requests with no matching trip under any rule, each with a ``reason``.

    The reason is ``incomplete`` if the request lacks a date or a valid airport code. Otherwise it
    is ``no_first_leg``, ``no_second_leg`` or ``no_legs``.
    """
    legs = explode_request_legs(requests, gap_days).select(
        "request_id", "leg_no", *DAY_KEY
    )
    matched_legs = lookup_requests(
        legs, candidates.select(*DAY_KEY), DAY_KEY, DataFrame.distinct
    )
    has_first_leg, has_second_leg = (
        F.count_if(F.col("leg_no") == leg_no) > 0 for leg_no in (1, 2)
    )
    reason = (
        F.when(~F.bool_or("is_complete"), "incomplete")
        .when(~has_first_leg & ~has_second_leg, "no_legs")
        .when(~has_first_leg, "no_first_leg")
        .when(~has_second_leg, "no_second_leg")
    )
    return (
        requests.select(
            "request_id", _is_complete_request().eqNullSafe(True).alias("is_complete")
        )
        .unionByName(
            matched_legs.select("request_id", "leg_no"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(reason.alias("reason"))
        .dropna()
    )


def find_best_trip_legs(catalogue: DataFrame, trips: Sequence[Trip]) -> DataFrame:
    """Return the day's best flight for each leg of a few trips, even if the other leg has none."""
    legs = [leg for trip in trips for leg in trip.legs()]
    requests = create_literal_df(
        catalogue.sparkSession,
        ((i, *leg) for i, leg in enumerate(legs)),
        LEG_REQUEST_FIELDS,
    )
    route_flights = filter_routes(
        catalogue, (Route(*leg[:2]) for leg in legs), DAY_KEY[:2]
    )
    leg_index = F.col("request_id")
    return best_flight_of_day(route_flights, requests).select(
        (F.floor(leg_index / 2) + 1).cast("int").alias("trip_no"),
        (leg_index % 2 + 1).cast("int").alias("leg_no"),
        *BEST_FLIGHTS.fields,
    )


def find_best_stopover(
    candidates: DataFrame, requests: DataFrame, gap_days: int = STOPOVER_DAYS
) -> DataFrame:
    """Return each request's lowest-delay ``am_pm`` stopover and the number of ``options``.

    Requests are deduplicated by route and start date before the joins. Only airports with a flight
    from the origin that morning are considered as stopovers.
    """
    request_keys = ["origin", "dest", "start_date"]
    delay = F.col("arr_delay")
    slots = checkpoint_dataframe(
        candidates.groupBy(*SLOT_KEY).agg(F.min(delay).alias("arr_delay"))
    )
    valid_requests = valid_airports(requests).select("request_id", *request_keys)
    total_delay = (F.col("first") + F.col("second")).alias("total_delay")
    # Options far outnumber slots, so use a hash join if the slots fit in memory to avoid a sort.
    join_hint = "shuffle_hash" if fits_hash_tables(slots) else "merge"
    first_legs, second_legs = (
        leg.hint(join_hint)
        for leg in _build_leg_candidates(slots, delay, "am_pm", gap_days)
    )
    best_stopovers = (
        valid_requests.select(request_keys)
        .distinct()
        .join(first_legs, ["origin", "start_date"])
        .where(
            (F.col("stopover") != F.col("origin"))
            & (F.col("stopover") != F.col("dest"))
        )
        .join(second_legs, ["stopover", "dest", "start_date"])
        .groupBy(request_keys)
        .agg(
            F.min(F.struct(total_delay, "stopover")).alias("best"),
            F.count("*").alias("options"),
        )
    )
    return lookup_requests(valid_requests, best_stopovers, request_keys).select(
        "request_id", "best.stopover", "best.total_delay", "options"
    )


def _is_complete_request() -> Column:
    has_origin, has_stopover, has_dest = (
        is_airport_code(F.col(n)) for n in ("origin", "stopover", "dest")
    )
    return has_origin & has_stopover & has_dest & F.col("start_date").isNotNull()


def _build_leg_candidates(
    slots: DataFrame, flight: Column, rule: str, gap_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate ``first`` and ``second`` legs, both keyed by the trip's start date."""
    first_half_days, second_half_days = TRIP_RULES[rule]
    first_legs = slots.where(F.col("am_or_pm").isin(*first_half_days)).select(
        F.col("airport_from").alias("origin"),
        F.col("airport_to").alias("stopover"),
        F.col("given_date").alias("start_date"),
        flight.alias("first"),
    )
    second_legs = slots.where(F.col("am_or_pm").isin(*second_half_days)).select(
        F.col("airport_from").alias("stopover"),
        F.col("airport_to").alias("dest"),
        F.date_sub("given_date", gap_days).alias("start_date"),
        flight.alias("second"),
    )
    return first_legs, second_legs


def _trip_columns() -> list[Column]:
    suffixes = {
        "carrier": "carrier",
        "flight_num": "flight_num",
        "departure_time": "time",
        "arr_delay": "delay",
    }
    leg_columns = [
        F.col(leg)[field].alias(f"{leg}_{suffix}")
        for leg in ("first", "second")
        for field, suffix in suffixes.items()
    ]
    return [
        *leg_columns,
        (F.col("first.arr_delay") + F.col("second.arr_delay")).alias("total_delay"),
    ]
