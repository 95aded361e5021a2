"""Punctuality metrics and rankings by carrier, route, airport and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.delays import (
    LATE_MINUTES,
    finite_or_null,
    mean_delay,
    mean_from_totals,
)
from airtally.operators.delays import (
    ORIGIN_CARRIER_DEPARTURE,
    REPORT_SCALE,
    ROUTE_ARRIVAL,
    ROUTE_DEPARTURE,
    DelayMeasure,
    summarize_delays,
)
from airtally.operators.flights import completed_flights, valid_airports
from airtally.operators.ranking import TOP_K, top_k
from airtally.session import checkpoint_dataframe

DAYS_PER_WEEK = 7


def carrier_ranking_history(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` carriers by cumulative mean arrival delay for each month with flights.

    ``previous_rank`` is the carrier's rank among all carriers in the previous month.
    """
    measure = DelayMeasure("arr_delay", {"carrier": "carrier", "month": "month"})
    monthly_totals = checkpoint_dataframe(
        measure.totals(flights.withColumn("month", F.trunc("flight_date", "MM")))
    )

    carrier_window = Window.partitionBy("carrier").orderBy("month")
    running_totals = monthly_totals.withColumns(
        {
            "flights": F.sum("flights").over(carrier_window),
            "ticks": F.sum("ticks").over(carrier_window),
            "next_month": F.lead("month").over(carrier_window),
        }
    )

    def is_in_effect(month: Column) -> Column:
        valid_until = F.col("next_month")
        return (month >= F.col("month")) & (
            valid_until.isNull() | (month < valid_until)
        )

    # Forward-fill each carrier's totals until its next active month. The collected array stays
    # small because it has at most one entry per calendar month.
    months = monthly_totals.agg(F.collect_set("month")).scalar()
    cumulative_means = (
        measure.means_of_totals(running_totals, scale=None)
        .withColumn("months", months)
        .withColumn("month_start", F.explode(F.filter("months", is_in_effect)))
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy("arr_delay", "carrier")
    )
    previous_rank = F.lag("rank").over(
        Window.partitionBy("carrier").orderBy("month_start")
    )
    return (
        cumulative_means.select(
            "month_start", rank.alias("rank"), "carrier", "flights", "arr_delay"
        )
        .withColumn("previous_rank", previous_rank)
        .where(F.col("rank") <= k)
    )


def weekday_slot_punctuality(flights: DataFrame) -> DataFrame:
    """Rank weekdays (Monday = 1) by mean arrival delay within ``AM``, ``PM`` and ``ALL``."""
    measure = DelayMeasure("arr_delay", {"am_or_pm": "am_or_pm", "weekday": "weekday"})
    with_weekday = completed_flights(flights).withColumn(
        "weekday", F.weekday("flight_date") + 1
    )
    totals = (
        measure.totals(with_weekday)
        .withColumn("am_or_pm", F.explode(F.array("am_or_pm", F.lit("ALL"))))
        .groupBy("am_or_pm", "weekday")
        .agg(F.sum("flights").alias("flights"), F.sum("ticks").alias("ticks"))
    )
    means = measure.means_of_totals(totals)
    return top_k(means, ["arr_delay", "weekday"], DAYS_PER_WEEK, per=["am_or_pm"])


def route_direction_gap(flights: DataFrame) -> DataFrame:
    """Return each direction's mean arrival delay, and their ``gap``, for bidirectional routes."""
    src, dst = F.col("airport"), F.col("airport_to")
    return (
        ROUTE_ARRIVAL.means(flights, scale=None)
        .groupBy(
            F.least(src, dst).alias("airport_a"),
            F.greatest(src, dst).alias("airport_b"),
        )
        .agg(
            F.max(F.when(src < dst, F.col("flights"))).alias("flights_ab"),
            F.max(F.when(src < dst, F.col("arr_delay"))).alias("delay_ab"),
            F.max(F.when(src > dst, F.col("flights"))).alias("flights_ba"),
            F.max(F.when(src > dst, F.col("arr_delay"))).alias("delay_ba"),
        )
        .withColumn("gap", F.col("delay_ab") - F.col("delay_ba"))
        .where(F.col("gap").isNotNull())
    )


def carrier_reliability(flights: DataFrame) -> DataFrame:
    """Return each carrier's mean arrival delay, on-time rate, cancellations and diversions.

    A flight without an arrival delay is ``diverted`` if it has a departure delay and otherwise
    ``cancelled``. Both are excluded from the mean but count against ``on_time_share``.
    """
    dep_delay = finite_or_null(F.col("dep_delay"))
    arr_delay = finite_or_null(F.col("arr_delay"))
    return (
        valid_airports(flights)
        .where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(arr_delay.isNull() & dep_delay.isNull()).alias("cancelled"),
            F.count_if(arr_delay.isNull() & dep_delay.isNotNull()).alias("diverted"),
            (F.count_if(arr_delay < LATE_MINUTES) / F.count("*")).alias(
                "on_time_share"
            ),
            mean_delay(arr_delay, REPORT_SCALE).alias("arr_delay"),
        )
    )


def rank_reliable_destinations(
    flights: DataFrame, k: int = TOP_K, prior_flights: int = 25
) -> DataFrame:
    """Return each origin's ``k`` most punctual destinations by smoothed mean departure delay.

    Raw means tend to favour routes flown only once or twice. ``expected_delay`` shrinks each
    route's mean towards its origin's overall mean, with a prior weight of ``prior_flights``.
    """
    origin_window = Window.partitionBy("airport")
    origin_mean_ticks = F.sum("ticks").over(origin_window) / F.sum("flights").over(
        origin_window
    )
    expected_delay = mean_from_totals(
        F.col("ticks") + prior_flights * origin_mean_ticks,
        F.col("flights") + prior_flights,
    )
    totals = ROUTE_DEPARTURE.totals(flights).withColumn(
        "expected_delay", expected_delay
    )
    means = ROUTE_DEPARTURE.means_of_totals(totals)
    # Round so that floating-point error does not break ties between routes.
    return top_k(
        means, [F.round("expected_delay", 9), "airport_to"], k, per=["airport"]
    )


def airport_scorecard(flights: DataFrame) -> DataFrame:
    """Return one row per airport with its traffic, delays, and most punctual carrier and route."""
    summary = checkpoint_dataframe(summarize_delays(flights))

    def compute_mean(delay_col: str) -> Column:
        totals = F.sum(f"{delay_col}_ticks"), F.sum(f"{delay_col}_flights")
        return mean_from_totals(*totals, REPORT_SCALE).alias(delay_col)

    def get_most_punctual(
        measure: DelayMeasure, key_col: str, output_col: str
    ) -> DataFrame:
        best = F.min(F.struct("dep_delay", key_col))[key_col]
        return (
            measure.means_of_summary(summary)
            .groupBy("airport")
            .agg(best.alias(output_col))
        )

    outbound = summary.groupBy(F.col("origin").alias("airport")).agg(
        F.sum("flights").alias("departures"),
        F.count_distinct("dest").alias("destinations"),
        compute_mean("dep_delay"),
    )
    inbound = summary.groupBy(F.col("dest").alias("airport")).agg(
        F.sum("flights").alias("arrivals"), compute_mean("arr_delay")
    )
    best_carriers = get_most_punctual(
        ORIGIN_CARRIER_DEPARTURE, "carrier", "best_carrier"
    )
    best_destinations = get_most_punctual(
        ROUTE_DEPARTURE, "airport_to", "best_destination"
    )
    count_cols = ["departures", "arrivals", "destinations"]
    return (
        outbound.join(best_carriers, "airport", "left")
        .join(best_destinations, "airport", "left")
        .join(inbound, "airport", "full")
        .fillna(0, count_cols)
        .select(
            "airport",
            *count_cols,
            "dep_delay",
            "arr_delay",
            "best_carrier",
            "best_destination",
        )
    )
