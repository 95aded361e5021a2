"""Flight delay models. Each scans the flights once and is fitted on aggregates."""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.delays import LATE_MINUTES, is_finite, mean_from_totals
from airtally.operators.delays import ORIGIN_CARRIER_DEPARTURE
from airtally.operators.flights import completed_flights, with_known_delay
from airtally.operators.joins import broadcast_if_small
from airtally.session import checkpoint_dataframe
from airtally.sources.tables import create_literal_df

SCHEDULE = ("origin", "dest", "flight_date", "carrier", "sched_dep_time")
INTERCEPT_TERM = "any"


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each carrier.

    A negative ``intercept``, or a ``slope`` below 1, means time made up in the air.
    """
    delay_cols = ("arr_delay", "dep_delay")
    arrivals_vary = F.min("arr_delay") < F.max("arr_delay")
    return (
        with_known_delay(flights, "arr_delay")
        .where(is_finite(F.col("dep_delay")) & F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            F.count("*").alias("flights"),
            F.regr_intercept(*delay_cols).alias("intercept"),
            F.regr_slope(*delay_cols).alias("slope"),
            F.when(arrivals_vary, F.regr_r2(*delay_cols)).alias("r_squared"),
            (F.min("dep_delay") < F.max("dep_delay")).alias("departures_vary"),
        )
        .where("departures_vary")
        .drop("departures_vary")
    )


def adjusted_carrier_delay(flights: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Estimate each carrier's ``effect`` on departure delay, controlling for origin airport.

    Delay is modelled as an origin effect plus a carrier effect, with a ridge penalty on the carrier
    effect only. The least-squares fit needs only totals per origin and carrier. Demeaning by origin
    eliminates the origin effects, and the conjugate gradient method solves for the carrier effects
    to within ``tolerance`` minutes. Each iteration is a Spark aggregation that collects only one
    value per carrier to the driver, regardless of the number of airports and carriers.
    """
    spark = flights.sparkSession
    totals = checkpoint_dataframe(ORIGIN_CARRIER_DEPARTURE.totals(flights))
    weight = F.col("flights")
    origin_window = Window.partitionBy("airport")
    origin_flights = F.sum(weight).over(origin_window)
    carrier_codes = sorted(
        code for (code,) in totals.select("carrier").distinct().collect()
    )

    def sum_by_carrier(df: DataFrame, value: Column) -> np.ndarray:
        weighted = df.select("carrier", (weight * value).alias("part"))
        sums = dict(weighted.groupBy("carrier").sum("part").collect())
        return np.array([sums[code] for code in carrier_codes])

    def demean_by_origin(value: Column) -> Column:
        return value - F.sum(weight * value).over(origin_window) / origin_flights

    def to_effects_df(effects: np.ndarray) -> DataFrame:
        fields = {"carrier": "string", "effect": "double"}
        return create_literal_df(spark, zip(carrier_codes, effects.tolist()), fields)

    def matvec(effects: np.ndarray) -> np.ndarray:
        with_effects = totals.join(to_effects_df(effects), "carrier")
        return sum_by_carrier(with_effects, demean_by_origin(F.col("effect"))) + effects

    rhs = sum_by_carrier(
        totals, demean_by_origin(mean_from_totals(F.col("ticks"), weight))
    )
    diagonal = sum_by_carrier(totals, 1 - weight / origin_flights) + 1
    carriers = totals.groupBy("carrier").agg(
        F.sum("flights").alias("flights"),
        mean_from_totals(F.sum("ticks"), F.sum("flights")).alias("raw_delay"),
    )
    return carriers.join(
        to_effects_df(_solve_conjugate_gradient(matvec, rhs, diagonal, tolerance)),
        "carrier",
    )


def fit_lateness_model(flights: DataFrame, prior_flights: float = 100.0) -> DataFrame:
    """Fit a naive Bayes model of late arrival, with an additive ``log_odds`` per ``term``.

    The intercept term holds the overall log-odds. Every other term holds an offset from it,
    smoothed with ``prior_flights`` pseudo-counts at the overall rate to shrink rare categories.
    """
    counts = checkpoint_dataframe(
        _with_full_schedule(flights)
        .withColumn(
            "term", F.explode(F.array(F.lit(INTERCEPT_TERM), *_schedule_terms()))
        )
        .groupBy("term")
        .agg(*_late_counts())
    )
    is_intercept = F.col("term") == INTERCEPT_TERM
    late = F.col("late_flights")
    total = F.col("flights")
    overall_rate = counts.where(is_intercept).select((late + 1) / (total + 2)).scalar()
    prior = F.col("overall")
    offset = _logit((late + prior_flights * prior) / (total + prior_flights)) - _logit(
        prior
    )
    log_odds = F.when(is_intercept, _logit(prior)).otherwise(offset).alias("log_odds")
    return checkpoint_dataframe(
        counts.withColumn("overall", overall_rate).select("term", log_odds)
    )


def score_lateness(schedule: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` of arriving late. Terms unseen in training contribute zero."""
    weights = broadcast_if_small(model)
    intercept = model.where(F.col("term") == INTERCEPT_TERM).select("log_odds").scalar()
    scored = schedule.withColumn("score", F.coalesce(intercept, F.lit(0.0)))
    for term in _schedule_terms():
        scored = (
            scored.withColumn("term", term)
            .join(weights, "term", "left")
            .withColumn("score", F.col("score") + F.coalesce("log_odds", F.lit(0.0)))
            .drop("log_odds")
        )
    # Clip the log-odds so the probability stays distinct from 0 and 1 in double precision.
    score = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), "score"))
    return scored.select(
        *schedule.columns, (1 / (1 + F.exp(-score))).alias("probability")
    )


def predict_late_arrivals(flights: DataFrame, cutoff: date) -> DataFrame:
    """Train on flights before ``cutoff`` and score the rest alongside their actual outcomes."""
    model = fit_lateness_model(flights.where(F.col("flight_date") < cutoff))
    holdout = _with_full_schedule(flights.where(F.col("flight_date") >= cutoff))
    return score_lateness(holdout.groupBy(*SCHEDULE).agg(*_late_counts()), model)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a linear system with the Jacobi-preconditioned conjugate gradient method.

    All eigenvalues are at least 1, so the residual norm bounds the error.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    while np.linalg.norm(residual) > tolerance:
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution


def _with_full_schedule(flights: DataFrame) -> DataFrame:
    return completed_flights(flights).where(F.col("carrier").isNotNull())


def _schedule_terms() -> list[Column]:
    return [
        _term("hour", F.substring("sched_dep_time", 1, 2)),
        _term("weekday", F.weekday("flight_date")),
        _term("month", F.month("flight_date")),
        *(_term(name, F.col(name)) for name in ("carrier", "origin", "dest")),
    ]


def _late_counts() -> list[Column]:
    is_late = F.col("arr_delay") >= LATE_MINUTES
    return [F.count("*").alias("flights"), F.count_if(is_late).alias("late_flights")]


def _term(feature: str, value: Column) -> Column:
    return F.concat(F.lit(f"{feature}="), value.cast("string"))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
