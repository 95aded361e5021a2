"""Airport importance as weighted PageRank on the route network."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.joins import broadcast_if_small
from airtally.operators.traffic import route_traffic
from airtally.session import configured, checkpoint_dataframe, get_shuffle_partitions

STEPS_PER_CYCLE = 13


def airport_network_rank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each airport's PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows a random departing flight; otherwise, or at a
    dangling node, it teleports to a random airport. Scores are therefore proportional to the
    ``visits`` that solve ``visits = 1 + damping * (inbound visits)``, so global normalisation is
    needed only at the end.

    Plain power iteration would take about 140 joins. Instead, each cycle runs a few iterations and
    takes the linear combination that minimises the residual (reduced rank extrapolation; Sidi,
    *Vector extrapolation methods with applications to PageRank*, 2008). Iteration stops once the
    root mean square of the airports' relative residuals is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    transitions = checkpoint_dataframe(_build_transitions(flights, damping))
    ranks = transitions.where("stays").select("airport", F.lit(1.0).alias("visits"))
    transitions = broadcast_if_small(transitions)

    # All iterations have the same plan: fix the partition count and disable AQE to skip replanning.
    num_partitions = max(
        min(get_shuffle_partitions(flights.sparkSession), ranks.count()), 1
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    residual = math.inf
    while residual > tolerance:
        with configured(flights.sparkSession, conf):
            history = checkpoint_dataframe(
                _run_power_iterations(ranks.repartition("airport"), transitions)
            )
        weights, residual = _extrapolation_weights(history)
        extrapolated = sum(
            F.col("steps")[i] * weight for i, weight in enumerate(weights)
        )
        ranks = history.select("airport", extrapolated.alias("visits"))

    total = ranks.agg(F.sum("visits")).scalar()
    return ranks.select("airport", (F.col("visits") / total).alias("score"))


def _build_transitions(flights: DataFrame, damping: float) -> DataFrame:
    """Compute each route's damped transition probability as ``chance``.

    Each airport also gets a self-loop, flagged by ``stays``, that preserves its iteration history.
    """
    routes = route_traffic(flights)
    probability = (
        damping * F.col("flights") / F.sum("flights").over(Window.partitionBy("origin"))
    )
    edges = routes.select("origin", "dest", probability.alias("chance"))
    return (
        edges.selectExpr(
            "stack(3, origin, dest, chance, origin, origin, 0D, dest, dest, 0D)"
            " AS (airport, target, chance)"
        )
        .groupBy("airport", "target")
        .agg(F.sum("chance").alias("chance"))
        .withColumn("stays", F.col("airport") == F.col("target"))
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one cycle, returning each airport's initial and later ranks as ``steps``, newest first."""
    previous_iterates = F.first(
        F.when(F.col("stays"), F.col("steps")), ignorenulls=True
    )
    iterates = F.array_prepend(
        previous_iterates, 1 + F.sum(F.col("steps")[0] * F.col("chance"))
    )
    history = ranks.select("airport", F.array("visits").alias("steps"))
    for _ in range(STEPS_PER_CYCLE):
        inbound = history.join(transitions, "airport").groupBy(
            F.col("target").alias("airport")
        )
        history = inbound.agg(iterates.alias("steps"))
    return history


def _extrapolation_weights(history: DataFrame) -> tuple[list[float], float]:
    """Return the extrapolation weights and the resulting relative residual.

    The weights sum to 1 and minimise the norm of the combined deltas between successive iterates.
    Only the small Gram matrix of those deltas is collected to the driver.
    """
    iterates = F.col("steps")
    deltas = F.transform(
        F.slice(iterates, 2, STEPS_PER_CYCLE), lambda prev, i: iterates[i] - prev
    )
    relative_deltas = F.transform(
        deltas, lambda delta: delta / F.greatest(iterates[0], F.lit(1.0))
    )
    outer_product = F.transform(
        "changes", lambda a: F.transform("changes", lambda b: a * b)
    )
    gram_entries = (
        history.select(relative_deltas.alias("changes"))
        .select(F.posexplode(F.flatten(outer_product)).alias("cell", "product"))
        .groupBy("cell")
        .avg("product")
        .collect()
    )
    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    for index, product in gram_entries:
        gram.flat[index] = product

    fallback = [1.0], math.sqrt(gram[0, 0])
    if not gram.diagonal().all():
        return fallback
    # Successive deltas are nearly collinear; a small ridge term keeps the system non-singular.
    unscaled = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(STEPS_PER_CYCLE)
    )
    if unscaled.sum() * gram[0, 0] <= 1:
        return fallback
    return (unscaled / unscaled.sum()).tolist(), unscaled.sum() ** -0.5
