"""Fit and compare power-law and lognormal models of popularity.

The method follows Clauset, Shalizi and Newman, *Power-law distributions in empirical data*
(SIAM Review, 2009). A *sample* is a DataFrame with a column of positive counts, such as movements
per airport, and its *tail* is the values at or above ``xmin``. Samples are read several times, so
pass one that has been saved or checkpointed.

The search for ``xmin`` runs on the sample's histogram. Counts that sum to N have at most sqrt(2N)
distinct values, about two million for a trillion flights, so the histogram can be replicated to
every task while the candidates or resamples are sharded across tasks.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from airtally.functions.normal import log_normal_tail
from airtally.functions.text import evaluate_once
from airtally.operators.ranking import top_k
from airtally.schema import to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CUTOFF_SCORE = 8.0
"""Maximum absolute z-score of ``ln(xmin)`` in the lognormal fit."""

CUTOFF_SCORE_STEPS = 8000
EDGE_MARGIN = 0.01
_CELLS_PER_CHUNK = 16_384


def empirical_ccdf(sample: DataFrame, column: str) -> DataFrame:
    """Return each distinct value's ``observations`` and ``ccdf``, the fraction at or above it."""
    cumulative_count = F.sum("observations").over(Window.orderBy(F.desc(column)))
    total = F.sum("observations").over(Window.partitionBy())
    return _histogram(sample, column).withColumn("ccdf", cumulative_count / total)


def fit_power_law(
    sample: DataFrame, column: str, by: Sequence[str] = (), xmin: float | None = None
) -> DataFrame:
    """Fit a continuous power law to the tail of each group of ``by``.

    Every distinct value except the maximum is a candidate ``xmin``, and the one with the smallest
    Kolmogorov-Smirnov distance is selected. If ``xmin`` is given, the tail starts at the first
    value at or above it. Groups with no candidate are omitted.
    """

    def fit_shard(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(column)
        values = histogram[column].to_numpy()
        weights = histogram["observations"].to_numpy()
        starts = np.arange(len(values) - 1)
        if xmin is not None:
            starts = starts[values[:-1] >= xmin][:1]
        starts = starts[_get_shard_slice(histogram)]
        sizes, alphas, distances = _fit_tails(values, weights, starts)
        return histogram.iloc[starts][list(by)].assign(
            sample_size=weights.sum(),
            xmin=values[starts],
            tail_size=sizes,
            alpha=alphas,
            ks_distance=distances,
        )

    dtypes = dict(sample.dtypes)
    fit_fields = {
        "sample_size": "bigint",
        "xmin": dtypes[column],
        "tail_size": "bigint",
        "alpha": "double",
        "ks_distance": "double",
    }
    fits = _replicate_histogram(_histogram(sample, column, by), by).applyInPandas(
        fit_shard, to_ddl({**{name: dtypes[name] for name in by}, **fit_fields})
    )
    return top_k(fits, ["ks_distance", "xmin"], 1, by).drop("rank")


def fit_lognormal(sample: DataFrame, column: str, power_law: DataFrame) -> DataFrame:
    """Extend a power-law fit with the maximum-likelihood lognormal truncated at the same ``xmin``.

    The likelihood depends on the data only through two moments of ``ln(x / xmin)``. Given the
    z-score ``a = (ln(xmin) - mu) / sigma``, the optimal ``sigma`` solves a quadratic, so only ``a``
    needs a grid search. ``at_edge`` flags an optimum at the boundary of the search range, which
    occurs when the tail is very close to a power law.
    """
    log_excess = _log_excess(column)
    moments = (
        _filter_tail(sample, column, power_law)
        .groupBy(*power_law.columns)
        .agg(F.avg(log_excess).alias("m1"), F.avg(log_excess * log_excess).alias("m2"))
    )
    steps = F.sequence(F.lit(-CUTOFF_SCORE_STEPS), F.lit(CUTOFF_SCORE_STEPS))
    # Shrink the grid slightly so that a z-score recomputed from mu and sigma stays in range.
    step_size = (MAX_CUTOFF_SCORE - 1e-9) / CUTOFF_SCORE_STEPS
    a = F.col("a")
    m1 = F.col("m1")
    m2 = F.col("m2")
    sigma = F.col("sigma")
    mean_squared_z = a * a + 2 * a * m1 / sigma + m2 / (sigma * sigma)
    log_scale = F.log(math.sqrt(2 * math.pi) * sigma * F.col("xmin")) + log_normal_tail(
        a
    )
    return (
        moments.withColumn("step", F.explode(steps))
        .withColumn("a", F.col("step") * step_size)
        .withColumn("sigma", (a * m1 + F.sqrt(a * a * m1 * m1 + 4 * m2)) / 2)
        .withColumn("log_likelihood", -log_scale - m1 - mean_squared_z / 2)
        .orderBy(F.desc("log_likelihood"), "step")
        .limit(1)
        .withColumn("mu", F.log("xmin") - a * sigma)
        .withColumn(
            "at_edge", F.abs(_log_z_score("xmin")) >= MAX_CUTOFF_SCORE - EDGE_MARGIN
        )
        .select(*power_law.columns, "mu", "sigma", "log_likelihood", "at_edge")
    )


def compare_fits(sample: DataFrame, column: str, fits: DataFrame) -> DataFrame:
    """Compare the two fits in a ``fit_lognormal`` row using Vuong's test.

    A positive ``ratio`` favours the power law; a large ``p_value`` means it is not significant.
    """
    alpha, z = F.col("alpha"), _log_z_score(column)
    power_law_logpdf = F.log((alpha - 1) / F.col("xmin")) - alpha * _log_excess(column)
    scale = math.sqrt(2 * math.pi) * F.col("sigma") * F.col(column)
    lognormal_logpdf = -z * z / 2 - F.log(scale) - log_normal_tail(_log_z_score("xmin"))
    ratio = F.try_divide(
        F.sqrt(F.count("*")) * F.avg("advantage"), F.stddev_pop("advantage")
    )
    return (
        _filter_tail(sample, column, fits)
        .withColumn("advantage", power_law_logpdf - lognormal_logpdf)
        .groupBy("xmin", "tail_size", "alpha", "mu", "sigma")
        .agg(F.coalesce(ratio, F.lit(0.0)).alias("ratio"))
        .withColumn(
            "p_value", F.least(2 * F.exp(log_normal_tail(F.abs("ratio"))), F.lit(1.0))
        )
        .withColumn(
            "favoured", F.when(F.col("ratio") > 0, "power_law").otherwise("lognormal")
        )
    )


def fitted_ccdf(sample: DataFrame, column: str, fits: DataFrame) -> DataFrame:
    """Return the empirical, power-law and lognormal CCDFs at each distinct tail value."""
    observed = _filter_tail(empirical_ccdf(sample, column), column, fits)
    cumulative_count = F.round(F.col("ccdf") * F.col("sample_size"))
    return observed.select(
        column,
        (cumulative_count / F.col("tail_size")).alias("empirical"),
        F.pow(F.col(column) / F.col("xmin"), 1 - F.col("alpha")).alias("power_law"),
        F.exp(
            log_normal_tail(_log_z_score(column))
            - log_normal_tail(_log_z_score("xmin"))
        ).alias("lognormal"),
    )


def goodness_of_fit(
    sample: DataFrame,
    column: str,
    power_law: DataFrame,
    resamples: int = 2500,
    seed: int = 0,
) -> DataFrame:
    """Add a bootstrap ``p_value`` to a power-law fit.

    The p-value is the fraction of resamples from the fit with at least the observed KS distance.
    A small value rejects the power law. The default number of resamples gives a standard error
    of at most 0.01. Each is seeded separately, so the result does not depend on the cluster.
    """

    def count_worse_fits(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(column)
        fit = next(histogram.itertuples())
        body = histogram[histogram[column] < fit.xmin]
        body_values = body[column].to_numpy(dtype=float)
        probabilities = np.append(body["observations"], fit.tail_size) / fit.sample_size
        worse_count = 0
        for resample_id in range(resamples)[_get_shard_slice(histogram)]:
            rng = np.random.default_rng([seed, resample_id])
            *body_weights, tail_size = rng.multinomial(fit.sample_size, probabilities)
            tail = fit.xmin * np.sort(1 + rng.pareto(fit.alpha - 1, tail_size))
            weights = np.append(body_weights, np.ones(tail_size))
            values = np.append(body_values, tail)[weights > 0]
            weights = weights[weights > 0]
            distances = _fit_tails(values, weights, np.arange(len(values) - 1))[2]
            worse_count += distances.min(initial=1.0) >= fit.ks_distance
        return histogram.head(1)[fit_columns].assign(worse=worse_count)

    fit_columns = power_law.columns
    return (
        _replicate_histogram(_join_fit_params(_histogram(sample, column), power_law))
        .applyInPandas(
            count_worse_fits, to_ddl({**dict(power_law.dtypes), "worse": "bigint"})
        )
        .groupBy(*fit_columns)
        .agg((F.sum("worse") / resamples).alias("p_value"))
    )


def _histogram(sample: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    positive = sample.where(F.col(column) > 0)
    return positive.groupBy(*by, column).agg(F.count("*").alias("observations"))


def _replicate_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Replicate every histogram to each shard, storing the shard ID in ``share``."""
    num_shards = min(histogram.sparkSession.sparkContext.defaultParallelism, 256)
    return (
        histogram.withColumn("shares", F.lit(num_shards))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .repartitionById(num_shards, "share")
        .groupBy(*by, "share")
    )


def _get_shard_slice(histogram: pd.DataFrame) -> slice:
    return slice(histogram["share"].iloc[0], None, histogram["shares"].iloc[0])


def _fit_tails(
    values: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tail size, exponent and KS distance per start index in an ascending histogram."""
    logs = np.log(values)
    sizes = np.cumsum(weights[::-1])[::-1]
    # Each gap between adjacent values adds to ln(x / xmin) for every observation above it.
    excess_sums = np.cumsum((np.diff(logs) * sizes[1:])[::-1])[::-1]
    slopes = sizes[starts] / excess_sums[starts]

    distances = np.empty(len(starts))
    chunk_rows = max(1, _CELLS_PER_CHUNK // len(values))
    for offset in range(0, len(starts), chunk_rows):
        chunk = slice(offset, offset + chunk_rows)
        start_idx = starts[chunk, None]
        min_idx = starts[offset]
        observed = np.minimum(sizes[min_idx:] / sizes[start_idx], 1)
        expected = np.exp(
            -slopes[chunk, None] * np.maximum(logs[min_idx:] - logs[start_idx], 0)
        )
        distances[chunk] = np.abs(observed - expected).max(axis=1)
    return sizes[starts], 1 + slopes, distances


def _join_fit_params(df: DataFrame, fit: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``fit`` to every row. Return no rows if ``fit`` is empty."""
    with_fit = df.withColumn(
        "fit", evaluate_once(fit.select(F.struct(*fit.columns)).scalar())
    )
    return with_fit.where(F.col("fit").isNotNull()).select(*df.columns, "fit.*")


def _filter_tail(df: DataFrame, column: str, fit: DataFrame) -> DataFrame:
    return _join_fit_params(df, fit).where(F.col(column) >= F.col("xmin"))


def _log_excess(column: str) -> Column:
    return F.log(F.col(column) / F.col("xmin"))


def _log_z_score(column: str) -> Column:
    return (F.log(column) - F.col("mu")) / F.col("sigma")
