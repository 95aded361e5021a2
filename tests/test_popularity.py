"""Test distribution fits against reference implementations and samples with known parameters."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from airtally.functions.normal import log_normal_tail
from airtally.operators import popularity
from airtally.queries import popularity as queries
from airtally.sources.tables import create_literal_df
from tests.support import (
    evaluate_expression,
    collect_sorted_rows,
    read_table_rows,
    read_valid_flights,
)


@pytest.fixture(scope="module")
def movements(data_dir) -> np.ndarray:
    counts = Counter(
        code for flight in read_valid_flights(data_dir) for code in flight[:2]
    )
    return np.array(sorted(counts.values()))


def create_sample_df(spark, values):
    return create_literal_df(
        spark, ((int(value),) for value in values), {"x": "bigint"}
    )


def normal_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2


def fit_power_law_brute_force(sorted_values: np.ndarray) -> tuple:
    """Try every ``xmin`` and return the best fit's ``xmin``, tail size, exponent and KS distance."""
    fits = []
    for xmin in np.unique(sorted_values)[:-1]:
        tail = sorted_values[sorted_values >= xmin]
        alpha = 1 + len(tail) / np.log(tail / xmin).sum()
        empirical_ccdf = 1 - np.searchsorted(tail, tail) / len(tail)
        fits.append(
            (
                xmin,
                len(tail),
                alpha,
                np.abs(empirical_ccdf - (tail / xmin) ** (1 - alpha)).max(),
            )
        )
    return min(fits, key=lambda fit: fit[3])


def compute_bootstrap_p_value(sorted_values: np.ndarray) -> float:
    xmin, tail_size, alpha, ks_distance = fit_power_law_brute_force(sorted_values)
    rng = np.random.default_rng(11)
    sample_size = len(sorted_values)
    exceedances = []
    for num_tail_draws in rng.binomial(sample_size, tail_size / sample_size, 600):
        tail = xmin * (1 - rng.random(num_tail_draws)) ** (1 / (1 - alpha))
        body = rng.choice(
            sorted_values[sorted_values < xmin], sample_size - num_tail_draws
        )
        exceedances.append(
            fit_power_law_brute_force(np.sort(np.append(body, tail)))[3] >= ks_distance
        )
    return np.mean(exceedances)


def lognormal_log_density(tail: np.ndarray, mu: float, sigma: float) -> np.ndarray:
    tail_mass = normal_tail((math.log(tail[0]) - mu) / sigma)
    denominator = tail * sigma * math.sqrt(2 * math.pi) * tail_mass
    return -(((np.log(tail) - mu) / sigma) ** 2) / 2 - np.log(denominator)


def fit_power_law_and_lognormal(sample_df, xmin=None):
    return popularity.fit_lognormal(
        sample_df, "x", popularity.fit_power_law(sample_df, "x", xmin=xmin)
    )


def test_log_normal_tail_preserves_relative_accuracy(spark):
    z_scores = [tenths / 10 for tenths in range(-80, 300)]
    expected = [math.log(normal_tail(z_score)) for z_score in z_scores]
    assert evaluate_expression(
        spark, log_normal_tail, z_scores, "double"
    ) == pytest.approx(expected, abs=1e-11)


def test_lognormal_likelihood_is_no_worse_than_grid_search(spark, data_dir, movements):
    (fit,) = queries.fit_lognormal(spark, data_dir).collect()
    assert fit[:2] == fit_power_law_brute_force(movements)[:2]
    tail = movements[movements >= fit.xmin]
    log_likelihood = lognormal_log_density(tail, fit.mu, fit.sigma).mean()
    assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-10)
    grid_log_likelihoods = (
        lognormal_log_density(tail, math.log(fit.xmin) - z_score * sigma, sigma).mean()
        for z_score in np.linspace(-8, 8, 161)
        for sigma in np.geomspace(0.05, 50, 400)
    )
    assert log_likelihood >= max(grid_log_likelihoods) - 1e-6
    assert fit.at_edge == (abs(math.log(fit.xmin) - fit.mu) / fit.sigma >= 7.99)


def test_likelihood_ratio_and_ccdf_curves_match_fitted_parameters(
    spark, data_dir, movements
):
    (comparison,) = queries.airport_popularity_test(spark, data_dir).collect()
    xmin, tail_size, alpha, _ = fit_power_law_brute_force(movements)
    assert comparison[:3] == pytest.approx((xmin, tail_size, alpha))
    tail = movements[movements >= xmin]
    power_law_log_density = np.log((alpha - 1) / xmin * (tail / xmin) ** -alpha)
    log_ratios = power_law_log_density - lognormal_log_density(
        tail, comparison.mu, comparison.sigma
    )
    expected_ratio = math.sqrt(tail_size) * log_ratios.mean() / log_ratios.std()
    assert comparison.ratio == pytest.approx(expected_ratio, abs=1e-4)
    assert comparison.p_value == pytest.approx(
        2 * normal_tail(abs(expected_ratio)), abs=1e-4
    )
    assert comparison.favoured == ("power_law" if expected_ratio > 0 else "lognormal")

    def lognormal_ccdf(x):
        return normal_tail((math.log(x) - comparison.mu) / comparison.sigma)

    curves = collect_sorted_rows(queries.fitted_popularity_curves(spark, data_dir))
    assert curves[0] == (xmin, 1.0, 1.0, 1.0)
    expected = [
        (
            x,
            (tail >= x).mean(),
            (x / xmin) ** (1 - alpha),
            lognormal_ccdf(x) / lognormal_ccdf(xmin),
        )
        for x in np.unique(tail)
    ]
    assert np.array(curves) == pytest.approx(np.array(expected))


def test_saved_counts_are_summed_before_comparing_fits(spark, data_dir):
    totals = Counter()
    for row in read_table_rows(data_dir, "saved_lines"):
        match = re.fullmatch(
            r"[ \t]*([^ \t]{3})[ \t]+([0-9]{1,12})[ \t]*", row["line_text"]
        )
        if match and row["dataset"] == "airport_counts":
            totals[match[1]] += int(match[2])
    sample = np.array(sorted((+totals).values()))
    (comparison,) = queries.saved_counts_to_popularity_test(spark, data_dir).collect()
    xmin, tail_size, alpha, _ = fit_power_law_brute_force(sample)
    assert comparison[:4] == pytest.approx((len(sample), xmin, tail_size, alpha))
    tail = sample[sample >= xmin]
    power_law_log_density = np.log((alpha - 1) / xmin * (tail / xmin) ** -alpha)
    log_ratios = power_law_log_density - lognormal_log_density(
        tail, comparison.mu, comparison.sigma
    )
    expected_ratio = math.sqrt(tail_size) * log_ratios.mean() / log_ratios.std()
    assert comparison.ratio == pytest.approx(expected_ratio, abs=1e-4)


def test_bootstrap_matches_reference(spark, data_dir, movements):
    (result,) = queries.power_law_goodness_of_fit(spark, data_dir).collect()
    assert result[:5] == pytest.approx(
        (len(movements), *fit_power_law_brute_force(movements))
    )
    assert result.p_value == pytest.approx(
        compute_bootstrap_p_value(movements), abs=0.06
    )


def test_bootstrap_matches_reference_with_values_below_xmin(spark):
    rng = np.random.default_rng(4)
    body = rng.integers(1, 20, 80) * 10
    tail = 200 * (1 + rng.pareto(1.2, 60))
    values = np.sort(np.append(body, tail.astype(int)))
    sample_df = create_sample_df(spark, values)
    result = popularity.goodness_of_fit(
        sample_df, "x", popularity.fit_power_law(sample_df, "x")
    ).first()
    assert result.tail_size < result.sample_size
    assert result.p_value == pytest.approx(compute_bootstrap_p_value(values), abs=0.06)


def test_power_law_fit_recovers_pareto_exponent(spark):
    values = 10_000 * (1 + np.random.default_rng(1).pareto(1.5, 4000))
    (fit,) = popularity.fit_power_law(create_sample_df(spark, values), "x").collect()
    assert fit.alpha == pytest.approx(2.5, abs=0.1)
    assert fit[1:] == pytest.approx(
        fit_power_law_brute_force(np.sort(values.astype(int)))
    )


def test_truncated_lognormal_fit_recovers_parameters_and_is_favoured(spark):
    sample_df = create_sample_df(
        spark, np.random.default_rng(2).lognormal(10, 1.5, 20_000)
    )
    fits_df = fit_power_law_and_lognormal(sample_df, xmin=10_000)
    (comparison,) = popularity.compare_fits(sample_df, "x", fits_df).collect()
    assert (comparison.mu, comparison.sigma) == pytest.approx((10, 1.5), abs=0.1)
    assert comparison.favoured == "lognormal" and comparison.p_value < 0.001


def test_lognormal_fit_reaches_search_bound_on_very_heavy_tail(spark):
    (fit,) = fit_power_law_and_lognormal(
        create_sample_df(spark, [10] * 20 + [11, 10**9]), xmin=10
    ).collect()
    assert fit.at_edge and 7.999 < (math.log(fit.xmin) - fit.mu) / fit.sigma <= 8


def test_bootstrap_rejects_power_law_for_clustered_values_and_is_deterministic(spark):
    sample_df = create_sample_df(spark, [10] * 50 + [11] * 50)
    power_law_df = popularity.fit_power_law(sample_df, "x")
    first_run, second_run = (
        collect_sorted_rows(
            popularity.goodness_of_fit(sample_df, "x", power_law_df, 100)
        )
        for _ in range(2)
    )
    assert first_run == second_run and first_run[0][-1] < 0.05


@pytest.mark.parametrize("values", [[], [5, 5, 0]])
def test_fits_are_empty_with_fewer_than_two_distinct_positive_values(spark, values):
    sample_df = create_sample_df(spark, values)
    power_law_df = popularity.fit_power_law(sample_df, "x")
    assert (
        collect_sorted_rows(
            popularity.compare_fits(
                sample_df, "x", fit_power_law_and_lognormal(sample_df)
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            popularity.fitted_ccdf(
                sample_df, "x", fit_power_law_and_lognormal(sample_df)
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(popularity.goodness_of_fit(sample_df, "x", power_law_df))
        == []
    )
