"""Jobs that fit and compare airport popularity distributions, from flights or a saved list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import files
from airtally.operators.popularity import (
    compare_fits,
    fit_lognormal,
    fit_power_law,
    fitted_ccdf,
)
from airtally.operators.traffic import airport_traffic, traffic_from_popularity_list
from airtally.session import checkpoint_dataframe
from airtally.sinks.tables import materialize
from airtally.sources.lines import read_lines
from airtally.sources.tables import read_flights


def airport_popularity_test(
    spark: SparkSession, flights: str, output: str
) -> DataFrame:
    """Test whether a power law or a lognormal distribution better fits airport popularity.

    Writes the result to ``output/verdict`` and the plot data to ``output/curves``.
    """
    sample = checkpoint_dataframe(airport_traffic(read_flights(spark, flights)))
    return materialize(
        _fit_and_compare_distributions(sample, output), files.join(output, "verdict")
    )


def popularity_test_from_list(
    spark: SparkSession, saved: str, output: str
) -> DataFrame:
    """Run the popularity test on a list saved by a ranking job, without reading flights."""
    sample = checkpoint_dataframe(
        traffic_from_popularity_list(read_lines(spark, saved))
    )
    sample_size = sample.agg(F.count("*")).scalar().alias("sample_size")
    comparison_df = _fit_and_compare_distributions(sample, output).select(
        sample_size, "*"
    )
    return materialize(comparison_df, files.join(output, "verdict"))


def _fit_and_compare_distributions(sample: DataFrame, output: str) -> DataFrame:
    fits = checkpoint_dataframe(
        fit_lognormal(sample, "movements", fit_power_law(sample, "movements"))
    )
    materialize(fitted_ccdf(sample, "movements", fits), files.join(output, "curves"))
    return compare_fits(sample, "movements", fits)
