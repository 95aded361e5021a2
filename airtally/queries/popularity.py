"""Queries that analyze the distribution of traffic across airports and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators import popularity
from airtally.operators.traffic import airport_traffic, route_traffic
from airtally.plans import popularity as popularity_jobs
from airtally.plans import summaries
from airtally.queries import sql
from airtally.queries.data_folder import read_flight_table, table_path
from airtally.session import checkpoint_dataframe, allocate_run_folders


def _power_law_sql(sample_sql: str) -> str:
    """Build SQL that fits a power law per year to a sample with columns ``year`` and ``x``."""
    return f"""
        WITH levels AS (
            SELECT year, x, count(*) AS weight,
                   sum(count(*)) OVER (PARTITION BY year ORDER BY x DESC)::BIGINT AS above,
                   sum(count(*)) OVER (PARTITION BY year)::BIGINT AS sample_size
            FROM ({sample_sql}) GROUP BY 1, 2
        ), fits AS (
            SELECT c.year, c.sample_size, c.x AS xmin, c.above AS tail_size,
                   1 + c.above / sum(t.weight * ln(t.x / c.x)) AS alpha
            FROM levels c JOIN levels t ON t.year = c.year AND t.x > c.x GROUP BY 1, 2, 3, 4
        ), scored AS (
            SELECT f.*, max(abs(t.above / tail_size - pow(t.x / xmin, 1 - alpha))) AS ks_distance
            FROM fits f JOIN levels t ON t.year = f.year AND t.x >= xmin GROUP BY ALL
        )
        SELECT * FROM scored
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY ks_distance, xmin) = 1"""


def popularity_ccdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CCDF: the fraction of airports at or above each traffic level."""
    ccdf = popularity.empirical_ccdf(
        airport_traffic(read_flight_table(spark, data_dir)), "movements"
    )
    return ccdf.withColumnRenamed("observations", "airports")


POPULARITY_CCDF_SQL = f"""
    SELECT movements, count(*) AS airports,
           sum(count(*)) OVER (ORDER BY movements DESC) / sum(count(*)) OVER () AS ccdf
    FROM ({sql.airport_movements(sql.FLIGHTS)}) GROUP BY 1"""


def fit_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of the airport popularity distribution."""
    return popularity.fit_power_law(
        airport_traffic(read_flight_table(spark, data_dir)), "movements"
    )


AIRPORT_POWER_LAW_SQL = f"""
    SELECT * EXCLUDE (year)
    FROM ({_power_law_sql(f"SELECT 0 AS year, movements AS x FROM ({sql.airport_movements(sql.FLIGHTS)})")})
"""


def route_power_law_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each year's route popularity to measure traffic concentration."""
    dated_flights = read_flight_table(spark, data_dir).where(
        F.col("flight_date").isNotNull()
    )
    sample = route_traffic(
        dated_flights.withColumn("year", F.year("flight_date")), by=["year"]
    )
    return popularity.fit_power_law(sample, "flights", by=["year"])


ROUTE_POWER_LAW_BY_YEAR_SQL = _power_law_sql(
    f"""SELECT year(flight_date)::INT AS year, count(*) AS x FROM {sql.FLIGHTS}
        WHERE flight_date IS NOT NULL GROUP BY 1, origin, dest"""
)


def fit_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a truncated lognormal to the same tail as the power law."""
    fits = _fit_distributions(_airport_sample(spark, data_dir))
    return fits.select("xmin", "tail_size", "mu", "sigma", "log_likelihood", "at_edge")


def fitted_popularity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed tail and both fitted CCDFs for the popularity plot."""
    sample = _airport_sample(spark, data_dir)
    return popularity.fitted_ccdf(sample, "movements", _fit_distributions(sample))


def airport_popularity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a power law or a lognormal better fits airport popularity."""
    flights_path = table_path(data_dir, "flights")
    run_dirs = allocate_run_folders(spark, "output")
    return popularity_jobs.airport_popularity_test(spark, flights_path, **run_dirs)


def saved_counts_to_popularity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank saved airport counts, then run the power law vs. lognormal test on that ranking."""
    run_dirs = allocate_run_folders(spark, "saved", "output")
    summaries.rank_saved_counts(
        spark, table_path(data_dir, "saved_lines"), run_dirs["saved"]
    )
    return popularity_jobs.popularity_test_from_list(spark, **run_dirs)


def power_law_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a goodness-of-fit test on the power law fitted to airport popularity."""
    sample = _airport_sample(spark, data_dir)
    power_law = popularity.fit_power_law(sample, "movements")
    return popularity.goodness_of_fit(sample, "movements", power_law)


def _airport_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(airport_traffic(read_flight_table(spark, data_dir)))


def _fit_distributions(sample: DataFrame) -> DataFrame:
    power_law = popularity.fit_power_law(sample, "movements")
    return popularity.fit_lognormal(sample, "movements", power_law)
