"""Rankings and comparisons of airports, carriers and routes."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import delays, punctuality
from airtally.operators.ranking import nest_ranking
from airtally.plans import summaries
from airtally.queries import sql
from airtally.queries.data_folder import read_flight_table, table_path
from airtally.session import allocate_run_folders


def rank_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by traffic using a dense rank, so ties share a rank."""
    run_dirs = allocate_run_folders(spark, "output")
    return summaries.rank_airports(spark, table_path(data_dir, "flights"), **run_dirs)


AIRPORT_RANKS_SQL = f"""
    SELECT (dense_rank() OVER (ORDER BY movements DESC))::INT AS rank, *
    FROM ({sql.airport_movements(sql.FLIGHTS)})"""


def top_airports_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports from saved count files."""
    run_dirs = allocate_run_folders(spark, "output")
    return summaries.top_airports_from_counts(
        spark, table_path(data_dir, "saved_lines"), **run_dirs
    )


TOP_AIRPORTS_FROM_COUNTS_SQL = sql.top_k(
    r"""SELECT f[1] AS airport, sum(f[2]::BIGINT)::BIGINT AS movements
        FROM (SELECT regexp_extract_all(line_text, '[^ \t]+') AS f
              FROM saved_lines WHERE dataset = 'airport_counts')
        WHERE len(f) = 2 AND length(f[1]) = 3 AND regexp_full_match(f[2], '[0-9]{1,12}')
        GROUP BY 1""",
    "movements DESC, airport DESC",
)


def top_carriers_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean departure delay per origin."""
    means = delays.ORIGIN_CARRIER_DEPARTURE.means(read_flight_table(spark, data_dir))
    return delays.top_per_origin(means, "carrier")


TOP_CARRIERS_PER_ORIGIN_SQL = sql.top_k(
    f"""SELECT origin AS airport, carrier, count(*) AS flights,
               {sql.rounded_mean("dep_delay")} AS dep_delay
        FROM {sql.FLIGHTS} WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1, 2""",
    "dep_delay, carrier",
    per="airport",
)


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest mean departure delay per origin.

    The result has one row per origin, with the destinations in an array ordered by rank.
    """
    means = delays.ROUTE_DEPARTURE.means(read_flight_table(spark, data_dir))
    ranking = delays.top_per_origin(means, "airport_to")
    return nest_ranking(ranking, "airport", ["airport_to", "dep_delay"], "destinations")


TOP_DESTINATIONS_PER_ORIGIN_SQL = f"""
    SELECT airport, list(struct_pack(airport_to, dep_delay) ORDER BY rank) AS destinations
    FROM ({sql.top_per_origin(sql.FLIGHTS, "airport_to")}) GROUP BY 1"""


def dependable_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest smoothed mean departure delay per origin.

    Route means are shrunk toward the origin's mean, more strongly for low-volume routes.
    """
    return punctuality.rank_reliable_destinations(read_flight_table(spark, data_dir))


DEPENDABLE_DESTINATIONS_SQL = sql.top_k(
    f"""SELECT origin AS airport, dest AS airport_to, count(*) AS flights,
               {sql.rounded_mean("dep_delay")} AS dep_delay,
               (count(*) * {sql.exact_mean("dep_delay")} + 25 * usual) / (count(*) + 25)
               AS expected_delay
        FROM (SELECT *, {sql.exact_mean("dep_delay", "OVER (PARTITION BY origin)")} AS usual
              FROM {sql.FLIGHTS} WHERE dep_delay IS NOT NULL)
        GROUP BY origin, dest, usual""",
    "round(expected_delay, 9), airport_to",
    per="airport",
)


def carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay, cancellations, diversions and on-time rate per carrier."""
    return punctuality.carrier_reliability(read_flight_table(spark, data_dir))


CARRIER_RELIABILITY_SQL = f"""
    SELECT carrier, count(*) AS flights,
           count(*) FILTER (coalesce(arr_delay, dep_delay) IS NULL) AS cancelled,
           count(dep_delay) FILTER (arr_delay IS NULL) AS diverted,
           count(*) FILTER (arr_delay < 15) / count(*) AS on_time_share,
           {sql.rounded_mean("arr_delay")} AS arr_delay
    FROM {sql.FLIGHTS} WHERE carrier IS NOT NULL GROUP BY 1"""


def top_carriers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay per directed route."""
    means = delays.ROUTE_CARRIER_ARRIVAL.means(read_flight_table(spark, data_dir))
    return delays.top_carriers(means, per=delays.ROUTE)


TOP_CARRIERS_PER_ROUTE_SQL = sql.top_k(
    f"""SELECT origin AS airport, dest AS airport_to, carrier, count(*) AS flights,
               {sql.rounded_mean("arr_delay")} AS arr_delay
        FROM {sql.FLIGHTS} WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1, 2, 3""",
    "arr_delay, carrier",
    per="airport, airport_to",
)


def carrier_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest cumulative mean arrival delay at each month end."""
    return punctuality.carrier_ranking_history(read_flight_table(spark, data_dir))


CARRIER_RANKING_HISTORY_SQL = f"""
    WITH used AS (
        SELECT carrier, arr_delay, date_trunc('month', flight_date)::DATE AS flown_in
        FROM {sql.FLIGHTS}
        WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
    ), so_far AS (
        SELECT month_start, carrier, count(*) AS flights, {sql.exact_mean("arr_delay")} AS arr_delay
        FROM (SELECT DISTINCT flown_in AS month_start FROM used)
        JOIN used ON flown_in <= month_start GROUP BY 1, 2
    ), placed AS (
        SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY arr_delay, carrier))::INT
               AS rank
        FROM so_far
    )
    SELECT *, lag(rank) OVER (PARTITION BY carrier ORDER BY month_start) AS previous_rank
    FROM placed QUALIFY rank <= 10"""


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, delays, best carrier and best destination in one row per airport."""
    return punctuality.airport_scorecard(read_flight_table(spark, data_dir))


AIRPORT_SCORECARD_SQL = f"""
    WITH outbound AS (
        SELECT origin AS airport, count(*) AS departures, count(DISTINCT dest) AS destinations,
               {sql.rounded_mean("dep_delay")} AS dep_delay
        FROM {sql.FLIGHTS} GROUP BY 1
    ), inbound AS (
        SELECT dest AS airport, count(*) AS arrivals, {sql.rounded_mean("arr_delay")} AS arr_delay
        FROM {sql.FLIGHTS} GROUP BY 1
    ), carriers AS (
        SELECT airport, carrier AS best_carrier
        FROM ({sql.top_per_origin(sql.FLIGHTS, "carrier")}) WHERE rank = 1
    ), routes AS (
        SELECT airport, airport_to AS best_destination
        FROM ({sql.top_per_origin(sql.FLIGHTS, "airport_to")}) WHERE rank = 1
    )
    SELECT airport, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
           coalesce(destinations, 0) AS destinations, dep_delay, arr_delay, best_carrier,
           best_destination
    FROM outbound LEFT JOIN carriers USING (airport) LEFT JOIN routes USING (airport)
    FULL JOIN inbound USING (airport)"""


def weekday_slot_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by mean arrival delay, per AM/PM slot and overall."""
    return punctuality.weekday_slot_punctuality(read_flight_table(spark, data_dir))


WEEKDAY_SLOT_PUNCTUALITY_SQL = sql.top_k(
    f"""SELECT part AS am_or_pm, isodow(flight_date)::INT AS weekday, count(*) AS flights,
               {sql.rounded_mean("arr_delay")} AS arr_delay
        FROM (SELECT *, unnest([am_or_pm, 'ALL']) AS part FROM {sql.with_time_slots(sql.FLIGHTS)})
        WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1, 2""",
    "arr_delay, weekday",
    per="am_or_pm",
)


def route_direction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean arrival delay between the two directions of each airport pair."""
    return punctuality.route_direction_gap(read_flight_table(spark, data_dir))


ROUTE_DIRECTION_GAP_SQL = f"""
    WITH routes AS (
        SELECT origin, dest, count(*) AS flights, {sql.exact_mean("arr_delay")} AS delay
        FROM {sql.FLIGHTS} WHERE arr_delay IS NOT NULL GROUP BY 1, 2
    )
    SELECT a.origin AS airport_a, a.dest AS airport_b, a.flights AS flights_ab, a.delay AS delay_ab,
           b.flights AS flights_ba, b.delay AS delay_ba, a.delay - b.delay AS gap
    FROM routes a JOIN routes b ON a.origin = b.dest AND a.dest = b.origin
    WHERE a.origin < a.dest"""
