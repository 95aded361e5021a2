"""Test the physical plans and data movement that jobs rely on to scale to large, skewed inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.operators import joins, pagerank, raw, traffic
from airtally.operators.delays import ORIGIN_CARRIER_DEPARTURE, top_for_origins
from airtally.plans import incremental
from airtally.plans.ingest import write_partitioned_by_year
from airtally.plans.summaries import best_flights_of_year
from airtally.plans.trips import filter_by_dates, save_catalogue
from airtally.queries import estimates, popularity, rankings, trips
from airtally.queries.data_folder import read_flight_table, table_path
from airtally.session import configured
from airtally.sources.lines import read_lines
from airtally.sources.tables import create_literal_df, read_flights
from tests.builders import SAMPLE_FLIGHTS, Flight, make_flights_df, write_raw_file
from tests.support import get_physical_plan, collect_sorted_rows

# Invalid content that makes any attempt to read a Parquet or gzip file fail.
CORRUPT_BYTES = b"damaged on purpose"


def test_raw_lines_are_parsed_once_without_python_udfs(spark, data_dir):
    flights_df = raw.parse_flights(
        read_lines(spark, table_path(data_dir, "ontime_lines"))
    )
    plan = get_physical_plan(traffic.top_airports(traffic.airport_traffic(flights_df)))
    assert (
        plan.count("ELSE from_csv(")
        == 1
        == sum("from_csv(" in line for line in plan.splitlines())
    )
    assert "ReadSchema: struct<line_text:string>" in plan
    assert (
        "partial_count" in plan
        and "TakeOrderedAndProject" in plan
        and "Python" not in plan
    )


def test_rankings_apply_partial_aggregation_and_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(rankings.top_carriers_per_origin(spark, data_dir))
    assert "struct<origin:string,dest:string,carrier:string,dep_delay:double>" in plan
    assert "partial_sum" in plan and re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        estimates.predict_late_arrivals,
        estimates.approx_busiest_routes,
        popularity.fitted_popularity_curves,
        rankings.carrier_ranking_history,
    ],
)
def test_global_aggregates_avoid_cross_join(spark, data_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian", get_physical_plan(query(spark, data_dir))
    )


def test_watchlist_filter_is_pushed_down_to_scan(spark, data_dir):
    means_df = ORIGIN_CARRIER_DEPARTURE.means(read_flight_table(spark, data_dir))
    assert "In(origin, [CMI,LAX])" in get_physical_plan(
        top_for_origins(means_df, ["CMI", "LAX"], "carrier")
    )


def test_read_flights_prunes_year_partitions(spark, tmp_path):
    write_partitioned_by_year(make_flights_df(spark, SAMPLE_FLIGHTS), str(tmp_path))
    (part_file,) = tmp_path.glob("*/year=2007/*.parquet")
    part_file.write_bytes(CORRUPT_BYTES)
    assert len(collect_sorted_rows(read_flights(spark, str(tmp_path), [2008]))) == 9


def test_catalogue_lookup_prunes_month_partitions(spark, tmp_path, at):
    make_flights_df(spark, SAMPLE_FLIGHTS).write.parquet(at("flights"))
    catalogue_df = save_catalogue(spark, at("flights"), at("catalogue"))
    (part_file,) = tmp_path.glob("catalogue/*/month=2007-12-01/*.parquet")
    part_file.write_bytes(CORRUPT_BYTES)
    filtered_df = filter_by_dates(catalogue_df, "given_date", [date(2008, 3, 4)])
    assert len(collect_sorted_rows(filtered_df)) == 2
    assert re.search(r"PartitionFilters: .*2008-03-01", get_physical_plan(filtered_df))


def test_pagerank_uses_configured_shuffle_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        scores_df = pagerank.airport_network_rank(
            make_flights_df(spark, SAMPLE_FLIGHTS)
        )
    assert scores_df.rdd.getNumPartitions() == 3


def test_raw_files_from_other_years_are_skipped(spark, tmp_path):
    write_raw_file(tmp_path / "raw/ontime_2008_1.csv", [Flight()])
    (tmp_path / "raw/ontime_2007_1.csv.gz").write_bytes(CORRUPT_BYTES)
    assert best_flights_of_year(
        spark, str(tmp_path / "raw"), 2008, str(tmp_path / "out")
    ).count()


def test_incremental_load_skips_processed_files(spark, tmp_path):
    paths = str(tmp_path / "raw"), str(tmp_path / "tables")
    write_raw_file(tmp_path / "raw/1.csv", [Flight()])
    (tmp_path / "raw/2.csv.gz").write_bytes(b"")
    incremental.update_carrier_delays(spark, *paths)
    (tmp_path / "raw/2.csv.gz").write_bytes(CORRUPT_BYTES)
    write_raw_file(tmp_path / "raw/3 é%.csv", [Flight()])
    assert collect_sorted_rows(
        incremental.update_carrier_delays(spark, *paths), "flights"
    ) == [(2,)]


def test_fits_broadcast_checks_size_in_bytes(spark):
    narrow_df, wide_df = (
        create_literal_df(spark, [("x" * n,)], {"text": "string"}) for n in (10, 2000)
    )
    with configured(spark, {joins.BROADCAST_BYTES_SETTING: "1000"}):
        assert joins.fits_broadcast(narrow_df) and not joins.fits_broadcast(wide_df)


def test_small_request_table_is_broadcast_to_avoid_shuffle(spark, data_dir):
    plan = get_physical_plan(trips.select_requested_legs(spark, data_dir))
    assert "BroadcastHashJoin LeftSemi" in plan and "hashpartitioning" not in plan


def test_large_request_table_uses_salted_sort_merge_join(
    spark, data_dir, without_broadcast
):
    plan = get_physical_plan(trips.select_requested_legs(spark, data_dir))
    assert "SortMergeJoin LeftSemi" in plan and "salt" in plan


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, without_broadcast, max_hot_keys
):
    id_col = F.col("id")
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(id_col % 3 > 0, id_col % 50).otherwise(0)
    )
    lookup_df = spark.range(40).select(
        id_col.alias("key"), (id_col * 2).alias("answer")
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
        joins.HOT_KEY_ROWS_SETTING: "20",
        joins.MAX_HOT_KEYS_SETTING: str(max_hot_keys),
    }
    with configured(spark, settings):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], id_col)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key")
        )
        rows_per_partition = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition) < (600,)
