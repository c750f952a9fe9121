"""Tests for code paths specific to large or skewed data, and for the main physical plans."""

import re
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.history import write_history
from skyledger.operators.ranking import with_global_position
from skyledger.operators.requests import plan_backfill
from skyledger.operators.salting import salted_join
from skyledger.plans.catalog import discover_queries
from skyledger.plans.inputs import Inputs
from skyledger.plans.statements import statement
from tests.builders import make_reading, collect_sorted_tuples, write_tables
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan_of(cluster, sample_dir, capsys):
    def explain(name, **options):
        QUERIES[name](cluster, sample_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_salted_join_spreads_hot_key_across_all_partitions(cluster):
    skewed_df = cluster.range(3_000).withColumn("word", F.col("id") % 1)
    joined_df = salted_join(
        skewed_df, cluster.range(5).toDF("word").distinct(), ["word"], spread_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3_000
        and len(partition_sizes) == 3
        and max(partition_sizes) < 1_800
    )


def test_salted_join_avoids_broadcast_and_matches_rare_keys(spark, capsys):
    skewed_df = spark.range(200).withColumn(
        "word", F.greatest(F.col("id") - 190, F.lit(0))
    )
    lookup_df = spark.range(9).select(F.col("id").cast("int").alias("word"))
    joined_df = salted_join(skewed_df, lookup_df, ["word"], spread_by="id")
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_tuples(joined_df, "id", "word") == [
        (n, max(n - 190, 0)) for n in range(199)
    ]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("question_usage", "word"),
        ("answer_scoped_questions", "advertiser"),
        ("assistant_stress_test", "advertiser"),
        ("location_groups", "node"),
    ],
)
def test_joins_on_skew_prone_keys_are_salted(plan_of, name, key):
    joins = re.findall(rf"Left keys .*\[{key}#.*", plan_of(name))
    assert joins and all("salt#" in join for join in joins)


def test_assistant_does_not_broadcast_totals_or_questions(
    spark, awkward_dir, plans_of_writes, capsys
):
    QUERIES["assistant_stress_test"](spark, awkward_dir).explain()
    join_strategies = re.findall(r"(\w+Join) \[advertiser#", capsys.readouterr().out)
    assert set(join_strategies) == {"SortMergeJoin"}
    (interpretation_plan,) = plans_of_writes("/interpreted-")
    assert not re.search(
        r"BroadcastHashJoin \[(question_id|word)#", interpretation_plan
    )


def test_global_positions_are_contiguous_across_range_partitions(cluster):
    numbered_df = with_global_position(cluster.range(1000), [F.desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_tuples(numbered_df) == [(n, 999 - n) for n in range(1000)]


def test_backfill_calls_are_scheduled_across_days_in_order(cluster, awkward_dir):
    inputs = Inputs(cluster, awkward_dir)
    backfill_df = plan_backfill(
        inputs.table("locations"), inputs.table("hourly_history"), calls_per_day=7
    )
    call_days = [
        row.call_day
        for row in backfill_df.orderBy(F.desc("start_date"), "city_name").collect()
    ]
    assert call_days == [position // 7 + 1 for position in range(len(call_days))]


def test_baselines_are_exact_when_outlier_thresholds_fall_inside_bins(spark, tmp_path):
    rng = Random(3)
    series = {
        "finer than a bin": [rng.gauss(0, 0.01) for _ in range(300)] + [0.04, 0.2],
        "beyond the bins": [rng.gauss(1e5, 1) for _ in range(100)] + [1e5 + 9, 1e9],
        "exactly three deviations": [0.1] * 9 + [0.7],
        "all equal": [0.1] * 7,
    }
    rows = [
        make_reading(city, hour, pressure_msl=value)
        for city, values in series.items()
        for hour, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, {"hourly_history": rows})
    baselines_df = QUERIES["robust_city_baselines"](spark, data_dir)
    assert_same_table(
        baselines_df.toArrow(), run_sql(statement("robust_city_baselines"), data_dir)
    )
    assert (
        dict(collect_sorted_tuples(baselines_df, "city_name", "removed"))[
            "exactly three deviations"
        ]
        == 0
    )


@pytest.mark.parametrize("name", ["daily_summary", "extreme_top10"])
def test_single_date_report_prunes_other_partitions(
    spark, awkward_dir, warehouse, name
):
    write_history(Inputs(spark, awkward_dir).history(), warehouse)
    files = QUERIES[name](
        spark, warehouse.root, date(2025, 1, 9), date(2025, 1, 9)
    ).inputFiles()
    assert files and all("date=2025-01-09" in file for file in files)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("channel_summary", "customer_id"),
        ("ad_sync_coverage", "customer_id"),
        ("freshness_check", "fetched_at"),
    ],
)
def test_large_table_is_scanned_once(cluster, sample_dir, name, column):
    result_df = QUERIES[name](cluster, sample_dir)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    final_plan = re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", final_plan)
    assert sum(column in columns for columns in scans) == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_hourly", 1),
        ("batch_totals", 1),
        ("fetch_tally", 0),
        ("coercion_loss_audit", 0),
    ],
)
def test_response_bodies_are_shuffled_at_most_once(plan_of, name, shuffles):
    body_shuffle_pattern = r"Exchange\nInput .*body#|partial_first\(body#"
    assert len(re.findall(body_shuffle_pattern, plan_of(name))) == shuffles


def test_response_bodies_are_not_broadcast_even_when_small(spark, sample_dir, capsys):
    hourly_df = QUERIES["flatten_hourly"](spark, sample_dir)
    hourly_df.toArrow()
    hourly_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "SortMergeJoin [response_id" in final_plan


def test_date_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("daily_summary", first=date(2025, 1, 6))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)


def test_readings_are_partially_deduplicated_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("daily_summary")


def test_temperature_query_prunes_unused_columns(plan_of):
    (columns,) = set(re.findall(r"ReadSchema: (.*)", plan_of("temperature_anomalies")))
    assert "temperature_2m" in columns
    assert not re.search("apparent|precipitation|weather_code", columns)


def test_response_body_is_parsed_once_despite_status_filter(plan_of):
    assert plan_of("flatten_hourly").count("StructField(end_of_body") == 1


@pytest.mark.parametrize(
    "name", ["daily_summary", "flatten_hourly", "nearest_locations"]
)
def test_core_plans_avoid_python_udfs_broadcasts_cross_joins_and_single_partitions(
    plan_of, name
):
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["rolling_precipitation", "fill_short_gaps", "stuck_readings", "log_error_alerts"],
)
def test_windows_are_not_partitioned_by_series_key_alone(plan_of, name):
    single_key_window_pattern = (
        r"windowspecdefinition\((city_name|run_id)#\w+, \w+#\w+ ASC"
    )
    assert not re.search(single_key_window_pattern, plan_of(name))
