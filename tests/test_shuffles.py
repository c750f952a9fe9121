"""Tests for how often jobs shuffle the readings and how much data tasks buffer beforehand."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import history
from skyledger.operators.readings import current_readings, with_date
from skyledger.operators.revisions import build_versions
from skyledger.plans.catalog import discover_queries
from skyledger.plans.inputs import Inputs
from skyledger.plans.statements import statement
from skyledger.storage import layout
from tests.builders import (
    at,
    body,
    make_df,
    location,
    make_reading,
    make_response,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    """Write data for two dates over a week apart, with a revised, an archived and a new reading."""
    january = {"start_date": date(2025, 1, 1), "end_date": date(2025, 1, 31)}
    history_values = [(0, 900, 1.0), (0, 901, 2.0), (1, 900, 3.0), (240, 900, 4.0)]
    tables = {
        "locations": [location("A")],
        "hourly_history": [
            make_reading("A", hour, fetched, temperature_2m=temp)
            for hour, fetched, temp in history_values
        ],
        "api_responses": [make_response(1, "A", body([241], temperature_2m=[5.0]))],
        "archive_responses": [
            make_response(2, "A", body([1], temperature_2m=[6.0]), **january)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


def shuffles(plans: list[str]) -> list[int]:
    return [plan.count(" Exchange ") for plan in plans]


def test_maintenance_shuffles_once_per_job_and_archives_without_shuffle(
    spark, small_dir, plans_of_writes
):
    tiers_df = QUERIES["warehouse_maintenance_cycle"](spark, small_dir)
    expected = [("long_term", 2), ("long_term", 6), ("served", 4), ("served", 5)]
    assert collect_sorted_tuples(tiers_df, "tier", "temperature_2m") == expected
    assert set(shuffles(plans_of_writes("/hourly_history/"))) == {1}
    assert shuffles(plans_of_writes("/long_term_history/")) == [0]


def test_compacted_rows_are_recompacted_when_they_overlap_archived_rows(
    spark, warehouse
):
    def append_readings(spec, *hours):
        readings_df = make_df(
            spark, "hourly_history", [make_reading("A", hour) for hour in hours]
        )
        warehouse.table(spec).append(with_date(readings_df))

    append_readings(layout.HISTORY, 0, 240)
    history.compact_history(warehouse)
    append_readings(layout.LONG_TERM_HISTORY, 0)
    history.archive_old_dates(warehouse)
    assert history.compact_history(warehouse) == (2, 1)


@pytest.mark.parametrize(
    ("rows_per_day", "stitched"), [(0, {"A", "B"}), (3, {"A"}), (9, set())]
)
def test_partial_versions_are_merged_only_for_skewed_days_with_same_result(
    spark, rows_per_day, stitched
):
    fetches = [(10, 0.0), (10, 1.0), (11, 1.0), (11.5, 2.0), (12, 1.0)]
    rows = [
        make_reading("A", 0, fetched, temperature_2m=value)
        for fetched, value in fetches
    ]
    rows.append(make_reading("B", 0))
    versions_df = build_versions(make_df(spark, "hourly_history", rows), rows_per_day)
    assert collect_sorted_tuples(
        versions_df, "city_name", "version", "valid_to", "fetches", "temperature_2m"
    ) == [
        ("A", 1, at(11.5), 2, 1),
        ("A", 2, at(12), 1, 2),
        ("A", 3, None, 1, 1),
        ("B", 1, None, 1, None),
    ]
    partial_version_files = [
        file for file in versions_df.inputFiles() if "/versions-" in file
    ]
    assert {
        row.city_name for row in spark.read.parquet(*partial_version_files).collect()
    } == stitched


def test_refresh_shuffles_readings_once_per_write(spark, small_dir, plans_of_writes):
    daily_df = QUERIES["refresh_daily_summary"](spark, small_dir)
    assert collect_sorted_tuples(daily_df, "avg_temp_c", "change") == [(4.5, "updated")]
    assert shuffles(plans_of_writes("/enriched_readings/")) == [1, 1]
    assert shuffles(plans_of_writes("/merged-")) == [1]


def test_upsert_shuffles_readings_once_per_write(spark, small_dir, plans_of_writes):
    hourly_df = QUERIES["upsert_latest_readings"](spark, small_dir)
    expected = [(2, -0.5), (3, 0.5), (4, -0.5), (5, 0.5)]
    assert (
        collect_sorted_tuples(
            hourly_df, "temperature_2m", "temp_deviation_from_daily_mean"
        )
        == expected
    )
    assert shuffles(plans_of_writes("/enriched_readings/")) == [1, 1]


def test_backfill_shuffles_readings_once_per_write(spark, small_dir, plans_of_writes):
    hourly_df = QUERIES["archive_backfill"](spark, small_dir)
    assert collect_sorted_tuples(hourly_df, "temperature_2m") == [(2,), (4,), (6,)]
    assert shuffles(plans_of_writes("/hourly_history/")) == [1, 1]
    assert shuffles(plans_of_writes("/archived-hours-")) == [1]


def test_alert_stream_shuffles_once_per_batch_write(spark, small_dir, plans_of_writes):
    QUERIES["stream_severe_alerts"](spark, small_dir)
    assert set(shuffles(plans_of_writes("/live_alert_ledger/"))) == {1}


def test_report_stream_shuffles_once_per_batch_write(spark, small_dir, plans_of_writes):
    daily_df = QUERIES["stream_daily_summary"](spark, small_dir)
    assert collect_sorted_tuples(daily_df, "avg_temp_c") == [(2.5,), (4,)]
    assert set(shuffles(plans_of_writes("/live_readings/"))) == {1}


def sorts_or_aggregates_in_scan_stage(plan: str) -> bool:
    """Return whether the history scan stage sorts or aggregates before the first shuffle."""
    downstream_plan, scan_node, _ = plan.partition("FileScan parquet [city_name")
    assert scan_node
    return bool(
        re.search("Sort|Aggregate", downstream_plan.rpartition(" Exchange ")[2])
    )


@pytest.mark.parametrize(
    "name",
    [
        "missing_hour_gaps",
        "fill_short_gaps",
        "derive_hourly_fields",
        "extreme_hours",
        "extreme_top10",
        "null_audit",
        "weekly_rollup",
        "extreme_top_per_city",
        "daily_city_leaders",
        "daily_summary",
        "load_delays",
    ],
)
def test_history_scan_stage_does_not_sort_or_aggregate(spark, small_dir, capsys, name):
    QUERIES[name](spark, small_dir).explain()
    assert not sorts_or_aggregates_in_scan_stage(capsys.readouterr().out)


def test_compaction_sorts_only_after_its_single_shuffle(
    spark, small_dir, plans_of_writes
):
    assert QUERIES["dedupe_latest"](spark, small_dir).count() == 3
    (plan,) = plans_of_writes("/hourly_history/")
    assert shuffles([plan]) == [1] and not sorts_or_aggregates_in_scan_stage(plan)


def test_risk_examples_are_sorted_only_after_a_shuffle(
    spark, small_dir, plans_of_writes
):
    QUERIES["severe_risk_model"](spark, small_dir)
    (plan,) = plans_of_writes("/examples-")
    assert not sorts_or_aggregates_in_scan_stage(plan)


def repartitions_before_aggregation(plan: str) -> bool:
    """Return whether deduplicated readings are rebalanced before any partial aggregation."""
    downstream_plan, dedup_window, _ = plan.rpartition("Window [row_number()")
    assert dedup_window and "Aggregate" in downstream_plan
    dedup_stage = downstream_plan.rpartition(" Exchange ")[2]
    return (
        "REBALANCE_PARTITIONS_BY_COL" in dedup_stage and "Aggregate" not in dedup_stage
    )


@pytest.mark.parametrize("name", ["daily_summary", "daily_comfort_gap", "daily_trend"])
def test_daily_reports_repartition_before_aggregation(spark, small_dir, capsys, name):
    QUERIES[name](spark, small_dir).explain()
    assert repartitions_before_aggregation(capsys.readouterr().out)


def test_weekly_rollup_repartitions_before_aggregation(spark, small_dir, capsys):
    rollup_df = QUERIES["weekly_rollup"](spark, small_dir)
    rollup_df.explain()
    assert repartitions_before_aggregation(capsys.readouterr().out)
    weekly_rows = collect_sorted_tuples(
        rollup_df.filter("level = 'city_week'"), "week_start", "readings", "avg_temp_c"
    )
    assert weekly_rows == [(date(2024, 12, 30), 2, 2.5), (date(2025, 1, 6), 1, 4)]


def test_daily_city_leaders_repartitions_before_aggregation(spark, small_dir, capsys):
    leaders_df = QUERIES["daily_city_leaders"](spark, small_dir)
    leaders_df.explain()
    assert repartitions_before_aggregation(capsys.readouterr().out)
    hottest = collect_sorted_tuples(
        leaders_df.filter("measure = 'max_temp_c'"), "date", "place", "measure_value"
    )
    assert hottest == [(date(2025, 1, 1), 1, 3), (date(2025, 1, 11), 1, 4)]


def test_large_history_is_sorted_in_more_tasks_than_configured_shuffle_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    cities_df = session.range(2_400_000).select(
        F.col("id").cast("string").alias("city_name")
    )
    reading_df = make_df(session, "hourly_history", [make_reading("A", 0)]).drop(
        "city_name"
    )
    current_df = current_readings(cities_df.crossJoin(reading_df))
    partition_sizes = [
        size for _, size in current_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_400_000 and max(partition_sizes) < 2_000_000


def test_large_history_is_deduplicated_in_two_stages(spark, monkeypatch, capsys):
    monkeypatch.setattr("skyledger.operators.readings.ROWS_PER_TASK", 10)
    rows = [
        make_reading("A", 0, fetched, temperature_2m=-1.0 * fetched)
        for fetched in (1, 2)
    ]
    current_df = current_readings(
        make_df(spark, "hourly_history", rows * 35).repartition(5)
    )
    current_df.explain()
    partition_specs = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    shuffle_keys = [re.sub(r"#\d+", "", spec) for spec in partition_specs]
    assert shuffle_keys == ["city_name, date, 7", "city_name, date, _source, 7"]
    assert collect_sorted_tuples(current_df, "fetched_at", "temperature_2m") == [
        (at(2), -2)
    ]


def test_input_is_rebalanced_before_shuffling_to_many_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("skyledger.operators.readings.ROWS_PER_TASK", 1)
    rows = [
        make_reading("A", hour, fetched) for hour in range(67) for fetched in (1, 3, 2)
    ]
    current_df = Inputs(
        spark, write_tables(tmp_path, {"hourly_history": rows})
    ).current_readings()
    current_df.explain()
    *later_exchanges, first_exchange = re.findall(
        r"Exchange \w+\(.*, (\d+)\), (\w+)", capsys.readouterr().out
    )
    assert first_exchange[1] == "REBALANCE_PARTITIONS_BY_COL"
    assert later_exchanges == [("201", "REPARTITION_BY_NUM")] * 2
    assert collect_sorted_tuples(current_df, "timestamp", "fetched_at") == [
        (at(hour), at(3)) for hour in range(67)
    ]


@pytest.mark.parametrize(
    "name",
    ["daily_city_leaders", "null_audit", "snapshot_replacement_diff", "stuck_readings"],
)
def test_results_are_unchanged_with_more_sort_partitions(
    spark, awkward_dir, monkeypatch, name
):
    rows_per_task = Inputs(spark, awkward_dir).history().count() // 24
    monkeypatch.setattr("skyledger.operators.readings.ROWS_PER_TASK", rows_per_task)
    actual = QUERIES[name](spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(statement(name), awkward_dir))
