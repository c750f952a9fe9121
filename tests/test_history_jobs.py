"""Tests for failure recovery and idempotency of the maintenance jobs."""

from datetime import date

import pytest

from skyledger.jobs import ad_sync, backfill, history, incremental, upsert
from skyledger.operators.readings import enrich, with_date
from skyledger.operators.reports import summarise_days
from skyledger.operators.rules import Range
from skyledger.plans.history.queries import partitioned_history_write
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
)
from tests.compare import assert_same_rows, assert_same_table, run_sql


def day(day_of_month):
    return date(2025, 1, day_of_month)


@pytest.fixture
def locations(spark):
    return make_df(spark, "locations", map(location, "AB"))


@pytest.fixture
def nine_days(spark):
    return make_df(
        spark, "hourly_history", [make_reading("A", 24 * n + 23) for n in range(9)] * 2
    )


def test_interrupted_history_write_resumes_at_unfinished_chunk(
    nine_days, warehouse, stop_before_publishing
):
    with stop_before_publishing(layout.HISTORY, after=1):
        history.write_history(nine_days, warehouse, dates_per_chunk=6)
    assert history.write_history(nine_days, warehouse) == [day(7), day(8), day(9)]
    assert history.write_history(nine_days, warehouse) == []
    table = warehouse.table(layout.HISTORY)
    assert_same_rows(table.read(), nine_days)
    assert all("date=2025-01-03" in file for file in table.read([day(3)]).inputFiles())


def test_partition_stats_match_written_data(spark, awkward_dir):
    partition_stats = partitioned_history_write(spark, awkward_dir).toArrow()
    row_stats = partition_stats.drop_columns(["files", "largest_file_rows"])
    assert_same_table(row_stats, run_sql(statement("rows_per_date"), awkward_dir))
    for row in partition_stats.to_pylist():
        assert row["row_count"] / row["files"] <= row["largest_file_rows"] <= 100_000


def test_incremental_append_uses_per_city_watermark_and_is_idempotent(
    spark, locations, warehouse, stop_before_publishing
):
    table = warehouse.table(layout.HISTORY)
    table.replace(with_date(make_df(spark, "hourly_history", [make_reading("A", 1)])))
    rows = [
        make_response(1, "A", body([0, 1, 2])),
        make_response(2, "B", body([0])),
        make_response(3, "B", ""),
    ]
    responses_df = make_df(spark, "api_responses", rows)

    with stop_before_publishing(layout.HISTORY):
        incremental.append_new_hours(responses_df, locations, warehouse)
    assert incremental.append_new_hours(responses_df, locations, warehouse).count() == 2
    assert incremental.append_new_hours(responses_df, locations, warehouse).isEmpty()

    stored_keys = collect_sorted_tuples(table.read(), "city_name", "timestamp")
    assert stored_keys == [("A", at(1)), ("A", at(2)), ("B", at(0))]
    rejected_df = warehouse.table(layout.REJECTED_RESPONSES).read()
    assert collect_sorted_tuples(rejected_df, "response_id", "reason") == [
        (3, "invalid_json")
    ]
    runs = collect_sorted_tuples(
        warehouse.table(layout.RUNS).read(), "succeeded", "rows_loaded"
    )
    assert runs == [(False, 0), (True, 0), (True, 2)]


def test_compaction_reports_input_and_output_row_counts(nine_days, warehouse):
    assert history.write_compacted(nine_days, warehouse.table(layout.HISTORY)) == (
        18,
        9,
    )
    history.write_history(nine_days, warehouse)
    history.archive_old_dates(warehouse)
    assert [history.compact_history(warehouse) for _ in range(2)] == [(18, 9), (0, 0)]


def test_interleaved_maintenance_jobs_do_not_drop_or_duplicate_rows(
    spark, locations, warehouse
):
    def make_initial_load(cloud_cover):
        rows = [make_reading("A", hour, cloud_cover=cloud_cover) for hour in (0, 240)]
        return make_df(spark, "hourly_history", rows)

    responses = [
        make_response(1, "A", body([0, 241])),
        make_response(2, "B", body([1])),
    ]
    responses_df = make_df(spark, "api_responses", responses)
    january = {"start_date": day(1), "end_date": day(31)}
    archive_df = make_df(
        spark, "archive_responses", [make_response(3, "A", body([2]), **january)]
    )

    def make_expected_rows(cloud_cover):
        old = [("A", at(0), cloud_cover), ("A", at(2), None), ("B", at(1), None)]
        recent = [("A", at(240), cloud_cover), ("A", at(241), None)]
        return [("long_term", *row) for row in old] + [
            ("served", *row) for row in recent
        ]

    def read_stored_rows():
        df = history.read_tiers(warehouse)
        return collect_sorted_tuples(
            df, "tier", "city_name", "timestamp", "cloud_cover"
        )

    jobs = [
        lambda: history.write_history(make_initial_load(1.0), warehouse),
        lambda: incremental.append_new_hours(responses_df, locations, warehouse),
        lambda: history.archive_old_dates(warehouse),
        lambda: backfill.backfill_months(archive_df, locations, warehouse),
        lambda: history.compact_history(warehouse),
    ]
    for job in jobs:
        job()
    for job in jobs:
        job()
        assert read_stored_rows() == make_expected_rows(1.0)
    assert history.write_history(make_initial_load(2.0), warehouse) == [day(1), day(11)]
    assert read_stored_rows() == make_expected_rows(2.0)


def test_jobs_handle_timestamps_outside_years_1_to_9999(spark, locations, warehouse):
    text = '{"hourly": {"time": ["9999-12-31T23:00-02:00", "0001-01-01T00:00+02:00"]}}'
    responses_df = make_df(spark, "api_responses", [make_response(1, "A", text)])
    for _ in range(2):
        incremental.append_new_hours(responses_df, locations, warehouse)
        history.compact_history(warehouse)
        history.archive_old_dates(warehouse)
        upsert.upsert_and_refresh_summary(responses_df, locations, warehouse)
    assert collect_sorted_tuples(history.read_tiers(warehouse), "tier") == [
        ("long_term",),
        ("served",),
    ]
    assert (
        warehouse.table(layout.DAILY_SUMMARY).read().filter("date IS NOT NULL").count()
        == 2
    )


def test_load_without_valid_rows_leaves_published_table_unchanged(spark, warehouse):
    rules = {"temperature_2m": Range(0, 10)}
    valid = make_reading("A", 0, temperature_2m=10.0)
    invalid = make_reading("A", 1, temperature_2m=10.1)
    for rows, expected_counts in (
        ([valid, invalid], (1, 1)),
        ([valid, invalid], (1, 1)),
        ([invalid, invalid], (0, 2)),
    ):
        readings_df = make_df(spark, "hourly_history", rows)
        assert history.load_validated(readings_df, rules, warehouse) == expected_counts
        assert collect_sorted_tuples(
            warehouse.table(layout.VALID_READINGS).read(), "temperature_2m"
        ) == [(10.0,)]


def test_interrupted_archival_moves_rows_exactly_once_with_late_arriving_data(
    spark, nine_days, warehouse, stop_before_publishing
):
    serving_table = warehouse.table(layout.HISTORY)
    serving_table.replace(with_date(nine_days))
    with stop_before_publishing(layout.HISTORY):
        history.archive_old_dates(warehouse)
    serving_table.append(
        with_date(make_df(spark, "hourly_history", [make_reading("A", 0)]))
    )

    assert history.archive_old_dates(warehouse) == [day(1), day(2)]
    assert history.archive_old_dates(warehouse) == []
    tier_counts = collect_sorted_tuples(
        history.describe_tiers(warehouse), "tier", "row_count"
    )
    assert tier_counts == [("long_term", 5), ("served", 14)]


def test_merging_files_after_interrupted_archival_does_not_duplicate_rows(
    nine_days, warehouse, stop_before_publishing
):
    for _ in range(2):
        warehouse.table(layout.HISTORY).append(with_date(nine_days))
    with stop_before_publishing(layout.HISTORY):
        history.archive_old_dates(warehouse)

    history.merge_files(warehouse)
    history.archive_old_dates(warehouse)

    assert len(warehouse.table(layout.HISTORY).version().folders) == 7
    tier_counts = collect_sorted_tuples(
        history.describe_tiers(warehouse), "tier", "row_count"
    )
    assert tier_counts == [("long_term", 8), ("served", 28)]


@pytest.fixture
def revision(spark, warehouse):
    """Seed three readings and return responses that cause an update, a no-op and an insert."""
    existing_rows = [
        make_reading("A", hour, fetched=100, temperature_2m=10.0) for hour in (0, 1, 24)
    ]
    readings_df = make_df(spark, "hourly_history", existing_rows)
    warehouse.table(layout.ENRICHED_READINGS).replace(enrich(readings_df))
    warehouse.table(layout.DAILY_SUMMARY).replace(summarise_days(readings_df))
    rows = [
        make_response(1, "A", body([0], temperature_2m=[20]), fetched=101),
        make_response(2, "A", body([1], temperature_2m=[99]), fetched=100),
        make_response(3, "B", body([0], temperature_2m=[1])),
    ]
    return make_df(spark, "api_responses", rows)


def test_upsert_recomputes_daily_mean_deviation_for_unchanged_readings(
    revision, locations, warehouse, stop_before_publishing
):
    table = warehouse.table(layout.ENRICHED_READINGS)
    with stop_before_publishing(layout.ENRICHED_READINGS):
        upsert.upsert_responses(revision, locations, warehouse)
    assert table.read().count() == 3

    assert upsert.upsert_responses(revision, locations, warehouse) == (1, 1, 2)
    assert upsert.upsert_responses(revision, locations, warehouse) == (0, 0, 4)
    assert collect_sorted_tuples(
        table.read(), "city_name", "timestamp", "temp_deviation_from_daily_mean"
    ) == [
        ("A", at(0), 5.0),
        ("A", at(1), -5.0),
        ("A", at(24), 0.0),
        ("B", at(0), 0.0),
    ]


@pytest.mark.parametrize(
    "unpublished", [layout.DAILY_SUMMARY, layout.ENRICHED_READINGS]
)
def test_summary_matches_merged_readings_after_retrying_interrupted_refresh(
    revision, locations, warehouse, stop_before_publishing, unpublished
):
    with stop_before_publishing(unpublished):
        upsert.upsert_and_refresh_summary(revision, locations, warehouse)
    assert (
        upsert.upsert_and_refresh_summary(revision, locations, warehouse).count() == 2
    )

    summary_df = warehouse.table(layout.DAILY_SUMMARY).read()
    assert_same_rows(
        summary_df, summarise_days(warehouse.table(layout.ENRICHED_READINGS).read())
    )
    assert collect_sorted_tuples(summary_df, "avg_temp_c") == [(1.0,), (10.0,), (15.0,)]


def test_backfill_skips_completed_months_unless_refetched(
    spark, locations, warehouse, stop_before_publishing
):
    def make_archive_df(*rows):
        return make_df(spark, "archive_responses", rows)

    december = {"start_date": date(2024, 12, 1), "end_date": date(2024, 12, 31)}
    january = {"start_date": day(1), "end_date": day(31)}
    rows = [
        make_response(1, "A", body([-1, 5], cloud_cover=[1, 1]), **december),
        make_response(2, "A", body([0], cloud_cover=[2]), **january),
        make_response(3, "B", None, http_status=500, **january),
    ]
    table = warehouse.table(layout.HISTORY)
    table.replace(
        with_date(
            make_df(
                spark, "hourly_history", [make_reading("B", 0), make_reading("B", 24)]
            )
        )
    )
    unaffected_files = table.read([day(2)]).inputFiles()

    with stop_before_publishing(layout.HISTORY, after=1):
        backfill.backfill_months(make_archive_df(*rows), locations, warehouse)
    assert backfill.backfill_months(make_archive_df(*rows), locations, warehouse) == [
        day(1)
    ]
    refetched = make_response(
        4, "A", body([-1], cloud_cover=[3]), fetched=3000, **december
    )
    reloaded_months = backfill.backfill_months(
        make_archive_df(*rows, refetched), locations, warehouse
    )
    assert reloaded_months == [date(2024, 12, 1)]

    assert collect_sorted_tuples(
        table.read(), "city_name", "timestamp", "cloud_cover"
    ) == [
        ("A", at(-1), 3.0),
        ("A", at(0), 2.0),
        ("B", at(0), None),
        ("B", at(24), None),
    ]
    assert table.read([day(2)]).inputFiles() == unaffected_files
    rejected_df = warehouse.table(layout.REJECTED_ARCHIVES).read()
    reasons = collect_sorted_tuples(rejected_df, "start_date", "end_date", "reason")
    assert reasons == [(day(1), day(31), "request_failed")]


def test_overlapping_archive_ranges_break_ties_by_highest_response_id(
    spark, locations, warehouse
):
    rows = [
        make_response(
            1,
            "A",
            body([0], cloud_cover=[1]),
            start_date=date(2024, 11, 5),
            end_date=day(2),
        ),
        make_response(
            2, "A", body([0], cloud_cover=[2]), start_date=day(1), end_date=day(31)
        ),
        make_response(
            3,
            "A",
            body([0], cloud_cover=[3]),
            start_date=date(2025, 3, 9),
            end_date=day(1),
        ),
    ]
    backfill.backfill_months(
        make_df(spark, "archive_responses", rows), locations, warehouse
    )
    assert collect_sorted_tuples(
        warehouse.table(layout.HISTORY).read(), "cloud_cover"
    ) == [(2.0,)]


def test_ad_sync_handles_out_of_order_and_interrupted_loads(
    spark, awkward_dir, warehouse, stop_before_publishing
):
    inputs = Inputs(spark, awkward_dir)
    accounts_df = inputs.table("ad_accounts")
    early_load, late_load = ad_sync.split_by_sync_time(inputs.feeds(), 2)

    with stop_before_publishing(layout.CHANNEL_SYNCS):
        ad_sync.merge_load(late_load, accounts_df, warehouse)
    for load in (late_load, early_load):
        ad_sync.merge_load(load, accounts_df, warehouse)

    merged_df = warehouse.table(layout.CAMPAIGN_DAYS).read()
    assert_same_table(
        merged_df.toArrow(), run_sql(statement("ad_warehouse_sync"), awkward_dir)
    )
    watermarks = collect_sorted_tuples(warehouse.table(layout.CHANNEL_SYNCS).read())
    assert watermarks == [("search", at(266)), ("social", at(266))]
    invalid_count = (
        inputs.table("social_ad_feed")
        .filter("length(date_start) > 10")
        .distinct()
        .count()
    )
    reasons = collect_sorted_tuples(
        warehouse.table(layout.REJECTED_FEED_ROWS).read(), "reason"
    )
    assert reasons == [("bad_date",)] * invalid_count
