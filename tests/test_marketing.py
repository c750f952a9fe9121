"""Ad spend and assistant question tests using synthetic rows and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from skyledger.plans.marketing import queries
from tests.builders import at, collect_sorted_tuples, write_tables

SUNDAY = date(2025, 1, 5)
MONDAY = date(2025, 1, 6)


def search(
    report_date: date, cost_micros: int, conversions: int, synced: float
) -> dict:
    metrics = {"cost_micros": cost_micros, "conversions": conversions}
    campaign = {
        "customer_id": 1,
        "campaign_id": 7,
        "campaign_name": f"named on {report_date.day}",
    }
    return {
        **campaign,
        "report_date": report_date,
        "metrics": metrics,
        "synced_at": at(synced),
    }


def social(date_start: str, amount: str, synced: float) -> dict:
    actions = [{"action_type": kind, "total": 2} for kind in ("purchase", "video_view")]
    campaign = {"ad_account_id": 2, "campaign_id": 7, "actions": actions}
    return {
        **campaign,
        "date_start": date_start,
        "amount_spent": amount,
        "pulled_at": at(synced),
    }


def question(question_id: int, asked_hour: float, text: str, outcome: str) -> dict:
    scope = {
        "advertiser": "Ox",
        "channel": "search",
        "start_date": SUNDAY,
        "end_date": SUNDAY,
    }
    record = {
        "question_id": question_id,
        "asked_at": at(asked_hour),
        "question": text,
        "outcome": outcome,
    }
    return record | scope


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    channels = {1: "search", 2: "social", 3: "social"}
    tables = {
        "ad_accounts": [
            {"account_id": account_id, "channel": channel, "advertiser": "Ox"}
            for account_id, channel in channels.items()
        ],
        "search_ad_feed": [
            search(SUNDAY, 9_000_000, 9, synced=130),
            search(SUNDAY, 1_005_000, 1, synced=150),
            *[search(MONDAY, 2_990_000, 1, synced=175)] * 2,
        ],
        "social_ad_feed": [
            social("2025-01-06", " 8.97 ", 150),
            social("2025-02-30", "5", 999),
        ],
        "assistant_questions": [
            question(1, 119, "How is Ox doing?", "answered"),
            question(2, 120, "how is  OX doing", "answered"),
            question(3, 144, "Ox: totals", "answered"),
            question(4, 144, "totals", "failed"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("marketing"), tables)


def test_summary_uses_latest_sync_and_scopes_campaign_ids_by_channel(spark, folder):
    columns = (
        "channel",
        "spend",
        "conversions",
        "cost_per_conversion",
        "campaigns",
        "advertisers",
    )
    assert collect_sorted_tuples(queries.channel_summary(spark, folder), *columns) == [
        ("all", Decimal("12.97"), 4, 3.2425, 2, 1),
        ("search", Decimal("4.00"), 2, 2.0, 1, 1),
        ("social", Decimal("8.97"), 2, 4.485, 1, 1),
    ]


def test_weeks_begin_on_monday(spark, folder):
    weekly_df = queries.channel_week_over_week(spark, folder).filter(
        "channel = 'search'"
    )
    assert collect_sorted_tuples(
        weekly_df, "week_start", "spend_change", "spend_share"
    ) == [
        (date(2024, 12, 30), None, 1.0),
        (MONDAY, Decimal("1.98"), 0.25),
    ]


def test_campaigns_are_ranked_by_spend_and_use_latest_name(spark, folder):
    ranked = collect_sorted_tuples(
        queries.top_campaigns(spark, folder), "place", "channel", "campaign"
    )
    assert ranked == [(1, "social", None), (2, "search", "named on 6")]


def test_account_is_fresh_at_25_hour_lag_and_stale_if_never_synced(spark, folder):
    columns = ("account_id", "campaigns", "is_stale")
    coverage = collect_sorted_tuples(queries.ad_sync_coverage(spark, folder), *columns)
    assert coverage == [(1, 1, False), (2, 1, False), (3, 0, True)]


def test_answers_use_metrics_as_of_question_date(spark, folder):
    answers = collect_sorted_tuples(
        queries.answer_scoped_questions(spark, folder), "question_id", "spend"
    )
    assert answers == [(1, None), (2, Decimal("9.00")), (3, Decimal("1.01"))]


def test_question_patterns_ignore_advertiser_names_case_and_punctuation(spark, folder):
    usage = collect_sorted_tuples(
        queries.question_usage(spark, folder), "pattern", "asked", "failure_rate"
    )
    assert usage == [("how is doing", 2, 0.0), ("totals", 2, 0.5)]
