"""Tests for question parsing and grading. All questions and advertisers here are synthetic."""

from datetime import date

from skyledger.operators.assistant import parse_questions
from skyledger.plans.marketing.queries import assistant_stress_test
from skyledger.plans.statements import statement
from tests.builders import at, make_df, collect_sorted_tuples, write_tables
from tests.compare import run_sql

NAMES = ["Ox", "Ox & Daughters", "Why Search", "Twin Cycles", "TWIN cycles"]
YESTERDAY = date(2025, 1, 9)


def read(spark, questions, *columns):
    accounts_df = make_df(
        spark, "ad_accounts", [{"advertiser": name} for name in NAMES]
    )
    rows = [
        {"question_id": question_id, "asked_at": at(9 * 24 + 23), "question": text}
        for question_id, text in enumerate(questions)
    ]
    parsed_df = parse_questions(
        make_df(spark, "assistant_questions", rows), accounts_df
    )
    parsed_rows = [
        row[1:] for row in collect_sorted_tuples(parsed_df, "question_id", *columns)
    ]
    return dict(zip(questions, parsed_rows, strict=True))


def test_parses_scope_from_question_text(spark):
    expected = {
        "What did OX &  daughters spend on social over the last 7 days?": (
            ("spend", "Ox & Daughters", "social", date(2025, 1, 3), YESTERDAY, None)
        ),
        "how is Why Search doing overall yesterday": (
            ("overview", "Why Search", None, YESTERDAY, YESTERDAY, None)
        ),
    }
    columns = ("intent", "advertiser", "channel", "start_date", "end_date", "declined")
    assert read(spark, expected, *columns) == expected


def test_tolerates_transposed_letters_outside_names_and_numbers(spark):
    expected = {
        "what did Ox sepnd on search in the psat 2 dasy": (
            "spend",
            date(2025, 1, 8),
            None,
        ),
        "ottals for Ox ovreall yetserday": ("overview", YESTERDAY, None),
        "totals for Ox overall in the past 3 0days": (
            "overview",
            None,
            "unclear_period",
        ),
    }
    assert read(spark, expected, "intent", "start_date", "declined") == expected


def test_declines_ambiguous_or_out_of_scope_questions(spark):
    expected = {
        None: ("unclear_intent",),
        "where should Ox move its budget": ("out_of_scope",),
        "totals for Twin Cycles overall yesterday": ("unclear_advertiser",),
        "totals for Ox on search": ("unclear_period",),
        "totals for Ox on serach yesterday": ("unclear_channel",),
    }
    assert read(spark, expected, "declined") == expected


def test_reply_metrics_match_logged_scopes(spark, sample_dir):
    replies = assistant_stress_test(spark, sample_dir).toArrow().to_pylist()
    expected_answers = run_sql(
        statement("answer_scoped_questions"), sample_dir
    ).to_pylist()
    replies_by_id = {reply["question_id"]: reply for reply in replies}
    assert (
        len(replies_by_id)
        == len(replies)
        == run_sql("FROM assistant_questions", sample_dir).num_rows
    )

    correct = [
        answer
        for answer in expected_answers
        if replies_by_id[answer["question_id"]]["grade"] == "correct"
    ]
    assert len(correct) >= 0.9 * len(expected_answers)
    assert sum(reply["grade"] == "wrong" for reply in replies) <= 0.01 * len(
        expected_answers
    )
    for answer in correct:
        reply = replies_by_id[answer["question_id"]]
        assert (reply["spend"], reply["conversions"]) == (
            answer["spend"],
            answer["conversions"],
        )


def test_each_intent_returns_requested_metric(spark, tmp_path):
    def make_feed_row(campaign_id, day, cost, conversions):
        metrics = {"cost_micros": cost * 1_000_000, "conversions": conversions}
        time_fields = {"report_date": date(2025, 1, day), "synced_at": at(9 * 24)}
        return {
            "customer_id": 1,
            "campaign_id": campaign_id,
            "metrics": metrics,
            **time_fields,
        }

    intent_phrases = ["cost per conversion of", "compare", "biggest campaigns of"]
    scope = {"advertiser": "Ox", "start_date": YESTERDAY, "end_date": YESTERDAY}
    log_fields = {"outcome": "answered", "asked_at": at(220), **scope}
    tables = {
        "ad_accounts": [{"account_id": 1, "channel": "search", "advertiser": "Ox"}],
        "search_ad_feed": [
            make_feed_row(1, 8, 7, 1),
            make_feed_row(1, 9, 2, 1),
            make_feed_row(2, 9, 10, 3),
        ],
        "assistant_questions": [
            {
                "question_id": i,
                "question": f"{phrase} Ox overall yesterday",
                **log_fields,
            }
            for i, phrase in enumerate(intent_phrases)
        ],
    }
    replies_df = assistant_stress_test(spark, write_tables(tmp_path, tables)).orderBy(
        "question_id"
    )
    cost, comparison, ranking = replies_df.collect()
    assert {reply.grade for reply in (cost, comparison, ranking)} == {"correct"}
    assert cost.cost_per_conversion == 3
    assert (
        comparison.spend,
        comparison.spend_before,
        comparison.conversions_before,
    ) == (12, 7, 1)
    assert [(row.campaign_id, row.spend) for row in ranking.top_campaigns] == [
        (2, 10),
        (1, 2),
    ]
