"""Standardised spend and conversion metrics across channels, and the reports built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import ad_sync
from skyledger.operators import assistant, channels, questions
from skyledger.plans.inputs import Inputs
from skyledger.storage import layout
from skyledger.storage.warehouse import Warehouse


def standardise_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both ad feeds into one daily campaign table, quarantining rows with invalid dates."""
    inputs = Inputs(spark, data_dir)
    quarantine_table = Warehouse.trial(spark).table(layout.REJECTED_FEED_ROWS)
    quarantine_table.replace(channels.rejected_feed_rows(inputs.feeds()))
    return inputs.campaign_days()


def ad_warehouse_sync(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the feeds into the daily campaign table in successive batches and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    for batch in ad_sync.split_by_sync_time(inputs.feeds(), num_batches):
        ad_sync.merge_load(batch, inputs.table("ad_accounts"), warehouse)
    return warehouse.table(layout.CAMPAIGN_DAYS).read()


def channel_summary(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Summarise marketing performance and data coverage per channel and overall."""
    return channels.summarise_channels(
        Inputs(spark, data_dir).campaign_days(), start_date, end_date
    )


def channel_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertiser's metrics week over week and across channels."""
    return channels.compare_week_over_week(Inputs(spark, data_dir).campaign_days())


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's top five campaigns by spend, with cost per conversion."""
    return channels.get_top_campaigns_by_spend(Inputs(spark, data_dir).campaign_days())


def ad_sync_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and completeness per ad account."""
    inputs = Inputs(spark, data_dir)
    return channels.summarise_sync_coverage(
        inputs.campaign_days(), inputs.table("ad_accounts")
    )


def restatement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each channel restates its daily metrics, by age of the data."""
    return channels.profile_restatements(
        channels.normalise_feeds(Inputs(spark, data_dir).feeds())
    )


def answer_scoped_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for each answered question as of the date it was asked."""
    inputs = Inputs(spark, data_dir)
    scopes = questions.filter_scoped_questions(inputs.table("assistant_questions"))
    totals = questions.known_totals(
        channels.normalise_feeds(inputs.feeds()), inputs.table("ad_accounts")
    )
    return questions.answer_as_of(scopes, totals).select(
        "question_id", *questions.ANSWER_COLUMNS
    )


def question_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and failure frequency per question pattern."""
    inputs = Inputs(spark, data_dir)
    question_log = inputs.table("assistant_questions")
    accounts = inputs.table("ad_accounts")
    return questions.count_usage_patterns(question_log, accounts)


def assistant_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-parse and answer every logged question, then grade the answers against the log."""
    inputs = Inputs(spark, data_dir)
    question_log = inputs.table("assistant_questions")
    accounts = inputs.table("ad_accounts")
    syncs = channels.normalise_feeds(inputs.feeds())
    return assistant.grade_replies(
        assistant.parse_questions(question_log, accounts), question_log, syncs, accounts
    )
