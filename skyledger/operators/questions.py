"""Point-in-time answers and usage patterns for staff questions about ad spend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.exact import safe_divide
from skyledger.functions.parsing import words
from skyledger.operators.channels import (
    ACCOUNT_KEY,
    MONEY_TOTAL,
    get_latest_daily_syncs,
)
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.salting import salted_join
from skyledger.schemas import CAMPAIGN_DAY_KEY
from skyledger.storage.scratch import materialize

ANSWER_COLUMNS = [
    "spend",
    "conversions",
    "campaign_days",
    "channels",
    "first_date",
    "last_date",
    "last_synced_at",
]


def known_totals(
    syncs: DataFrame, accounts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate syncs by advertiser, channel, date and validity interval.

    A row is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive). Campaigns are
    rolled up unless included in ``extra_keys``, so even the largest advertiser's row count is
    bounded by the date range rather than by its number of campaigns.
    """
    daily = get_latest_daily_syncs(syncs).withColumnRenamed("synced_on", "known_from")
    valid_to = F.lead("known_from").over(
        Window.partitionBy(CAMPAIGN_DAY_KEY).orderBy("known_from")
    )
    totals = (
        daily.withColumn("known_until", valid_to)
        .join(accounts, ACCOUNT_KEY)
        .groupBy(
            "advertiser", "channel", "date", "known_from", "known_until", *extra_keys
        )
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("conversions").alias("conversions"),
            F.count("*").alias("campaign_days"),
            F.max("synced_at").alias("synced_at"),
        )
    )
    return materialize(
        totals.withColumn("month", F.trunc("date", "month")), "known-totals"
    )


def filter_scoped_questions(questions: DataFrame) -> DataFrame:
    """Keep the answered questions with a non-null advertiser, start date and end date."""
    answered = questions.filter(F.col("outcome") == "answered")
    return answered.dropna(subset=["advertiser", "start_date", "end_date"])


def _with_scope(questions: DataFrame) -> DataFrame:
    asked_on = utc_date("asked_at").alias("asked_on")
    return questions.withColumn(
        "scope", F.struct("advertiser", "channel", "start_date", "end_date", asked_on)
    )


def _join_totals_to_scopes(scoped: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each distinct scope to its totals, with the month in the join key to limit fan-out."""
    scope = F.col("scope")
    min_month, max_month = (
        totals.select(agg("month")).scalar() for agg in (F.min, F.max)
    )
    scope_months = (
        scoped.select("advertiser", "scope")
        .distinct()
        .withColumn(
            "first", F.greatest(F.trunc(scope["start_date"], "month"), min_month)
        )
        .withColumn("last", F.least(scope["end_date"], max_month))
        .filter(F.col("first") <= F.col("last"))
        .withColumn(
            "month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
        )
    )
    return (
        salted_join(scope_months, totals, ["advertiser", "month"], spread_by="scope")
        .filter(F.col("date").between(scope["start_date"], scope["end_date"]))
        .filter(scope["channel"].isNull() | (scope["channel"] == F.col("channel")))
        .filter(F.col("known_from") <= scope["asked_on"])
        .filter(
            F.col("known_until").isNull() | (F.col("known_until") > scope["asked_on"])
        )
    )


def with_top_campaigns_as_of(
    questions: DataFrame, totals: DataFrame, n: int = 5
) -> DataFrame:
    """Add ``top_campaigns``: the top ``n`` in-scope campaigns by spend, as of the question date.

    ``totals`` must come from ``known_totals`` with ``campaign_id`` as an extra grouping key.
    """
    scoped = _with_scope(questions)
    campaign_key = ["channel", "campaign_id"]
    campaign_spend = (
        _join_totals_to_scopes(scoped, totals)
        .groupBy("scope", *campaign_key)
        .agg(F.sum("spend").cast(MONEY_TOTAL).alias("spend"))
    )
    ranking = F.sort_array(F.collect_list(F.struct("place", *campaign_key, "spend")))
    top_campaigns = (
        top_n_per_group(
            campaign_spend, ["scope"], [F.desc_nulls_last("spend"), *campaign_key], n
        )
        .groupBy("scope")
        .agg(ranking.alias("top_campaigns"))
    )
    joined = scoped.join(top_campaigns, "scope", "left").drop("scope")
    return joined.withColumn("top_campaigns", F.coalesce("top_campaigns", F.array()))


def answer_as_of(questions: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``known_totals`` metrics for each question's scope, as of the question date.

    The scope is ``advertiser``, ``channel`` (null for all), ``start_date`` and ``end_date``.
    Metrics are computed once per distinct scope.
    """
    scoped = _with_scope(questions)
    answers = (
        _join_totals_to_scopes(scoped, totals)
        .groupBy("scope")
        .agg(
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
            F.sum("conversions").alias("conversions"),
            F.sum("campaign_days").alias("campaign_days"),
            F.count_distinct("channel").alias("channels"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("synced_at").alias("last_synced_at"),
        )
    )
    answered = scoped.join(answers, "scope", "left").drop("scope")
    return answered.fillna(0, ["campaign_days", "channels"])


def count_usage_patterns(questions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count questions by text pattern, after removing tokens found in any advertiser's name.

    The set of names grows with the accounts table, so it is joined by token instead of broadcast.
    """
    name_tokens = accounts.select(
        F.explode(words(F.col("advertiser"))).alias("word")
    ).distinct()
    tokenised = questions.withColumn("words", words(F.col("question")))
    tokens = tokenised.select(
        "question_id", F.explode(F.array_distinct("words")).alias("word")
    )
    name_matches = (
        salted_join(tokens, name_tokens, ["word"], spread_by="question_id")
        .groupBy("question_id")
        .agg(F.collect_list("word").alias("names"))
    )
    names = F.coalesce("names", F.array())
    pattern = F.array_join(
        F.filter("words", lambda token: ~F.array_contains(names, token)), " "
    )
    answered, failed = (
        F.count_if(F.col("outcome") == name) for name in ("answered", "failed")
    )
    return (
        tokenised.join(name_matches, "question_id", "left")
        .withColumn("pattern", pattern)
        .groupBy("pattern")
        .agg(
            F.count("*").alias("asked"),
            F.count_distinct("user_id").alias("users"),
            answered.alias("answered"),
            failed.alias("failed"),
            safe_divide(failed, answered + failed).alias("failure_rate"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )
