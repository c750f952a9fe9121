"""Normalise ad spend from all channels into one table and build reports on it."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import hours_between, utc_date, week_start
from skyledger.functions.exact import safe_divide
from skyledger.operators.audits import max_subquery
from skyledger.operators.ranking import first_per_group, top_n_per_group
from skyledger.schemas import CAMPAIGN_DAY_SCHEMA, CAMPAIGN_DAY_KEY
from skyledger.settings import STALE_AFTER_HOURS
from skyledger.sources.ad_feeds import Feed

ACCOUNT_KEY = ["channel", "account_id"]
MONEY_TOTAL = "decimal(28,2)"

FeedDataFrames = Mapping[Feed, DataFrame]


def normalise_feeds(feeds: FeedDataFrames) -> DataFrame:
    """Union the syncs from all feeds in the standard schema, without ``advertiser``.

    Rows without a valid date are excluded; see ``rejected_feed_rows``.
    """

    def normalise_feed(feed: Feed) -> DataFrame:
        columns = [
            column.cast(CAMPAIGN_DAY_SCHEMA[name].dataType).alias(name)
            for name, column in feed.mapping().items()
        ]
        return feeds[feed].select(F.lit(feed.channel).alias("channel"), *columns)

    return reduce(DataFrame.unionByName, map(normalise_feed, feeds)).filter(
        F.col("date").isNotNull()
    )


def rejected_feed_rows(feeds: FeedDataFrames) -> DataFrame:
    """Return the distinct rows that ``normalise_feeds`` rejects, as JSON with a reason."""

    def get_rejected_rows(feed: Feed) -> DataFrame:
        feed_df = feeds[feed]
        column_mapping = feed.mapping()
        return feed_df.filter(column_mapping["date"].isNull()).select(
            F.lit(feed.channel).alias("channel"),
            column_mapping["synced_at"].alias("synced_at"),
            F.to_json(F.struct(*feed_df.columns), {"timeZone": "UTC"}).alias(
                "feed_row"
            ),
            F.lit("bad_date").alias("reason"),
        )

    return reduce(DataFrame.unionByName, map(get_rejected_rows, feeds)).distinct()


def with_advertiser(syncs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the advertiser for each row's account, or null if the account is unknown."""
    return syncs.join(accounts, ACCOUNT_KEY, "left").select(CAMPAIGN_DAY_SCHEMA.names)


def build_campaign_days(feeds: FeedDataFrames, accounts: DataFrame) -> DataFrame:
    """Return the most recently synced row for each channel, campaign and date."""
    latest_df = first_per_group(
        normalise_feeds(feeds), CAMPAIGN_DAY_KEY, [F.desc("synced_at")]
    )
    return with_advertiser(latest_df, accounts)


def get_latest_daily_syncs(syncs: DataFrame) -> DataFrame:
    """Keep the latest sync per campaign-day and UTC sync date, adding that date as ``synced_on``.

    This limits each campaign-day to one row per calendar day, regardless of polling frequency.
    """
    dated_df = syncs.withColumn("synced_on", utc_date("synced_at"))
    return first_per_group(
        dated_df, [*CAMPAIGN_DAY_KEY, "synced_on"], [F.desc("synced_at")]
    )


def profile_restatements(syncs: DataFrame) -> DataFrame:
    """Report the frequency and size of metric restatements by channel and age in days."""
    sync_window = Window.partitionBy(CAMPAIGN_DAY_KEY).orderBy("synced_on")
    current = F.struct("spend", "conversions")
    previous = F.col("before")
    restated_count = F.count_if(current != previous)
    return (
        get_latest_daily_syncs(syncs)
        .withColumn("before", F.lag(current).over(sync_window))
        .filter(previous.isNotNull())
        .groupBy("channel", F.datediff("synced_on", "date").alias("age_days"))
        .agg(
            F.count("*").alias("resynced"),
            restated_count.alias("restated"),
            safe_divide(restated_count, F.count("*")).alias("restated_share"),
            F.sum(F.abs(F.col("spend") - previous["spend"]))
            .cast(MONEY_TOTAL)
            .alias("spend_moved"),
            F.sum(F.abs(F.col("conversions") - previous["conversions"])).alias(
                "conversions_moved"
            ),
        )
    )


def _sum_spend_and_conversions() -> list[Column]:
    return [F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")]


def summarise_channels(
    campaign_days: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return per-channel and ``all`` totals, with campaign counts, date range and latest sync."""
    if start_date:
        campaign_days = campaign_days.filter(F.col("date") >= start_date)
    if end_date:
        campaign_days = campaign_days.filter(F.col("date") <= end_date)
    counter_sums = [
        F.sum(name).alias(name)
        for name in ("impressions", "link_clicks", "conversions")
    ]
    campaigns_df = campaign_days.groupBy("channel", "campaign_id", "advertiser").agg(
        F.sum("spend").alias("spend"),
        *counter_sums,
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("synced_at").alias("last_synced_at"),
    )
    metrics = [
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        *counter_sums,
        safe_divide(F.sum("spend"), F.sum("conversions")).alias("cost_per_conversion"),
        F.count_distinct("channel", "campaign_id").alias("campaigns"),
        F.count_distinct("advertiser").alias("advertisers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_synced_at").alias("last_synced_at"),
    ]
    # An all-null row makes the rollup emit a total for empty input without affecting any metric.
    placeholder_df = campaigns_df.sparkSession.range(0, 1, 1, 1).drop("id")
    return (
        campaigns_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("channel")
        .agg(*metrics, F.grouping("channel").alias("is_total"))
        .filter(F.col("channel").isNotNull() | (F.col("is_total") == 1))
        .fillna({"channel": "all"})
        .drop("is_total")
    )


def compare_week_over_week(campaign_days: DataFrame) -> DataFrame:
    """Compute each advertiser's week-over-week changes and share of weekly spend by channel."""
    weekly_df = (
        campaign_days.filter(F.col("advertiser").isNotNull())
        .groupBy("advertiser", "channel", week_start("date").alias("week_start"))
        .agg(F.count_distinct("date").alias("days"), *_sum_spend_and_conversions())
    )
    channel_window = Window.partitionBy("advertiser", "channel").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(channel_window)) == 7
    )
    week_window = Window.partitionBy("advertiser", "week_start")

    def compute_change(name: str) -> Column:
        return F.when(is_consecutive, F.col(name) - F.lag(name).over(channel_window))

    return weekly_df.withColumns(
        {
            "spend_change": compute_change("spend").cast(MONEY_TOTAL),
            "conversions_change": compute_change("conversions"),
            "spend_share": safe_divide(
                F.col("spend"), F.sum("spend").over(week_window)
            ),
        }
    )


def get_top_campaigns_by_spend(campaign_days: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each advertiser's top campaigns by spend, using the latest campaign names."""
    name_date = F.when(F.col("campaign").isNotNull(), F.col("date"))
    campaigns_df = (
        campaign_days.filter(F.col("advertiser").isNotNull())
        .groupBy("campaign_id", "channel", "advertiser")
        .agg(
            F.max_by("campaign", name_date).alias("campaign"),
            *_sum_spend_and_conversions(),
        )
    )
    order_by = [F.desc_nulls_last("spend"), "channel", "campaign_id"]
    return top_n_per_group(campaigns_df, ["advertiser"], order_by, top_n).select(
        "advertiser",
        "place",
        "channel",
        "campaign_id",
        "campaign",
        "spend",
        "conversions",
        safe_divide(F.col("spend"), F.col("conversions")).alias("cost_per_conversion"),
    )


def summarise_sync_coverage(
    campaign_days: DataFrame,
    accounts: DataFrame,
    max_age_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Report completeness and freshness per account, including unknown and never-synced ones."""
    expected_days = F.datediff(F.max("date"), F.min("date")) + 1
    coverage_df = campaign_days.groupBy(ACCOUNT_KEY).agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (expected_days - F.count_distinct("date")).alias("missing_dates"),
        F.max("synced_at").alias("last_synced_at"),
    )
    lag_hours = hours_between(
        "last_synced_at", max_subquery(coverage_df, "last_synced_at")
    )
    return (
        accounts.join(coverage_df, ACCOUNT_KEY, "full")
        .fillna(0, ["campaigns"])
        .withColumn("is_stale", F.coalesce(lag_hours > max_age_hours, F.lit(True)))
    )
