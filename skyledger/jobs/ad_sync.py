"""Scheduled marketing load that upserts ad platform syncs into the campaign-day table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.channels import (
    FeedDataFrames,
    normalise_feeds,
    rejected_feed_rows,
    with_advertiser,
)
from skyledger.schemas import CAMPAIGN_DAY_SCHEMA, CAMPAIGN_DAY_KEY
from skyledger.storage.layout import CAMPAIGN_DAYS, CHANNEL_SYNCS, REJECTED_FEED_ROWS
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_FIRST_SYNC_COLUMNS = ("synced_at", "spend", "conversions")


def _apply_restatements(stored: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return the latest record for each campaign-day, along with the metrics from its first sync."""
    incoming_df = syncs.withColumns(
        {f"first_{name}": F.col(name) for name in _FIRST_SYNC_COLUMNS}
    )
    value_columns = [
        name
        for name in CAMPAIGN_DAY_SCHEMA.names
        if name not in (*CAMPAIGN_DAY_KEY, "synced_at")
    ]
    matches_first_sync = F.equal_null("spend", "first_spend") & F.equal_null(
        "conversions", "first_conversions"
    )
    return (
        stored.drop("restated")
        .unionByName(incoming_df)
        .groupBy(CAMPAIGN_DAY_KEY)
        .agg(
            F.max(F.struct("synced_at", *value_columns)).alias("last"),
            F.min(F.struct(*[f"first_{name}" for name in _FIRST_SYNC_COLUMNS])).alias(
                "first"
            ),
        )
        .select(*CAMPAIGN_DAY_KEY, "last.*", "first.*")
        .withColumn("restated", ~matches_first_sync)
    )


def merge_load(
    feeds: FeedDataFrames, accounts: DataFrame, warehouse: Warehouse
) -> None:
    """Normalise and upsert one load, then advance each channel's sync watermark.

    Each step only takes a minimum or maximum, or inserts missing rows. Loads are therefore
    order-independent and idempotent, so rerunning one after an interruption is safe.
    """
    quarantine = warehouse.table(REJECTED_FEED_ROWS)
    quarantine.append_missing(
        rejected_feed_rows(feeds), ["channel", "synced_at", "feed_row"]
    )

    syncs = materialize(with_advertiser(normalise_feeds(feeds), accounts), "syncs")
    affected_dates = warehouse.table(CAMPAIGN_DAYS).merge(syncs, _apply_restatements)

    watermark_table = warehouse.table(CHANNEL_SYNCS)
    sync_times_df = watermark_table.read().union(syncs.select("channel", "synced_at"))
    watermark_table.replace(
        sync_times_df.groupBy("channel").agg(
            F.max("last_synced_at").alias("last_synced_at")
        )
    )
    log.info("merged a load that touches %d dates", len(affected_dates))


def split_by_sync_time(feeds: FeedDataFrames, num_batches: int) -> list[FeedDataFrames]:
    """Split a backlog into consecutive batches that cover equal intervals of sync time."""
    sync_micros = {feed: F.unix_micros(feed.mapping()["synced_at"]) for feed in feeds}
    sync_ranges = [
        feeds[feed].select(F.min(c), F.max(c)).first()
        for feed, c in sync_micros.items()
    ]
    bounds = [
        bound for sync_range in sync_ranges for bound in sync_range if bound is not None
    ]
    if not bounds:
        return []
    interval = (max(bounds) - min(bounds)) // num_batches + 1

    def build_batch(start: int) -> FeedDataFrames:
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(t)) for t in (start, start + interval - 1)
        )
        return {
            feed: df.filter(feed.mapping()["synced_at"].between(start_ts, end_ts))
            for feed, df in feeds.items()
        }

    return [
        build_batch(start) for start in range(min(bounds), max(bounds) + 1, interval)
    ]
