"""Mappings from each ad platform's source schema to the standard campaign-day columns.

To add a platform, define its mapping function here and register it in ``FEEDS``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_amount, parse_date


@dataclass(frozen=True)
class Feed:
    """An ad channel, its input table, and that table's mapping to the standard columns."""

    channel: str
    table: str
    mapping: Callable[[], dict[str, Column]]


def _search_mapping() -> dict[str, Column]:
    return {
        "campaign_id": F.col("campaign_id"),
        "date": F.col("report_date"),
        "account_id": F.col("customer_id"),
        "campaign": F.col("campaign_name"),
        "spend": F.round(
            F.col("metrics.cost_micros").cast("decimal(19,0)") / 1_000_000, 2
        ),
        "impressions": F.col("metrics.impressions"),
        "link_clicks": F.col("metrics.interactions"),
        "conversions": F.col("metrics.conversions"),
        "synced_at": F.col("synced_at"),
    }


def _sum_actions(*action_types: str) -> Column:
    def add_action(acc: Column, action: Column) -> Column:
        should_count = (
            action["action_type"].isin(*action_types) & action["total"].isNotNull()
        )
        return F.when(should_count, F.try_add(acc, action["total"])).otherwise(acc)

    return F.aggregate("actions", F.lit(0).cast("bigint"), add_action)


def _social_mapping() -> dict[str, Column]:
    return {
        "campaign_id": F.col("campaign_id"),
        "date": parse_date(F.col("date_start")),
        "account_id": F.col("ad_account_id"),
        "campaign": F.col("campaign_title"),
        "spend": parse_amount(F.col("amount_spent")),
        "impressions": F.col("times_shown"),
        "link_clicks": _sum_actions("link_click"),
        "conversions": _sum_actions("purchase", "lead"),
        "synced_at": F.col("pulled_at"),
    }


SEARCH = Feed("search", "search_ad_feed", _search_mapping)
SOCIAL = Feed("social", "social_ad_feed", _social_mapping)
FEEDS = (SEARCH, SOCIAL)
