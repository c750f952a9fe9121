"""Simulate API calls from a table of replies, so that a run needs no network access."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import first_per_group
from skyledger.operators.requests import is_transient
from skyledger.schemas import REQUEST_PARAMETERS_SCHEMA
from skyledger.settings import RetryPolicy
from skyledger.sources.service import CALL_SCHEMA


@dataclass(frozen=True)
class ReplyTable:
    """A ``Sender`` that looks up replies in ``service_replies`` without any delays.

    Replies are joined on the six request parameters. Each applies from its ``attempt`` until a
    reply with a higher attempt supersedes it; ties go to the highest ``reply_id``. A reply slower
    than the timeout yields a timeout error, and a call with no matching reply a connection error.
    """

    replies: DataFrame

    def __call__(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        join_key = REQUEST_PARAMETERS_SCHEMA.names
        attempt = F.col("attempt")
        valid_from = F.greatest(attempt, F.lit(1))
        eligible = self.replies.filter(attempt <= policy.max_attempts).drop("body")
        outcome_columns = ("reply_id", "elapsed_ms", "http_status", "error_kind")
        reply = F.struct(valid_from.alias("since"), *outcome_columns)
        replies_by_request = (
            first_per_group(
                eligible, [*join_key, valid_from], [attempt.desc(), F.desc("reply_id")]
            )
            .groupBy(join_key)
            .agg(F.collect_list(reply).alias("script"))
        )
        matching_reply = F.array_max(
            F.filter("script", lambda entry: entry["since"] <= attempt)
        )
        transport_error = F.when(F.isnull("reply"), "connection").when(
            F.col("reply.elapsed_ms") > 1000 * policy.timeout_seconds, "timeout"
        )
        final_attempt = F.min(F.when(~is_transient(policy), attempt)).over(
            Window.partitionBy("city_name")
        )
        return (
            requests.join(replies_by_request, join_key, "left")
            .withColumn(
                "attempt", F.explode(F.sequence("first_attempt", "last_attempt"))
            )
            .withColumn("reply", matching_reply)
            .withColumns(
                {
                    "reply_id": F.when(
                        transport_error.isNull(), F.col("reply.reply_id")
                    ),
                    "elapsed_ms": F.col("reply.elapsed_ms"),
                    "http_status": F.when(
                        transport_error.isNull(), F.col("reply.http_status")
                    ),
                    "error_kind": F.coalesce(transport_error, "reply.error_kind"),
                }
            )
            .withColumn("ending", F.coalesce(final_attempt, "last_attempt"))
            .filter(attempt <= F.col("ending"))
            .join(
                self.replies.select("reply_id", "body").hint("merge"),
                "reply_id",
                "left",
            )
            .select(CALL_SCHEMA.names)
        )
