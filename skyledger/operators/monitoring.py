"""Pipeline health metrics and alerts derived from run metadata and logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, hours_between, period_index, utc_date
from skyledger.functions.exact import finite, safe_divide
from skyledger.functions.parsing import DATE_PATTERN
from skyledger.settings import STALE_AFTER_HOURS

# Log record format: timestamp, level, logger and message, separated by two or more spaces.
_LOG_FIELD_SEPARATOR = " {2,}"
_LOG_RECORD_START_PATTERN = _LOG_FIELD_SEPARATOR.join(
    [rf"^{DATE_PATTERN} \d\d:\d\d:\d\d", "[A-Z]+", "[^ ]+", ""]
)


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Return run durations, row counts and failure rates per day. Killed runs count as failures."""
    succeeded = F.col("succeeded")
    seconds = finite(F.col("run_seconds"))
    requested = F.col("locations")
    failed = F.col("failed_locations")
    return runs.groupBy(utc_date("started_at").alias("date")).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("succeeded_runs"),
        F.count_if(~succeeded).alias("failed_runs"),
        F.count_if(succeeded.isNull()).alias("unfinished_runs"),
        safe_divide(F.count_if(~succeeded.eqNullSafe(True)), F.count("*")).alias(
            "failure_rate"
        ),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
        safe_divide(
            F.sum(F.when(requested.isNotNull(), failed)),
            F.sum(F.when(failed.isNotNull(), requested)),
        ).alias("location_failure_rate"),
    )


def find_outages(runs: DataFrame, max_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Find periods in which more than ``max_hours`` elapsed since a job's last successful run.

    An outage cannot fit inside a time bucket of ``max_hours``, so runs are pre-aggregated to the
    first and last success per job and bucket. This bounds the window size however often a job runs.
    """
    started_at = F.col("started_at")
    succeeded = F.col("succeeded").eqNullSafe(True)
    bucketed_runs = runs.withColumn("slot", period_index(started_at, max_hours * HOUR))
    job_window = Window.partitionBy("job_name").orderBy("slot")
    buckets = (
        bucketed_runs.groupBy("job_name", "slot")
        .agg(
            F.min(F.when(succeeded, started_at)).alias("first_success_at"),
            F.max(F.when(succeeded, started_at)).alias("last_success_at"),
        )
        .withColumns(
            {
                "earlier_success_at": F.expr("lag(last_success_at) IGNORE NULLS").over(
                    job_window
                ),
                "recovered_at": F.expr("lead(first_success_at) IGNORE NULLS").over(
                    job_window
                ),
            }
        )
    )

    first_success = F.col("first_success_at")
    last_success = F.col("last_success_at")
    previous_success = F.when(started_at > last_success, last_success).when(
        first_success.isNull() | (started_at < first_success),
        F.col("earlier_success_at"),
    )
    failure_counts = (
        bucketed_runs.filter(~succeeded)
        .join(buckets, ["job_name", "slot"])
        .groupBy("job_name", previous_success.alias("last_success_at"))
        .count()
    )

    outage_end = F.coalesce("recovered_at", runs.select(F.max("started_at")).scalar())
    return (
        buckets.withColumn("outage_hours", hours_between(last_success, outage_end))
        .filter(F.col("outage_hours") > max_hours)
        .join(failure_counts, ["job_name", "last_success_at"], "left")
        .select(
            "job_name",
            "last_success_at",
            "recovered_at",
            "outage_hours",
            F.coalesce("count", F.lit(0)).alias("failed_runs"),
            F.when(F.isnull("count"), "not_triggered")
            .otherwise("failed")
            .alias("cause"),
        )
    )


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Parse log lines into ``logged_at``, ``level``, ``logger`` and ``message``.

    All four are null for continuation lines, which lack a record header with a valid timestamp.
    """
    line = F.col("line")
    fields = F.when(
        line.rlike(_LOG_RECORD_START_PATTERN), F.split(line, _LOG_FIELD_SEPARATOR, 4)
    )
    logged_at = F.concat(F.get("fields", 0), F.lit("Z")).try_cast("timestamp")
    is_record_start = F.col("logged_at").isNotNull()
    return (
        logs.withColumn("fields", fields)
        .withColumn("logged_at", logged_at)
        .select(
            "run_id",
            "line_no",
            "logged_at",
            *[
                F.when(is_record_start, F.get("fields", index)).alias(name)
                for index, name in enumerate(("level", "logger", "message"), start=1)
            ],
        )
    )


def alert_on_errors(
    logs: DataFrame, runs: DataFrame, page_lines: int = 10_000
) -> DataFrame:
    """Return every ERROR record with its job name and continuation line count.

    Logs are partitioned into pages of ``page_lines`` lines to spread a long log over many tasks.
    Only each page's leading continuation lines and last record enter the run-wide window.
    """
    is_record_start = F.col("logged_at").isNotNull()
    error = F.when(
        F.col("level") == "ERROR", F.struct("logged_at", "logger", "message")
    )
    page_window = Window.partitionBy("run_id", "page")
    last_start = F.max(F.when(is_record_start, F.col("line_no")))
    records = (
        parse_log_lines(logs)
        .select("run_id", "line_no", "logged_at", error.alias("error"))
        .distinct()
        .withColumn("page", F.floor(F.col("line_no") / page_lines))
        .withColumn("owner", last_start.over(page_window.orderBy("line_no")))
        .withColumn(
            "closed_on",
            F.when(F.col("owner") < last_start.over(page_window), F.col("page")),
        )
        .groupBy("run_id", "page", "owner", "closed_on")
        .agg(
            F.max("error").alias("error"),
            F.count_if(~is_record_start).alias("detail_lines"),
        )
        .filter(F.col("closed_on").isNull() | F.col("error").isNotNull())
    )
    cross_page_window = Window.partitionBy("run_id", "closed_on").orderBy(
        "page", "owner"
    )
    return (
        records.withColumn("line_no", F.max("owner").over(cross_page_window))
        .groupBy("run_id", "closed_on", "line_no")
        .agg(F.max("error").alias("error"), F.sum("detail_lines").alias("detail_lines"))
        .filter(F.col("error").isNotNull())
        .join(runs.select("run_id", "job_name"), "run_id", "left")
        .select("run_id", "line_no", "job_name", "error.*", "detail_lines")
    )
