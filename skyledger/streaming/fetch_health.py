"""API call volume, throttling, errors and latency, aggregated over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import utc_month_start
from skyledger.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, struct
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

_HEALTH_WINDOW_SCHEMA = struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    attempts=BIGINT,
    retries=BIGINT,
    throttled=BIGINT,
    server_errors=BIGINT,
    unanswered=BIGINT,
    avg_elapsed_ms=DOUBLE,
    month=DATE,
)
HEALTH = LiveTable.last_write_wins(
    TableSpec("live_fetch_health", _HEALTH_WINDOW_SCHEMA, "month"), ["window_start"]
)


def start(
    attempts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate attempts and aggregate them over one-hour windows that slide every 15 minutes.

    Deduplication state is unbounded by default. A ``max_lateness`` such as ``"7 days"`` sets a
    watermark that bounds it, at the cost of dropping attempts that arrive later than that.
    """
    calls = attempts.select(
        "response_id", "fetched_at", "attempt", "http_status", "elapsed_ms"
    )
    if max_lateness:
        calls = calls.withWatermark("fetched_at", max_lateness)
    status = F.col("http_status")
    window_metrics = (
        calls.dropDuplicates(["response_id", "fetched_at"])
        .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            F.count_if(status.isNull()).alias("unanswered"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("month", utc_month_start("window_start"))
    )
    return start_foreach_batch(
        window_metrics, warehouse, HEALTH.name, HEALTH.upsert, interval
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per window with at least one attempt."""
    return HEALTH.read(warehouse).drop("month")
