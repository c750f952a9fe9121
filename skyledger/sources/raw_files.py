"""Read and write raw responses as folders of JSON Lines files, one attempt per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import ATTEMPT_SCHEMA, STRING, struct

# Required fields: a line is treated as malformed if any of these is null.
_IDENTITY_COLUMNS = ("response_id", "city_name", "fetched_at")


def save_raw_files(attempts: DataFrame, folder: str) -> None:
    """Append attempts to a folder as JSON Lines.

    The timestamp format is explicit because Spark's default truncates to milliseconds.
    """
    attempts.select(ATTEMPT_SCHEMA.names).write.json(
        folder, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and parse each non-blank line with the attempt schema.

    ``unreadable_line`` holds the raw text of a malformed line, and is null otherwise.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        F.trim("value") != ""
    )
    parsed = F.from_json(
        "value",
        struct(ATTEMPT_SCHEMA, damage=STRING),
        {"columnNameOfCorruptRecord": "damage"},
    )
    is_malformed = F.col("line.damage").isNotNull()
    for name in _IDENTITY_COLUMNS:
        is_malformed |= F.col(f"line.{name}").isNull()
    return lines.withColumn("line", parsed).select(
        *[f"line.{name}" for name in ATTEMPT_SCHEMA.names],
        F.when(is_malformed, F.col("value")).alias("unreadable_line"),
    )
