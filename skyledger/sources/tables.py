"""Read the input tables in a data folder as a batch, or replay them as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS
from skyledger.storage.files import Folder
from skyledger.storage.scratch import scratch_path

REFERENCE_TABLES = ("locations", "range_rules", "ad_accounts")

# Small files let many tasks read one micro-batch in parallel.
_REPLAY_ROWS_PER_FILE = 250_000
_REPLAY_FILES_PER_BATCH = 2_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    A manually maintained reference table may be ``<name>.csv`` instead, with a header in schema
    order.
    """
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    if name in REFERENCE_TABLES and Folder(spark, data_dir).has(f"{name}.csv"):
        csv_options = {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "escape": '"',
        }
        return reader.csv(f"{data_dir}/{name}.csv", **csv_options)
    return reader.parquet(table_path(data_dir, name))


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the schema of input table ``name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table, unchanged, in roughly ``batches`` or more bounded micro-batches.

    Rows are staged as small files in scratch space and streamed in their original order,
    regardless of the table's file layout. To stream files in place, use ``read_folder_stream``.
    """
    staging_path = scratch_path(spark, name)
    df = read_table(spark, data_dir, name)
    rows_per_file = min(math.ceil(df.count() / (2 * batches)), _REPLAY_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
    staging_folder = Folder(spark, staging_path)
    files = [file for file in staging_folder.names() if file.endswith(".parquet")]
    staging_folder.touch_in_order(files)
    files_per_batch = min(math.ceil(len(files) / batches), _REPLAY_FILES_PER_BATCH)
    return read_folder_stream(spark, staging_path, name, files_per_batch)
