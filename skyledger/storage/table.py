"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode empties the target before it writes, so a failed load would destroy the
table. Instead, every load writes to a new folder, then commits by publishing a small numbered
manifest that lists the table's folders::

    <table>/data/write=<id>[/date=<date>]/part-*.parquet
    <table>/versions/<number>.json

Data files are never modified or deleted, so readers are isolated from concurrent loads. Each
table supports a single writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.jobs.together import run_concurrently
from skyledger.storage.files import Folder, Journal

# Spark and NumPy support dates after the year 9999, but Python's date type does not.
type Day = date | np.datetime64

_MAX_CONCURRENT_DATE_COPIES = 16


def as_day(day: Day | str | int) -> np.datetime64:
    """Convert a date, ISO string or epoch day count to a day-precision ``datetime64``."""
    return np.datetime64(day, "D")


def to_epoch_days(day: Day) -> int:
    """Return the number of days since the Unix epoch, matching Spark's ``unix_date``."""
    return int(as_day(day).astype(int))


class LoadError(RuntimeError):
    """Raised when a load is rejected. The table is left unchanged."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, date partition column and maximum rows per file."""

    name: str
    schema: StructType
    partition_by: str | None = None
    rows_per_file: int | None = None


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: its data folders and the IDs of its completed loads."""

    number: int = 0
    folders: frozenset[str] = frozenset()
    loads: frozenset[str] = frozenset()

    def folders_of(self, dates: Collection[Day] | None) -> list[str]:
        """Return the folders of the given date partitions, or all folders if ``dates`` is None."""
        if dates is None:
            return list(self.folders)
        requested_dates = set(map(as_day, dates))
        return [
            folder for folder in self.folders if folder_date(folder) in requested_dates
        ]

    def fragments(self, more_than: int) -> list[str]:
        """Return the folders of partitions whose folder count exceeds ``more_than``."""
        counts = Counter(map(folder_date, self.folders))
        return [
            folder for folder in self.folders if counts[folder_date(folder)] > more_than
        ]


def folder_date(folder: str) -> Day | None:
    """Parse the partition date from a folder path, or return None if it is unpartitioned."""
    partition = folder.partition("/")[2]
    return as_day(partition.partition("=")[2]) if partition else None


def _list_partition_folders(
    spark: SparkSession, data_path: str, write_dir: str
) -> list[str]:
    names = Folder(spark, f"{data_path}/{write_dir}").names()
    return [f"{write_dir}/{name}" for name in names if "=" in name]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def literal_row(spark: SparkSession, schema: StructType, **values: object) -> DataFrame:
    """Build a single-row DataFrame without starting a Python worker. Omitted columns are null."""
    columns = [F.lit(values.get(name)).alias(name) for name in schema.names]
    return conform_to_schema(spark.range(0, 1, 1, 1).select(columns), schema)


class StoredTable:
    """A versioned table defined by a ``TableSpec`` and stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.data_path = f"{path}/data"
        self._versions = Journal(spark, f"{path}/versions")

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if there are no commits."""
        number, manifest = self._versions.latest()
        return TableVersion(
            number, **{field: frozenset(names) for field, names in manifest.items()}
        )

    def dates(self) -> list[Day]:
        """Return the sorted dates of a partitioned table without scanning its data."""
        return sorted({folder_date(folder) for folder in self.version().folders})

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read committed rows, optionally pruned to ``dates``. A missing table reads as empty."""
        return self.read_folders(self.version().folders_of(dates))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, whether committed or only staged."""
        schema = self.spec.schema
        if not folders:
            return literal_row(self.spark, schema).limit(0)
        reader = (
            self._in_format(self.spark.read)
            .schema(schema)
            .option("basePath", self.data_path)
        )
        paths = [f"{self.data_path}/{folder}" for folder in sorted(folders)]
        return reader.load(paths).select(schema.names)

    def _in_format[Access: (DataFrameReader, DataFrameWriter)](
        self, builder: Access
    ) -> Access:
        return builder.format("parquet")

    def stage(self, df: DataFrame, arranged: bool = False) -> list[str]:
        """Write ``df`` without making it visible to readers, and return the staged folders.

        Set ``arranged`` to skip the shuffle when each task already holds only a few dates.
        """
        write_dir = f"write=w{uuid4().hex}"
        partition_col = self.spec.partition_by
        df = conform_to_schema(df, self.spec.schema)
        if partition_col and not arranged:
            # Unlike repartition, rebalance splits a skewed date partition across several tasks.
            df = df.hint("rebalance", partition_col)
        self._writer(df).save(
            f"{self.data_path}/{write_dir}", partitionBy=partition_col
        )
        return (
            _list_partition_folders(self.spark, self.data_path, write_dir)
            if partition_col
            else [write_dir]
        )

    def stage_copy(self, source: "StoredTable", folders: Collection[str]) -> list[str]:
        """Stage folders from an identically partitioned table, per date to avoid a shuffle."""
        write_dir = f"write=w{uuid4().hex}"
        sources_by_target = {}
        for folder in folders:
            sources_by_target.setdefault(
                f"{write_dir}/{folder.partition('/')[2]}", []
            ).append(folder)

        def copy_partition(target: str) -> None:
            df = source.read_folders(sources_by_target[target]).drop(
                self.spec.partition_by
            )
            self._writer(df).save(f"{self.data_path}/{target}")

        for targets in batched(sources_by_target, _MAX_CONCURRENT_DATE_COPIES):
            run_concurrently(
                self.spark, *(partial(copy_partition, target) for target in targets)
            )
        return list(sources_by_target)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._in_format(df.write)
        max_records = self.spec.rows_per_file
        return (
            writer.option("maxRecordsPerFile", max_records) if max_records else writer
        )

    def publish(
        self,
        base_version: TableVersion,
        add: Iterable[str] = (),
        drop: Iterable[str] = (),
        loads: Iterable[str] = (),
    ) -> None:
        """Publish the successor of ``base``; refused if another writer already has.

        ``loads`` names the work that the change completes, so that a restart can skip it.
        """
        manifest = {
            "folders": sorted(base_version.folders.difference(drop).union(add)),
            "loads": sorted(base_version.loads.union(loads)),
        }
        try:
            self._versions.write(base_version.number + 1, manifest)
        except FileExistsError as error:
            raise LoadError(
                f"{self.spec.name} was changed by another writer"
            ) from error

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the whole table and clear its record of completed loads."""
        self.publish(TableVersion(self.version().number), self.stage(df, arranged))

    def replace_dates(
        self, df: DataFrame, dates: Collection[Day], arranged: bool = False
    ) -> None:
        """Overwrite the given date partitions with ``df``. Other partitions keep their files."""
        base_version = self.version()
        self.publish(
            base_version, self.stage(df, arranged), base_version.folders_of(dates)
        )

    def append(
        self, df: DataFrame, loads: Iterable[str] = (), arranged: bool = False
    ) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage."""
        base_version = self.version()
        folders = self.stage(df, arranged)
        self.publish(base_version, folders, loads=loads)
        return self.read_folders(folders)

    def append_missing(self, df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Append rows whose key is not yet in the table and return them, read back from storage."""
        return self.append(df.join(self.read(), key_cols, "left_anti"))

    def dates_of(self, df: DataFrame) -> list[Day]:
        """Return the sorted partition dates in ``df``. Collects only one row per distinct date."""
        epoch_day_rows = (
            df.select(F.unix_date(self.spec.partition_by)).distinct().collect()
        )
        return sorted(as_day(epoch_day) for (epoch_day,) in epoch_day_rows)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        loads: Iterable[str] = (),
    ) -> list[Day]:
        """Rewrite the partitions present in ``incoming_df`` as ``merge_fn(existing, incoming)``.

        Returns their dates. ``incoming_df`` is evaluated twice, so it should be cheap to read.
        """
        base_version = self.version()
        dates = self.dates_of(incoming_df)
        affected_folders = base_version.folders_of(dates)
        merged_folders = (
            self.stage(merge_fn(self.read_folders(affected_folders), incoming_df))
            if dates
            else []
        )
        self.publish(base_version, merged_folders, affected_folders, loads)
        return dates

    def compact(
        self,
        max_folders: int = 1,
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Compact partitions with more than ``max_folders`` folders, applying ``transform_fn``.

        Returns the number of folders that were replaced.
        """
        base_version = self.version()
        if fragments := base_version.fragments(more_than=max_folders):
            self.publish(
                base_version,
                self.stage(transform_fn(self.read_folders(fragments))),
                fragments,
            )
        return len(fragments)


def unreferenced_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the superseded or uncommitted data folders of the table at ``path``.

    They are safe to delete only when no load is running and no reader is using an older version.
    """
    referenced = set(Journal(spark, f"{path}/versions").latest()[1].get("folders", ()))
    referenced_parents = {
        folder.partition("/")[0] for folder in referenced
    } - referenced
    write_dirs = set(Folder(spark, f"{path}/data").names())
    partition_dirs = {
        f
        for write_dir in referenced_parents
        for f in _list_partition_folders(spark, f"{path}/data", write_dir)
    }
    return [
        f"{path}/data/{folder}"
        for folder in sorted(
            (write_dirs | partition_dirs) - referenced_parents - referenced
        )
    ]
