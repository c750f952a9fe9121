"""Keyed merge-on-read tables, where an upsert writes only the new rows.

Refreshing one city affects seven date partitions. Rewriting them for all cities in every batch
would be too slow, so batches only append. Partitions with rows from several batches are merged by
key at read time, and are compacted after ``compact_after`` batches.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import first_per_group
from skyledger.schemas import BIGINT, struct
from skyledger.storage.table import TableSpec, folder_date
from skyledger.storage.warehouse import Warehouse


class UpsertResult(NamedTuple):
    """The upserted rows, read back from storage, and the partitions they were written to."""

    rows: DataFrame
    dates: list[date]


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table. ``resolve`` reduces each key's rows, including duplicates, to one."""

    spec: TableSpec
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    @classmethod
    def last_write_wins(cls, spec: TableSpec, key_columns: Sequence[str]) -> Self:
        """Return a table that keeps the most recently written row for each key."""
        versioned_spec = replace(spec, schema=struct(spec.schema, revision=BIGINT))
        return cls(
            versioned_spec,
            lambda df: first_per_group(df, key_columns, [F.desc("revision")]),
        )

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.spec.name

    def upsert(
        self, df: DataFrame, warehouse: Warehouse, arranged: bool = False
    ) -> UpsertResult:
        """Upsert ``df``, which must have one row per key. This operation is idempotent.

        See ``StoredTable.stage`` for ``arranged``.
        """
        table = warehouse.table(self.spec)
        base = table.version()
        staged = table.stage(df.withColumn("revision", F.lit(base.number)), arranged)
        table.publish(base, staged)
        table.compact(self.compact_after, self.resolve)
        dates = sorted(map(folder_date, staged)) if self.spec.partition_by else []
        return UpsertResult(table.read_folders(staged), dates)

    def read(
        self,
        warehouse: Warehouse,
        dates: Collection[date] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per key as of the last committed batch.

        ``dates`` prunes partitions, and ``matching`` filters on some key columns via a semi join.
        """
        table = warehouse.table(self.spec)
        version = table.version()
        folders = set(version.folders_of(dates))
        overlapping = folders.intersection(version.fragments(more_than=1))

        def read_matching_rows(selected_folders: set[str]) -> DataFrame:
            df = table.read_folders(selected_folders)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        unresolved_df = read_matching_rows(overlapping)
        if matching is not None:
            # Co-located rows compress better. After a shuffle join this adds no extra shuffle.
            unresolved_df = unresolved_df.repartition(*matching.columns)
        resolved_df = self.resolve(unresolved_df)
        return (
            read_matching_rows(folders - overlapping)
            .unionByName(resolved_df)
            .drop("revision")
        )
