"""Tiered history storage: recent dates in the serving table, older ones in the long-term table."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.layout import HISTORY, LONG_TERM_HISTORY
from skyledger.storage.table import Day, to_epoch_days, folder_date
from skyledger.storage.warehouse import Warehouse


def filter_by_dates(df: DataFrame, dates: Iterable[Day]) -> DataFrame:
    """Return the rows whose ``date`` is in ``dates``."""
    return df.filter(F.unix_date("date").isin([to_epoch_days(day) for day in dates]))


def compaction_mark(folder: str) -> str:
    """Return the load ID that marks a write's folders as compacted, with no duplicate hours."""
    return f"compacted/{folder.partition('/')[0]}"


class TieredHistory:
    """A unified view of both tiers, so that no job misses rows another job wrote or moved."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.served = warehouse.table(HISTORY)
        self.long_term = warehouse.table(LONG_TERM_HISTORY)

    def dates(self) -> list[Day]:
        """Return the sorted partition dates across both tiers."""
        return sorted({*self.served.dates(), *self.long_term.dates()})

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read both tiers, optionally only for ``dates``. Rows being archived appear only once."""
        long_term_version = self.long_term.version()
        unarchived_folders = (
            set(self.served.version().folders_of(dates)) - long_term_version.loads
        )
        served_df = self.served.read_folders(unarchived_folders)
        return served_df.union(
            self.long_term.read_folders(long_term_version.folders_of(dates))
        )

    def retire(self, dates: Collection[Day]) -> None:
        """Archive the given dates by moving them from the serving table to the long-term table.

        The long-term table records which folders were copied, so after a failure between the two
        commits, a restart drops them from the serving table without copying them again. Compacted
        dates stay marked as compacted if the long-term table has no existing rows for them.
        """
        served_version = self.served.version()
        long_term_version = self.long_term.version()
        if folders := served_version.folders_of(dates):
            if unarchived_folders := set(folders) - long_term_version.loads:
                staged = self.long_term.stage_copy(self.served, unarchived_folders)
                loads = set(unarchived_folders)
                overlapping = long_term_version.folders_of(
                    [folder_date(folder) for folder in staged]
                )
                if not overlapping and served_version.loads.issuperset(
                    map(compaction_mark, unarchived_folders)
                ):
                    loads.update(map(compaction_mark, staged))
                self.long_term.publish(long_term_version, staged, loads=loads)
            self.served.publish(served_version, drop=folders)

    def settle(self) -> None:
        """Finish any interrupted move and archive late rows, so each date is in only one tier."""
        self.retire(self.long_term.dates())

    def merge(
        self,
        incoming_df: DataFrame,
        dates: Collection[Day],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        loads: Iterable[str] = (),
        validate: Callable[[DataFrame, set[Day]], None] = lambda df, dates: None,
        arranged: bool = False,
    ) -> None:
        """Rewrite ``dates`` as ``combine(existing_df, incoming_df)``, each in its current tier.

        ``validate`` receives each tier's staged rows and dates, and can raise to reject them.
        ``loads`` is committed last, so ``combine`` must be idempotent. Set ``arranged`` if its
        output can be written by date without a shuffle.
        """
        self.settle()
        archived_dates = set(self.long_term.dates()).intersection(dates)
        for tier, tier_dates, tier_loads in (
            (self.long_term, archived_dates, ()),
            (self.served, {*dates} - archived_dates, loads),
        ):
            base, staged = tier.version(), []
            if tier_dates:
                staged = tier.stage(
                    combine(
                        tier.read(tier_dates), filter_by_dates(incoming_df, tier_dates)
                    ),
                    arranged,
                )
                validate(tier.read_folders(staged), tier_dates)
            if tier_dates or tier_loads:
                tier.publish(base, staged, base.folders_of(tier_dates), tier_loads)
