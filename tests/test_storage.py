from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.schemas import BIGINT, DATE, struct
from skyledger.storage.files import Journal
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.storage.table import LoadError, TableSpec
from skyledger.storage.warehouse import Warehouse
from tests.builders import collect_sorted_tuples

NUMBERS_TABLE = TableSpec("numbers", struct(id=BIGINT))
DATED_TABLE = TableSpec("dated", struct(id=BIGINT, date=DATE), "date", rows_per_file=2)
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


@pytest.fixture
def two_dates(spark):
    return spark.range(2).withColumn(
        "date", F.date_add(F.lit(FIRST), F.col("id").cast("int"))
    )


def test_journal_returns_latest_entry_after_each_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 11):
        journal.write(version, {"number": version})
        assert journal.latest() == (version, {"number": version})


def test_missing_table_reads_as_empty(warehouse):
    df = warehouse.table(DATED_TABLE).read()
    assert df.dtypes == [("id", "bigint"), ("date", "date")]
    assert df.isEmpty()


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table(NUMBERS_TABLE)
    table.replace(spark.range(2))
    failing_expr = F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_reads_use_snapshot_isolation(spark, warehouse):
    table = warehouse.table(NUMBERS_TABLE)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 5).alias("id")))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,)], [(5,)])


def test_conflicting_concurrent_write_is_rejected(spark, warehouse):
    table = warehouse.table(NUMBERS_TABLE)
    base_version = table.version()
    staged = table.stage(spark.range(5))
    table.append(spark.range(1))
    with pytest.raises(LoadError, match="another writer"):
        table.publish(base_version, staged)
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_merge_rewrites_only_affected_partitions(spark, warehouse, two_dates):
    table = warehouse.table(DATED_TABLE)
    table.replace(two_dates)
    unaffected_files = table.read([FIRST]).inputFiles()
    incoming_df = spark.range(7, 8).withColumn("date", F.lit(SECOND))
    assert table.merge(
        incoming_df, lambda existing_df, new_df: existing_df.union(new_df)
    ) == [SECOND]
    assert collect_sorted_tuples(table.read()) == [(0, FIRST), (1, SECOND), (7, SECOND)]
    assert table.read([FIRST]).inputFiles() == unaffected_files


def test_compaction_rewrites_partition_and_leaves_old_dirs_unreferenced(
    warehouse, two_dates
):
    table = warehouse.table(DATED_TABLE)
    table.replace(two_dates)
    table.append(two_dates.filter("id = 1"))
    unaffected_files = table.read([FIRST]).inputFiles()
    old_dirs = table.version().folders_of([SECOND])

    assert (table.compact(), table.compact()) == (2, 0)

    assert collect_sorted_tuples(table.read()) == [(0, FIRST), (1, SECOND), (1, SECOND)]
    assert table.read([FIRST]).inputFiles() == unaffected_files
    orphan_paths = tuple(warehouse.unreferenced_paths())
    assert all(
        f"{table.data_path}/{old_dir}".startswith(orphan_paths) for old_dir in old_dirs
    )
    assert not any(
        path in file for path in orphan_paths for file in table.read().inputFiles()
    )


def test_write_respects_rows_per_file_limit(spark, warehouse):
    table = warehouse.table(DATED_TABLE)
    table.replace(spark.range(5).withColumn("date", F.lit(FIRST)))
    row_counts_df = table.read().groupBy(F.input_file_name()).count()
    assert collect_sorted_tuples(row_counts_df, "count") == [(1,), (2,), (2,)]


def test_registered_table_reflects_each_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's folder"), "renamed")
    for row_count in (2, 3):
        warehouse.table(NUMBERS_TABLE).replace(spark.range(row_count))
        warehouse.register(NUMBERS_TABLE)
        assert spark.sql("SELECT count(*) FROM renamed.numbers").first()[0] == row_count


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(1), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
