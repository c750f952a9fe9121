"""The root directory for a deployment's tables, models and streaming checkpoints."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from skyledger.storage.files import Folder
from skyledger.storage.scratch import scratch_path
from skyledger.storage.table import StoredTable, TableSpec, unreferenced_paths


@dataclass(frozen=True)
class Warehouse:
    """A root directory on shared storage and the catalog namespace exposed to SQL users."""

    spark: SparkSession
    root: str
    namespace: str = "weather"

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in scratch space, isolated from any real warehouse."""
        return cls(spark, scratch_path(spark, "warehouse"), f"trial_{uuid4().hex}")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, whether or not it has been written yet."""
        return StoredTable(self.spark, f"{self.root}/tables/{spec.name}", spec)

    def unreferenced_paths(self) -> list[str]:
        """Return the data folders not referenced by the latest version of their table."""
        tables_dir = f"{self.root}/tables"
        names = Folder(self.spark, tables_dir).names()
        return [
            path
            for n in names
            for path in unreferenced_paths(self.spark, f"{tables_dir}/{n}")
        ]

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def model_path(self, model_name: str) -> str:
        """Return the directory that stores the fitted versions of a model."""
        return f"{self.root}/models/{model_name}"

    def sql_name(self, spec: TableSpec) -> str:
        """Return the qualified catalog name that ``register`` uses for a table."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(spec.name)}"

    def create_namespace(self) -> None:
        """Create the catalog database if it does not exist."""
        location = quote_sql_string(
            Folder(self.spark, f"{self.root}/catalog").full_path()
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.namespace)} LOCATION {location}"
        )

    def register(self, spec: TableSpec) -> None:
        """Register the latest version of a full-refresh table in the catalog.

        The namespace and the catalog table are created if they do not exist.
        """
        table = self.table(spec)
        (folder,) = table.version().folders
        name = self.sql_name(spec)
        # The catalog would resolve a relative location against its own directory.
        location = quote_sql_string(
            Folder(self.spark, f"{table.data_path}/{folder}").full_path()
        )
        self.create_namespace()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.schema.toDDL()}) "
            f"USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
