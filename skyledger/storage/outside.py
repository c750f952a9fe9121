"""External tables stored outside the warehouse, in the target system's file format.

Each load is a plain directory of Spark output files, renamed to ``<path>/load-<number>`` once it
is validated. An external table in the Spark catalog is then pointed at it. Earlier loads are left
in place, so in-flight readers are unaffected.
"""

import re
from collections.abc import Collection, Mapping
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import REQUIRED_COLUMNS
from skyledger.storage.files import Folder
from skyledger.storage.table import (
    LoadError,
    TableSpec,
    TableVersion,
    conform_to_schema,
    literal_row,
)
from skyledger.storage.warehouse import quote_sql_string

# These options let text formats round-trip microseconds, quotes, line breaks and leading or
# trailing whitespace.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
LOSSLESS_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_LOAD_NAME_PATTERN = re.compile(r"load-([1-9][0-9]*)")


def _digest(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()[:16]


class ExternalTable:
    """An atomically loaded table at any path and in any Spark file format.

    ``name`` is its name in the Spark catalog and is derived from the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        file_format: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self.data_path = self._folder.full_path()
        self.name = f"default.outside_{_digest(self.data_path)}"
        self._format = file_format
        self._options = {**LOSSLESS_OPTIONS.get(file_format, {}), **(options or {})}

    def version(self) -> TableVersion:
        """Return the version number and folder of the latest load, or version 0 if none exists."""
        matches = [
            match
            for name in self._folder.names()
            if (match := _LOAD_NAME_PATTERN.fullmatch(name))
        ]
        versions = [
            TableVersion(int(match[1]), frozenset([match[0]])) for match in matches
        ]
        return max(versions, key=lambda version: version.number, default=TableVersion())

    def read(self) -> DataFrame:
        """Read the catalog table, or the latest load if it is not in this session's catalog."""
        if self.spark.catalog.tableExists(self.name):
            return self._with_empty_names(self.spark.table(self.name))
        return self.read_folders(self.version().folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, whether published or staged."""
        if not folders:
            return literal_row(self.spark, self.spec.schema).limit(0)
        paths = [f"{self.data_path}/{folder}" for folder in folders]
        reader = self.spark.read.options(**self._options)
        return self._with_empty_names(
            reader.load(paths, self._format, self.spec.schema)
        )

    def _with_empty_names(self, df: DataFrame) -> DataFrame:
        """Restore empty strings in required columns, since the CSV reader parses them as null."""
        if self._format != "csv":
            return df
        required_columns = [name for name in df.columns if name in REQUIRED_COLUMNS]
        return df.fillna(self._options.get("nullValue", ""), required_columns)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a staging folder that is not visible to readers, and return the folder."""
        folder = f"_staged-{uuid4().hex}"
        writer = conform_to_schema(df, self.spec.schema).write.options(**self._options)
        if self.spec.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.spec.rows_per_file)
        writer.save(f"{self.data_path}/{folder}", self._format)
        return [folder]

    def publish(
        self, base: TableVersion, add: Collection[str], drop: Collection[str]
    ) -> None:
        """Put one staged folder in the place of all of ``base``, unless another writer has."""
        if len(add) != 1 or set(drop) != base.folders:
            raise ValueError("an outside table can only be replaced as a whole")
        folder = f"load-{base.number + 1}"
        try:
            self._folder.rename(*add, folder)
        except FileExistsError as error:
            raise LoadError(
                f"{self.spec.name} was changed by another writer"
            ) from error
        self._point_at(f"{self.data_path}/{folder}")

    def _point_at(self, location: str) -> None:
        catalog = self.spark.catalog
        schema = self.spec.schema
        definition_hash = _digest(
            [self._format, schema.simpleString(), sorted(self._options.items())]
        )
        if catalog.tableExists(self.name):
            existing = catalog.getTable(self.name)
            if existing.description == definition_hash:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
                )
                return
            # The schema, format or options changed. Dropping an external table keeps its files.
            if existing.tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {self.name}")
        catalog.createTable(
            self.name, location, self._format, schema, definition_hash, **self._options
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table after checking that the written and read-back row counts match."""
        base, observation = self.version(), Observation()
        staged = self.stage(df.observe(observation, F.count("*").alias("rows")))
        written_count = observation.get["rows"]
        read_count = self.read_folders(staged).count()
        if read_count != written_count:
            raise LoadError(f"{written_count} rows were sent but {read_count} arrived")
        self.publish(base, staged, base.folders)
