"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import json
import time
from bisect import bisect
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._system.exists(self._new_path(self._path, name))

    def touch_in_order(self, names: Sequence[str]) -> None:
        """Set increasing modification times so that a file stream reads the files in order."""
        for mtime_ms, name in enumerate(
            names, start=int(time.time() * 1000) - len(names)
        ):
            self._system.setTimes(self._new_path(self._path, name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the destination already exists."""
        src, dst = (self._new_path(self._path, entry) for entry in (name, new_name))
        if self._system.exists(dst) or not self._system.rename(src, dst):
            raise FileExistsError(dst.toString())

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        final_path = self._new_path(self._path, name)
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())


class Journal:
    """An append-only log of JSON files numbered consecutively from 1. The latest is current."""

    _NAME = "{:010d}.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest sequence number and its document, or ``(0, {})`` if there is none.

        A stream adds a document per micro-batch, so this uses binary search instead of listing
        the folder.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.has(self._NAME.format(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        last = bisect(range(1, upper_bound), False, key=is_missing)
        return last, (
            json.loads(self._folder.read_text(self._NAME.format(last))) if last else {}
        )

    def write(self, number: int, document: dict) -> None:
        """Append a document. Raise ``FileExistsError`` if the sequence number is already used."""
        self._folder.create_text(self._NAME.format(number), json.dumps(document))
