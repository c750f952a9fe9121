"""Distribute the library to executors so that it does not have to be installed on them."""

from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and make it importable on Python workers, once per application.

    Spark serves the archive to every executor, including replacements for lost executors.
    """
    zip_name = f"{_PACKAGE_DIR.name}-{spark.sparkContext.applicationId}.zip"
    zip_path = Path(SparkFiles.getRootDirectory(), "outgoing", zip_name)
    with _shipping_lock:
        if zip_path.exists():
            return
        zip_path.parent.mkdir(exist_ok=True)
        with ZipFile(zip_path, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                relative_path = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(relative_path, module.read_bytes())
        spark.sparkContext.addPyFile(str(zip_path))
