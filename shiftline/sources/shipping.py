"""Make this package importable in Python tasks without installing it on the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shiftline.sources.folder import Folder
from shiftline.sources.scratch import application_folder

_distributed_app_ids: set[str] = set()
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per application."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        app_dir = Folder(spark, application_folder(spark))
        sc.addPyFile(
            app_dir.write_bytes(f"{package.name}-code.zip", zip_buffer.getvalue())
        )
        _distributed_app_ids.add(sc.applicationId)
