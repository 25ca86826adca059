"""Distribute the package to executors, for the few operators that run Python code on them."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from footfall.scratch import create_scratch_dir
from footfall.sources.files import Directory

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parent
    # If this is not a directory, the library is running from an archive that spark-submit already distributed.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        scratch_dir = Directory(spark, create_scratch_dir(spark, "package"))
        scratch_dir.create_file(f"{scratch_dir.name}.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{scratch_dir.uri}/{scratch_dir.name}.zip")
    _contexts_with_package.add(sc)
