"""Distribute this package to the executors, so it only needs to be installed on the driver."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallywatch.storage.folders import write_temporary_file

_PACKAGE = Path(__file__).parent
_initialized_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, at most once per SparkContext.

    If the package was imported from an archive, it is assumed to be on the executors already.
    """
    sc = spark.sparkContext
    if sc in _initialized_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    sc.addPyFile(write_temporary_file(spark, "package", ".zip", zip_buffer.getvalue()))
    _initialized_contexts.add(sc)
