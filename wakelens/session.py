"""Spark session setup and distribution of this package to the Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from wakelens.scratch import new_scratch_path
from wakelens.sources.storage import Folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_ARCHIVE = "wakelens-modules.zip"

_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("wakelens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session that splits even small files across all cores."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelise compute-heavy stages with small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so tasks can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    # When the package runs from an archive, --py-files has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(new_scratch_path(spark, "code"))
        folder.create()
        folder.write(_PACKAGE_ARCHIVE, buffer.getvalue())
        sc.addPyFile(quote(folder.uri(_PACKAGE_ARCHIVE), safe=":/@"))
    _shipped_app_ids.add(sc.applicationId)
