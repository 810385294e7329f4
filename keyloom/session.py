"""Spark session setup and job submission."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from keyloom import filesystem
from keyloom.workspace import new_folder

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE avoid sorts by using a shuffled hash join when one side's partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Model inference is expensive enough to justify partitions well under a megabyte.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One extraction overflows the default codegen cache, and streams repeat it for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming word count state never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_to = weakref.WeakSet()
_shipping_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any user-provided session."""
    builder = SparkSession.builder.appName("keyloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    with _shipping_lock:
        if context in _shipped_to:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been submitted with the application.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_folder(spark, 'keyloom')}.zip"
            filesystem.write_new_file(spark, path, buffer.getvalue())
            context.addPyFile(path)
        _shipped_to.add(context)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
