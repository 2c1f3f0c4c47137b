"""Spark sessions tuned for these jobs. The library also works with any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative algorithms and end-to-end jobs plan many small, similar queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The first-level hash map hashes terms byte by byte and is too small to offset that cost.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Start with a large metaspace for generated classes, because each resize triggers a full GC.
_LOCAL_JAVA_OPTIONS = ["-XX:+UseParallelGC", "-XX:MetaspaceSize=512m"]
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file it writes.
    _LOCAL_JAVA_OPTIONS += [
        "-Djdk.lang.Process.launchMechanism=VFORK",
        "-XX:+UseTransparentHugePages",
    ]

# In local mode, files are cheap to open and list, and even small tables should use all cores.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders every query plan for the web UI, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # With a single large heap, every small task would otherwise zero out 64 MiB pages.
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JAVA_OPTIONS),
}


def create_submit_session() -> SparkSession:
    """Create the session for an application launched by ``spark-submit``, which sets the master and resources."""
    return (
        SparkSession.builder.appName("tripleshard").config(map=_SETTINGS).getOrCreate()
    )


def create_local_session(
    cores: int = 8,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
    *,
    scratch: str | None = None,
) -> SparkSession:
    """Create a local-mode session that stores intermediate tables in the ``scratch`` directory."""
    session_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    if scratch:
        session_settings["spark.checkpoint.dir"] = scratch
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tripleshard")
    return builder.config(
        map={**_SETTINGS, **_LOCAL_SETTINGS, **session_settings, **(settings or {})}
    ).getOrCreate()
