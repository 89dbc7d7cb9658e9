"""SparkSession builders for the CLI and local mode. The library works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "tallyhouse",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session() -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.config(map=DEFAULTS).getOrCreate()


def local_session(threads: int | str = "*", memory: str = "4g") -> SparkSession:
    """Get or create a session tuned for a single machine and its local disk."""
    local_conf = {
        "spark.driver.memory": memory,
        # Pre-touch the heap at startup to avoid long page-fault pauses on virtual machines.
        "spark.driver.extraJavaOptions": f"-Xms{memory} -XX:+AlwaysPreTouch",
        "spark.sql.shuffle.partitions": "8",
        # Listing a local folder on the driver is faster than launching a task for it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    return (
        SparkSession.builder.master(f"local[{threads}]")
        .config(map=DEFAULTS | local_conf)
        .getOrCreate()
    )
