"""SparkSession creation and default configuration for panelmill jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark has started.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share their cleaning code. With a single class loader and a large enough codegen cache,
    # it is compiled once per process rather than once per job.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Parsing text costs more per byte than a plain scan, so split small inputs into more partitions.
_DEFAULT_CONFIG = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one, preserving tuning passed to spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("panelmill").config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
