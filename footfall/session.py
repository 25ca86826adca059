"""Spark session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results. All of these can be set on a running session.
REQUIRED_SPARK_CONF = {
    # Day, week and month boundaries are always in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A duplicate JSON key in a message takes its last value instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only by `build_session`. These affect performance, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams, loops and dashboards repeat the same stages; these two settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site takes several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required configuration to an existing session."""
    for key, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
