"""SparkSession builder with defaults tuned for these jobs. No job requires these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs plan many short queries; these three settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The deployment sets the master, memory and shared directory."""
    conf = DEFAULT_SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("reelrank").config(map=conf).getOrCreate()
