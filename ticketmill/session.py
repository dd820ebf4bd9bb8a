"""Build and configure Spark sessions with the settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These are required for correct results, so they override any existing session values.
REQUIRED_SETTINGS = {
    # Source timestamps have no time zone. In UTC they are parsed as written and every day has 24 hours.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The default INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site costs several calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 shuffle partitions, Spark otherwise reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A weekly run generates more classes than the default cache size of 100, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus any preferred settings that are not already set."""
    defaults = {
        name: value
        for name, value in _preferred_settings(spark).items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ticketmill").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def _preferred_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # The JVM does not JIT-compile methods above this size, and cleaning ten columns in one stage exceeds it.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, listing a batch of landing files launches one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
    }
