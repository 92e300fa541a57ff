"""SparkSession factory with the configuration used by the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observed metrics arrive through this queue, which drops events if a large number of tasks overflows it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "alarmweave", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``conf`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONF, **(conf or {})})
        .getOrCreate()
    )
