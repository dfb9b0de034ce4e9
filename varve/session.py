"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Tables processed concurrently each get a scheduler pool, so the largest cannot starve others.
    "spark.scheduler.mode": "FAIR",
    # Writers rely on adaptive query execution (AQE) to size their tasks.
    "spark.sql.adaptive.enabled": "true",
    # Recording a Python call site for every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run repeats the same small jobs for every table and batch. These two settings let them
    # share the codegen cache instead of recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and credentials are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_DEFAULT_SPARK_CONF | dict(settings or {})).getOrCreate()
