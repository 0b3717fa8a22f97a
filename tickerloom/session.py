"""SparkSession builder with recommended settings. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # A ticker's history exceeds the default threshold of 4,096 rows, above which every window
    # partition allocates its own spillable sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # Price data compresses well, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches are aggregated per date; the default of 128 groups would force a sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Most jobs have stages in common. These settings let them reuse generated, JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tickerloom")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
