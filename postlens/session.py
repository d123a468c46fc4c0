"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings tune Spark for the jobs' access patterns and do not affect results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    # Word frequencies are heavy-tailed, so splitting a hot key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Cluster and SQL settings can be set via ``spark-submit`` or ``overrides``."""
    spark = (
        SparkSession.builder.appName("postlens")
        .config(map=_STARTUP_CONFIG | (overrides or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core. Spark's default of one task per path is much slower."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
