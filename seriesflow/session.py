"""Spark session setup with tuned defaults. These settings do not affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs run dozens of short stages with wide plans, and streams repeat them every micro-batch.
# Enlarge the codegen cache and disable per-column call site capture to reduce the overhead.
_STATIC_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONF = {
    # At about 17 bytes per shuffled record, each task sorts roughly a million rows.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.ui.explainMode": "simple",
}


def get_spark_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; set master, memory and partitions via ``options`` or the cluster."""
    builder = SparkSession.builder.appName("seriesflow")
    spark = builder.config(map={**_STATIC_CONF, **(options or {})}).getOrCreate()
    apply_default_conf(spark, _DEFAULT_CONF)
    return spark


def apply_default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys and unset them again on exit."""
    applied_keys = apply_default_conf(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
