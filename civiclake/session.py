"""SparkSession helpers and configuration tuned for these jobs. The jobs also run on any other session."""

import os
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so Spark should fall back from whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prevent multi-step jobs from evicting their own generated code from the cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Map standard S3 environment variables to their Hadoop S3A config keys.
OBJECT_STORE_ENV_VARS = {
    "AWS_ENDPOINT_URL": "spark.hadoop.fs.s3a.endpoint",
    "AWS_ACCESS_KEY_ID": "spark.hadoop.fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "spark.hadoop.fs.s3a.secret.key",
}


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build ``s3a://`` settings from environment variables, enabling path-style access for custom endpoints."""
    settings = {
        key: environment[env_var]
        for env_var, key in OBJECT_STORE_ENV_VARS.items()
        if env_var in environment
    }
    if "AWS_ENDPOINT_URL" in environment:
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return settings


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing tasks at the shuffle partition count. Spark defaults to one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for reading many small source files.

    Spark's default file open cost of 4 MB limits each task to 32 files, however small they are.
    """
    return {"spark.sql.files.openCostInBytes": "32k", **listing_settings(spark)}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    merged_settings = {
        **DEFAULT_SETTINGS,
        **object_store_settings(os.environ),
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName("civiclake")
        .config(map=merged_settings)
        .getOrCreate()
    )


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus the given SQL overrides. Scans it creates retain them."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in inherited_settings:
        # A builder can leave application-level configs on a running session. These cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def assumed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are explicitly set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
