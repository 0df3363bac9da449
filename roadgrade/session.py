"""SparkSession setup and the recommended Spark configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Upload only the state changes of each micro-batch instead of a full state store snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints are only needed while a DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods. Wide stages run faster without whole-stage codegen than interpreted.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # A grid search repeatedly reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every compilation first looks up classes over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("roadgrade").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def configure_huge_method_limit(spark: SparkSession) -> None:
    """Set `HUGE_METHOD_LIMIT_KEY` to the recommended value on an externally created session, unless already set."""
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(
            HUGE_METHOD_LIMIT_KEY, RECOMMENDED_SETTINGS[HUGE_METHOD_LIMIT_KEY]
        )
