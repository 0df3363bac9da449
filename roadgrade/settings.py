"""Limits and sizes configurable through the Spark conf, for example `--conf spark.roadgrade.maxLevels=50000`.

Each limit bounds data collected into a single process. Exceeding it raises an error; results are never truncated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from roadgrade.errors import InputError


class IntSetting(NamedTuple):
    """An integer Spark config entry with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))

    def require(self, spark: SparkSession, count: int, description: str) -> None:
        """Raise `InputError` if `count` exceeds the configured limit."""
        if count > self.of(spark):
            raise InputError(
                f"too many {description}: more than {self.of(spark)}, the value of {self.name}"
            )

    def collect(self, df: DataFrame, description: str) -> list[Row]:
        """Collect `df` to the driver, raising `InputError` if its row count exceeds the configured limit."""
        rows = df.take(self.of(df.sparkSession) + 1)
        self.require(df.sparkSession, len(rows), description)
        return rows


# Exceeding this usually means that a continuous or key column was used as the label by mistake.
MAX_CLASSES = IntSetting("spark.roadgrade.maxClasses", 10_000)
MAX_LEVELS = IntSetting("spark.roadgrade.maxLevels", 10_000)
MAX_FOLDS = IntSetting("spark.roadgrade.maxFolds", 1000)

# Each group runs a separate distributed fit, which suits regions or products but not individual customers.
MAX_GROUPS = IntSetting("spark.roadgrade.maxGroups", 10_000)

# Tree nodes are sent to every scoring task; the default limit takes about 900 MB with four classes.
MAX_NODES = IntSetting("spark.roadgrade.maxNodes", 10_000_000)

# Partitions per fit. With 0, the number depends only on the row count, so a seeded fit is reproducible on any cluster.
TRAINING_PARTITIONS = IntSetting("spark.roadgrade.trainingPartitions", 0)
