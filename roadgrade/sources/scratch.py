"""Intermediate data, kept in the shared folder named by `spark.checkpoint.dir` so that it outlives executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadgrade.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARTITIONS_PER_FILE = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured except in local mode, which defaults to a temp directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadgrade-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path inside a new temporary directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    fs, hadoop_path = files.resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{temp_dir}/content"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Use when downstream steps read all columns."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow, aggregated DataFrame, coalescing to about one file per core to avoid small-file overhead."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(
        df.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                n_partitions // PARTITIONS_PER_FILE,
            )
        )
    )


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back. Use for wide data that benefits from column pruning."""
    temp_path = create_temp_path(df.sparkSession, "spill")
    # Rebalance so that small partitions get one file and large ones several, instead of one per task per partition.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(temp_path)
    return df.sparkSession.read.schema(df.schema).parquet(temp_path)
