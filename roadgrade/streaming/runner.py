"""Helpers for writing streams to tables with exactly-once semantics across restarts.

No stream uses a watermark, so late and duplicate messages are always handled correctly, but state grows with the
number of keys. State is therefore stored in RocksDB unless the session configures another state store provider.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadgrade.sources.store import KeyedTable, Table
from roadgrade.sources.tables import BATCH_BYTES

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings: read about `batch_bytes` of files per micro-batch until all available data is processed.

    With an `interval` such as `1 minute`, the query polls for new files until it is stopped.
    """

    batch_bytes: int = BATCH_BYTES
    interval: str | None = None


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how late a duplicate arrives.

    Streaming `dropDuplicates` does no partial aggregation before the shuffle. Deduplicating first on the key salted
    with the input partition ID mitigates skew by spreading a hot key over many tasks.
    """
    partially_deduped = stream.withColumn(
        "_salt", F.spark_partition_id()
    ).dropDuplicates([key, "_salt"])
    return partially_deduped.drop("_salt").dropDuplicates([key])


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger: Pace,
) -> None:
    """Call `process_batch` with each micro-batch and its batch ID. The last batch is replayed after a crash."""
    _run(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        path,
        trigger,
    )


def append_to(
    stream: DataFrame, path: str, trigger: Pace, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Append a stream to a Parquet table and return all its rows."""
    spark = stream.sparkSession
    _run(
        spark,
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        path,
        trigger,
    )
    return spark.read.schema(stream.schema).parquet(path)


def upsert_into(aggregate: DataFrame, table: KeyedTable, trigger: Pace) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate after each batch, and return the table's rows."""
    return _write_batches(aggregate, "update", table, table.upsert, trigger)


def summarize_into(
    aggregate: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    path: str,
    trigger: Pace,
) -> DataFrame:
    """Overwrite a table with the summary of a small streaming aggregate after each batch. Return the table's rows."""
    table = Table(aggregate.sparkSession, path)

    def overwrite_summary(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(summarize(batch_df), batch_id)
        table.expire()

    return _write_batches(aggregate, "complete", table, overwrite_summary, trigger)


def _write_batches(
    aggregate: DataFrame,
    output_mode: str,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> DataFrame:
    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This replayed batch is already written, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    _run(
        table.spark,
        aggregate.writeStream.outputMode(output_mode).foreachBatch(write_if_new),
        table.path,
        trigger,
    )
    return table.read()


def _run(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Pace
) -> None:
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger_kwargs).option(
        "checkpointLocation", f"{path}_checkpoint"
    )
    # A query copies the session config when it starts, so the caller's config can be restored right after.
    is_provider_unset = spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.start()
    finally:
        if is_provider_unset:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
