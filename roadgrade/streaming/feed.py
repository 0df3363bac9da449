"""Streaming tables built from the live feed. Rerun a job with the same `output_dir` to process new messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.accidents import (
    DROPPED_COLUMNS,
    KEY,
    LABEL,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    is_severe,
)
from roadgrade.functions.times import parse_time
from roadgrade.operators.cleaning import (
    content_digest,
    is_complete,
    missing_columns,
    columns_except,
)
from roadgrade.plans.archive import get_latest_messages
from roadgrade.plans.cleaning import impute_weather, learn_fill_values
from roadgrade.plans.serving import MODEL_FOLDER, SCORED_COLUMNS, saved_model
from roadgrade.sources.scratch import checkpoint, resolve_output_dir
from roadgrade.sources.store import KeyedTable, Table, load_model
from roadgrade.sources.tables import read_table, stream_table
from roadgrade.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to,
    deduplicate_stream,
    run_batches,
    upsert_into,
)

DAILY_KEY = ("state", "start_date")
DAILY_COUNT_COLUMNS = ("n_reports", "n_severe", "n_ungraded")


def stream_clean_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate messages, impute weather from the archive, and quarantine rows missing any non-label value."""
    base_dir = resolve_output_dir(spark, output_dir)
    fill_values = Table(spark, f"{base_dir}/fill_values")
    if not fill_values.versions():
        fill_values.replace(learn_fill_values(read_table(spark, data_dir, "accidents")))

    messages = deduplicate_stream(
        _read_feed_stream(spark, data_dir, pace).drop("sent_at", *DROPPED_COLUMNS),
        MESSAGE_KEY,
    )
    imputed = impute_weather(messages, fill_values.read())
    validated = imputed.withColumn(
        "missing_columns", missing_columns(columns_except(imputed, LABEL))
    )
    status = F.when(F.size("missing_columns") == 0, "clean").otherwise("quarantined")
    stored = append_to(
        validated.withColumn("status", status),
        f"{base_dir}/clean_messages",
        pace,
        partition_by=("status",),
    )
    return stored.where("status = 'clean'").select(*imputed.columns)


def stream_score_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score and deduplicate messages. Without a `model_path`, the first run trains and saves a model on the archive."""
    base_dir = resolve_output_dir(spark, output_dir)
    model = (
        load_model(spark, model_path)
        if model_path
        else saved_model(spark, data_dir, f"{base_dir}/{MODEL_FOLDER}")
    )
    scored = model.transform(_read_feed_stream(spark, data_dir, pace)).select(
        MESSAGE_KEY, KEY, *SCORED_COLUMNS
    )
    return append_to(
        deduplicate_stream(scored, MESSAGE_KEY), f"{base_dir}/scored_messages", pace
    )


def stream_deduplicate_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate reports by content hash, keeping the earliest message along with message and delivery counts."""
    feed = _read_feed_stream(spark, data_dir, pace)
    content_hash = content_digest(
        feed, columns_except(feed, *MESSAGE_ORDER, KEY, *DROPPED_COLUMNS)
    )
    deliveries = feed.select(content_hash.alias("content"), *MESSAGE_ORDER, KEY)
    # Streaming does not support distinct counts, so union in a flagged copy of each message's first delivery.
    first_deliveries = deduplicate_stream(deliveries, MESSAGE_KEY).withColumn(
        "is_first", F.lit(True)
    )
    distinct_reports = (
        deliveries.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy("content")
        .agg(
            F.min(F.struct(*MESSAGE_ORDER, KEY)).alias("earliest"),
            F.count("is_first").alias("n_messages"),
            F.count_if(F.isnull("is_first")).alias("n_deliveries"),
        )
        .select("content", "earliest.*", "n_messages", "n_deliveries")
    )
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/distinct_reports", ["content"]
    )
    return upsert_into(distinct_reports, table, pace).select(
        MESSAGE_KEY, "sent_at", KEY, "n_messages", "n_deliveries"
    )


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each report, with its earliest send time and version count."""
    feed = _read_feed_stream(spark, data_dir, pace)
    version = F.struct(
        *columns_except(feed, KEY, *MESSAGE_ORDER), MESSAGE_KEY, "sent_at"
    )
    deliveries = feed.select(
        KEY, version.alias("version"), F.struct(*MESSAGE_ORDER).alias("order")
    )
    # Deduplicate only the keys, so the wide rows are partially aggregated per report and shuffled just once.
    message_keys = deduplicate_stream(feed.select(KEY, MESSAGE_KEY), MESSAGE_KEY)
    reports = (
        deliveries.unionByName(message_keys, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.max_by("version", "order").alias("latest"),
            F.min("order.sent_at").alias("first_sent_at"),
            F.count(MESSAGE_KEY).alias("n_versions"),
        )
        .select(KEY, "latest.*", "first_sent_at", "n_versions")
    )
    return upsert_into(
        reports,
        KeyedTable(
            spark, f"{resolve_output_dir(spark, output_dir)}/latest_reports", [KEY]
        ),
        pace,
    )


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain report counts per state and day. A revision retracts the counts from the report's previous version."""
    base_dir = resolve_output_dir(spark, output_dir)
    counted_reports = KeyedTable(spark, f"{base_dir}/counted_reports", [KEY])
    counts = KeyedTable(spark, f"{base_dir}/daily_counts", DAILY_KEY)
    start_date = F.to_date(parse_time(F.col("start_time"))).alias("start_date")
    messages = _read_feed_stream(spark, data_dir, pace).select(
        KEY, *MESSAGE_ORDER, "state", start_date, LABEL
    )
    run_batches(
        messages,
        lambda batch_df, batch_id: _update_daily_counts(
            batch_df, batch_id, counted_reports, counts
        ),
        counts.path,
        pace,
    )
    return counts.read().where("n_reports > 0")


def _update_daily_counts(
    batch_df: DataFrame, batch_id: int, counted_reports: KeyedTable, counts: KeyedTable
) -> None:
    """Retract the previous versions of the batch's reports, count the latest ones, and upsert only the affected days.

    Both tables are read as they were before this batch, so replays are idempotent.
    """
    latest = checkpoint(get_latest_messages(batch_df))
    deltas = _compute_count_deltas(latest, +1)
    if batch_id > 0:
        previous = checkpoint(
            counted_reports.rows_of(latest.select(KEY), before=batch_id)
        )
        latest = checkpoint(get_latest_messages(previous.unionByName(latest)))
        deltas = _compute_count_deltas(previous, -1).union(
            _compute_count_deltas(latest, +1)
        )
        deltas = deltas.unionByName(
            counts.rows_of(deltas.select(*DAILY_KEY).distinct(), before=batch_id)
        )
    counts.upsert(
        deltas.groupBy(*DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in DAILY_COUNT_COLUMNS)
        ),
        batch_id,
    )
    counted_reports.upsert(latest, batch_id)


def _compute_count_deltas(reports: DataFrame, sign: int) -> DataFrame:
    conditions = (F.lit(True), is_severe(), F.isnull(LABEL))
    delta_columns = (
        F.when(condition, sign).otherwise(0).alias(name)
        for name, condition in zip(DAILY_COUNT_COLUMNS, conditions)
    )
    return reports.where(is_complete(DAILY_KEY)).select(*DAILY_KEY, *delta_columns)


def _read_feed_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "accident_feed", pace.batch_bytes)
