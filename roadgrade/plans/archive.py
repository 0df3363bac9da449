"""Incremental updates of the archive and the clean table from the feed of new and corrected reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.accidents import KEY, MESSAGE_KEY, MESSAGE_ORDER
from roadgrade.operators.joins import lookup_join, split_by_bloom_filter
from roadgrade.operators.ranking import get_latest_per_key
from roadgrade.plans.cleaning import WEATHER_GROUP, clean_stored_reports, standardize
from roadgrade.sources.scratch import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)
from roadgrade.sources.store import COMPACT_EVERY, KeyedTable, Table, build_key_filter
from roadgrade.sources.tables import read_table

# For each weather group, the refreshed table stores its merged raw reports, its clean reports, and one marker row.
RAW, CLEAN, MARK = "raw", "clean", "mark"


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest feed message for each report."""
    return get_latest_per_key(feed, [KEY], MESSAGE_ORDER)


def apply_corrections(archive: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the archive with `latest_messages` upserted, replacing matching reports in full."""
    return lookup_join(
        archive, latest_messages.select(KEY), [KEY], "left_anti"
    ).unionByName(latest_messages.select(*archive.columns))


def merge_feed(archive: KeyedTable, feed: DataFrame) -> None:
    """Upsert the reports in `feed` that are new or newer than their stored version. Other rows are not rewritten."""
    latest_messages = materialize_to_parquet(get_latest_messages(feed))
    updates_df = _filter_newer_messages(
        latest_messages, archive.rows_of(latest_messages.select(KEY)), "merge_action"
    )
    merge_action = F.when(
        F.col("merge_action").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    archive.upsert(updates_df.withColumn("merge_action", merge_action))


def refresh_weather_groups(groups: Table, feed: DataFrame) -> None:
    """Re-clean and append only the old and new weather groups of reports with unapplied messages in `feed`.

    Imputation and deduplication are both scoped to a state and month, so other groups are unaffected. Nothing is
    written if there are no unapplied messages.
    """
    stored_df = read_latest_groups(groups)
    latest_messages = materialize_to_parquet(
        _standardize_with_group_key(get_latest_messages(feed))
    )
    raw_df = stored_df.where(F.col("stage") == RAW).drop("stage")
    existing_df = lookup_join(
        raw_df, latest_messages.select(KEY), [KEY], "left_semi"
    ).withColumnRenamed("group", "old_group")
    updates_df = checkpoint(
        _filter_newer_messages(latest_messages, existing_df, "old_group")
    )
    if updates_df.isEmpty():
        return
    affected_groups = checkpoint(
        updates_df.select(F.explode(F.array("group", "old_group")).alias("group"))
        .dropna()
        .distinct()
    )
    affected_df = lookup_join(
        raw_df.where(build_key_filter(affected_groups)),
        affected_groups,
        ["group"],
        "left_semi",
    )
    # Stored rows are already clustered, so rows that cannot match an update bypass the join and keep their layout.
    candidate_df, unmatched_df = split_by_bloom_filter(affected_df, updates_df, [KEY])
    merged_df = unmatched_df.unionByName(
        apply_corrections(candidate_df, _cluster_rows(updates_df, "group"))
    )
    refreshed_df = _append_clean_rows(
        materialize_to_parquet(merged_df), affected_groups
    )
    if len(groups.current()) < COMPACT_EVERY:
        groups.append(refreshed_df)
    else:
        unaffected_df = lookup_join(stored_df, affected_groups, ["group"], "left_anti")
        groups.replace(
            _cluster_rows(unaffected_df.unionByName(refreshed_df), "stage", "group")
        )


def read_latest_groups(groups: Table) -> DataFrame:
    """Read each weather group's rows from the latest table version that wrote the group."""
    read_parquet = groups.spark.read.parquet
    scans = (
        read_parquet(version.folder).withColumn("version", F.lit(version.number))
        for version in groups.current()
    )
    versioned_df = reduce(DataFrame.unionByName, scans)
    latest_versions = (
        versioned_df.where(F.col("stage") == MARK)
        .groupBy("group")
        .agg(F.max("version").alias("version"))
    )
    return lookup_join(
        versioned_df, latest_versions, ["group", "version"], "left_semi"
    ).drop("version")


def upsert_accident_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored archive, initializing it from the input archive on the first run.

    `merge_action` indicates whether a report was `kept` as first archived, `updated` by the feed, or `inserted` from it.
    """
    reports = read_table(spark, data_dir, "accidents")
    feed = read_table(spark, data_dir, "accident_feed")
    archive = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/archive", [KEY]
    )
    if not archive.versions():
        null_message_cols = {
            name: F.lit(None).cast(feed.schema[name].dataType) for name in MESSAGE_ORDER
        }
        archive.replace(
            reports.withColumns(null_message_cols | {"merge_action": F.lit("kept")})
        )
    merge_feed(archive, feed)
    return archive.read().select(*reports.columns, MESSAGE_KEY, "merge_action")


def refresh_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored clean table from the feed, first building it from the archive if it does not exist."""
    archive = read_table(spark, data_dir, "accidents")
    feed = read_table(spark, data_dir, "accident_feed")
    groups = Table(spark, f"{resolve_output_dir(spark, output_dir)}/weather_groups")
    if not groups.versions():
        raw_df = materialize_to_parquet(
            _cluster_rows(
                _standardize_with_group_key(
                    archive.unionByName(feed.limit(0), allowMissingColumns=True)
                ),
                "group",
            )
        )
        groups.replace(_append_clean_rows(raw_df, raw_df.select("group").distinct()))
    refresh_weather_groups(groups, feed)
    return (
        read_latest_groups(groups)
        .where(F.col("stage") == CLEAN)
        .select(*standardize(archive).columns)
    )


def _filter_newer_messages(
    latest_messages: DataFrame, stored_df: DataFrame, stored_col: str
) -> DataFrame:
    """Return the messages that have no stored report or are newer than it, with `stored_col` joined from `stored_df`."""
    joined_df = latest_messages.join(
        stored_df.select(
            KEY, F.struct(*MESSAGE_ORDER).alias("stored_order"), stored_col
        ),
        KEY,
        "left",
    )
    is_newer = F.isnull(f"stored_order.{MESSAGE_KEY}") | (
        F.struct(*MESSAGE_ORDER) > F.col("stored_order")
    )
    return joined_df.where(is_newer).drop("stored_order")


def _standardize_with_group_key(reports: DataFrame) -> DataFrame:
    return standardize(reports).withColumn("group", F.to_json(F.struct(*WEATHER_GROUP)))


def _append_clean_rows(raw_df: DataFrame, markers_df: DataFrame) -> DataFrame:
    combined_df = raw_df.withColumn("stage", F.lit(RAW))
    for stage, stage_df in (
        (CLEAN, clean_stored_reports(raw_df.drop(*MESSAGE_ORDER))),
        (MARK, markers_df),
    ):
        combined_df = combined_df.unionByName(
            stage_df.withColumn("stage", F.lit(stage)), allowMissingColumns=True
        )
    return combined_df


def _cluster_rows(rows: DataFrame, *by: str) -> DataFrame:
    """Cluster rows so that Parquet statistics can prune other stages and groups. Large groups are split across tasks."""
    return rows.hint("rebalance", *by).sortWithinPartitions(*by)
