"""Streaming ingestion of CSV exports from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgrade.plans.ingestion import accepted_reports, sort_lines, store_problems
from roadgrade.sources.csv_records import describe_lines, skipped_files, stream_text
from roadgrade.sources.scratch import resolve_output_dir
from roadgrade.sources.store import Table
from roadgrade.sources.tables import create_small_df
from roadgrade.streaming.runner import AVAILABLE_NOW, Pace, run_batches


def stream_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new export to the typed table and quarantine its rejected lines. No file is loaded twice.

    `file_problems` lists the exports that are empty or hidden when the run starts.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    text_stream = stream_text(spark, export_dir, pace.batch_bytes)
    table = Table(spark, f"{base_dir}/arrived_reports")
    store_problems(skipped_files(spark, export_dir), base_dir)

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return sort_lines(describe_lines(batch_df, export_dir))

    run_batches(
        text_stream,
        lambda batch_df, batch_id: table.append(parse_batch(batch_df), batch_id),
        table.path,
        pace,
    )
    return accepted_reports(
        table.read()
        if table.versions()
        else parse_batch(create_small_df(spark, [], text_stream.schema.toDDL()))
    )
