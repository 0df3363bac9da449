"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadgrade.sources.store import Table, load_model
from roadgrade.sources.tables import read_table
from roadgrade.streaming import feed, feed_sql, monitors, monitors_sql, runner
from tests.support import assert_beats_majority_baseline, assert_matches_sql, rows

ONE_FILE_PER_BATCH = runner.Pace(batch_bytes=1)

STREAMS = {
    feed.stream_clean_reports: ("accident_feed", feed_sql.CLEAN_MESSAGES),
    feed.stream_deduplicate_reports: ("accident_feed", feed_sql.DISTINCT_CONTENTS),
    feed.stream_latest_reports: ("accident_feed", feed_sql.LATEST_REPORTS),
    feed.stream_daily_counts: ("accident_feed", feed_sql.DAILY_COUNTS),
    monitors.stream_imputation_statistics: ("accidents", monitors_sql.LIVE_FILL_VALUES),
    monitors.stream_model_metrics: ("holdout_predictions", monitors_sql.DAILY_METRICS),
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        output_dir.glob("*_checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_out_of_order_input(spark, job, table, source_dir, archive_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir(parents=True)
    if table != "accidents":
        pq.write_table(
            pq.read_table(f"{archive_dir}/accidents.parquet"),
            data_dir / "accidents.parquet",
        )
    source = pq.read_table(f"{source_dir}/{table}.parquet")
    first_idx, second_idx, third_idx = np.array_split(
        np.random.default_rng(2).permutation(len(source)), 3
    )

    pq.write_table(source.take(first_idx), landing_dir / "1.parquet")
    pq.write_table(source.take(second_idx), landing_dir / "2.parquet")
    job(spark, str(data_dir), str(output_dir), pace=ONE_FILE_PER_BATCH)
    delete_last_commit(output_dir)
    pq.write_table(source.take(third_idx), landing_dir / "3.parquet")
    result = job(spark, str(data_dir), str(output_dir), pace=ONE_FILE_PER_BATCH)
    assert len(list(output_dir.glob("*_checkpoint/commits/[0-9]*"))) == 3
    return result


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_crash_and_restart(
    spark, awkward_dir, tmp_path, job
):
    table, sql = STREAMS[job]
    assert_matches_sql(
        run_with_out_of_order_input(
            spark, job, table, awkward_dir, awkward_dir, tmp_path
        ),
        sql,
        awkward_dir,
    )
    assert spark.conf.get(runner.STATE_STORE_PROVIDER_KEY, None) is None
    assert not spark.streams.active


def test_streaming_predictions_match_batch_scoring_with_saved_model(
    spark, awkward_dir, small_dir, tmp_path
):
    streamed_df = run_with_out_of_order_input(
        spark,
        feed.stream_score_reports,
        "accident_feed",
        awkward_dir,
        small_dir,
        tmp_path,
    )
    messages = read_table(spark, awkward_dir, "accident_feed").dropDuplicates(
        ["message_id"]
    )
    batch_df = load_model(spark, f"{tmp_path}/output/severity_model").transform(
        messages
    )
    assert rows(streamed_df) == rows(batch_df.select(*streamed_df.columns))
    assert rows(
        streamed_df.selectExpr("scorable", "predicted IS NOT NULL").distinct()
    ) == [(False, False), (True, True)]


@pytest.mark.slow
def test_streaming_predictions_beat_majority_baseline(spark, medium_dir):
    assert_beats_majority_baseline(
        feed.stream_score_reports(spark, medium_dir).dropna().toPandas()
    )


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, small_dir, tmp_path
):
    trigger = runner.Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_model_metrics, spark, small_dir, str(tmp_path), trigger
        )
        while not (future.done() or Table(spark, f"{tmp_path}/daily_metrics").has(0)):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(future.result(), monitors_sql.DAILY_METRICS, small_dir)
