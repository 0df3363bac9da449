import pyarrow.parquet as pq

from roadgrade.operators import cleaning
from roadgrade.plans import archive_sql
from roadgrade.plans.archive import refresh_clean_table, upsert_accident_feed
from roadgrade.sources.store import Table
from tests.support import assert_matches_sql, query


def write_tables_with_filtered_feed(source_dir, target_dir, condition):
    target_dir.mkdir()
    pq.write_table(
        query("FROM accidents", source_dir), target_dir / "accidents.parquet"
    )
    pq.write_table(
        query(f"FROM accident_feed WHERE {condition}", source_dir),
        target_dir / "accident_feed.parquet",
    )
    return str(target_dir)


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    output_dir = f"{tmp_path}/output"
    for bucket in (1, 0):
        batch_dir = write_tables_with_filtered_feed(
            awkward_dir, tmp_path / str(bucket), f"hash(message_id) % 2 = {bucket}"
        )
        merged_df = upsert_accident_feed(spark, batch_dir, output_dir)
    assert_matches_sql(merged_df, archive_sql.MERGED_ARCHIVE, awkward_dir)

    assert_matches_sql(
        upsert_accident_feed(spark, awkward_dir, output_dir),
        archive_sql.MERGED_ARCHIVE,
        awkward_dir,
    )
    assert spark.read.parquet(
        Table(spark, f"{output_dir}/archive").versions()[-1].folder
    ).isEmpty()


def test_incremental_refresh_applies_new_messages_and_writes_only_affected_groups(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadgrade.plans.archive.COMPACT_EVERY", 3)
    output_dir = f"{tmp_path}/output"
    initial_dir = write_tables_with_filtered_feed(
        awkward_dir, tmp_path / "first", "message_id = -7"
    )
    partial_dir = write_tables_with_filtered_feed(
        awkward_dir, tmp_path / "half", "message_id % 2 != 0"
    )
    for data_dir in (initial_dir, partial_dir, awkward_dir, awkward_dir):
        assert_matches_sql(
            refresh_clean_table(spark, data_dir, output_dir),
            archive_sql.REFRESHED_CLEAN_REPORTS,
            data_dir,
        )

    versions = Table(spark, f"{output_dir}/weather_groups").versions()
    assert [version.kind for version in versions] == [
        "whole",
        "change",
        "change",
        "whole",
    ]
    assert (
        spark.read.parquet(versions[1].folder).select("group").distinct().count() == 2
    )


def test_refresh_deduplication_shuffles_only_candidate_duplicates(
    spark, small_dir, monkeypatch
):
    shuffled_counts = []
    original_merge = cleaning.merge_copies
    monkeypatch.setattr(
        cleaning,
        "merge_copies",
        lambda df, key: shuffled_counts.append(df.count()) or original_merge(df, key),
    )
    n_clean = refresh_clean_table(spark, small_dir).count()
    assert 0 < max(shuffled_counts) < n_clean / 4
