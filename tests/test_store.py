import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadgrade.sources import scratch
from roadgrade.sources.store import KeyedTable, Table
from tests.support import physical_plan, rows


def make_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 8, 1, 4).select(
                F.when(F.col("id") < 7, 1).otherwise(F.raise_error("lost"))
            )
        )
    assert rows(table.read()) == [(0,), (1,), (2,)]

    table.replace(table.read().where("id > 0"))
    assert rows(table.read()) == [(1,), (2,)]
    assert [version.number for version in table.superseded()] == [0]


def test_append_is_idempotent_per_version_number(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version_number in (0, 1, 1):
        table.append(spark.range(1), version_number)
    assert table.read().count() == 2


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    for updates in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {"a": 4},
        {},
        {"d": 6},
    ):
        table.upsert(make_key_value_df(spark, **updates))
        expected |= updates
        assert rows(table.read()) == sorted(expected.items())
    assert [version.number for version in table.current()] == [3, 4, 5]
    assert rows(table.read(before=2)) == [("a", 1), ("b", 2), ("c", 2)]


def test_merge_on_read_does_not_shuffle_base_table(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(spark, f"{tmp_path}/it's a table", ["key"])
    table.upsert(make_key_value_df(spark, a=1, b=1))
    table.upsert(make_key_value_df(spark, b=2))
    assert re.search(
        r"ShuffledHashJoin .*LeftAnti.*\n[\s:+-]*FileScan .*Bucketed: true",
        physical_plan(table.read()),
    )

    matched_df = table.rows_of(make_key_value_df(spark, a=0).select("key"))
    assert "SelectedBucketsCount: 1 out of 8" in physical_plan(matched_df)
    assert rows(matched_df) == [("a", 1)]
    assert not spark.catalog.listTables()


def test_expire_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    (tmp_path / "0000000000-whole-earlier").mkdir()
    (tmp_path / "0000000000-whole-earlier" / "_COMMITTED").touch()
    table = Table(spark, str(tmp_path))
    for size in range(1, 5):
        table.replace(spark.range(size))
        table.expire()
    assert [version.number for version in table.versions()] == [0, 3, 4]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/nothing").read()


def make_stub_session(master, conf):
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[0] if dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_path(session, "spill").startswith(
        "hdfs:///shared/spill-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session(master, {}))
