import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadgrade.operators import joins, ranking
from roadgrade.streaming.runner import AVAILABLE_NOW, append_to
from tests.support import physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame: a third of the rows have key 0, and a seventh of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    return spark.range(0, 6000, 1, 32).selectExpr(
        "id", key_expr, "id * 7919 % 6007 AS place"
    )


@pytest.fixture
def names(spark):
    return spark.range(300).selectExpr(
        "nullif(id, 299) AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(2**20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_threshold(
    skewed, names, monkeypatch, setting, how, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = joins.lookup_join(skewed, names, ["key"], how)
    assert strategy in physical_plan(joined)
    assert rows(joined) == rows(
        skewed.join(names.toDF("other", "name"), F.expr("key <=> other"), how).drop(
            "other"
        )
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(("few_rows", "is_in_plan"), [(300, True), (299, False)])
def test_lookup_join_small_inlines_only_within_row_limit(
    skewed, names, monkeypatch, how, few_rows, is_in_plan
):
    monkeypatch.setattr(joins, "FEW_ROWS", few_rows)
    joined = joins.lookup_join_small(skewed, names, ["key"], how)
    assert ("LocalTableScan" in physical_plan(joined)) == is_in_plan
    assert rows(joined) == rows(
        skewed.join(names.toDF("other", "name"), F.expr("key <=> other"), how).drop(
            "other"
        )
    )


def test_lookup_join_small_handles_empty_lookup(skewed, names):
    assert (
        joins.lookup_join_small(skewed, names.where("key < 0"), ["key"])
        .where("name IS NULL")
        .count()
        == 6000
    )


def test_lookup_join_bounded_is_lazy(skewed, names):
    failing_lookup = names.withColumn("name", F.raise_error("computed").cast("string"))
    assert "BroadcastHashJoin" in physical_plan(
        joins.lookup_join_bounded(skewed, failing_lookup, ["key"])
    )


def test_shuffle_join_spreads_hot_key_across_partitions(
    skewed, names, monkeypatch, setting
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    partition_sizes = (
        joins.lookup_join(skewed, names, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(n_rows for _, n_rows in partition_sizes.collect()) < 6000 / 4


def test_stream_static_join_works_above_broadcast_threshold(
    spark, skewed, names, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    skewed.coalesce(3).write.parquet(f"{tmp_path}/rows")
    stream = joins.lookup_join(
        spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/rows"),
        names,
        ["key"],
    )
    expected = skewed.join(
        names.toDF("other", "name"), F.expr("key <=> other"), "left"
    ).drop("other")
    assert rows(append_to(stream, f"{tmp_path}/joined", AVAILABLE_NOW)) == rows(
        expected
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, by):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("place")))
    )
    assert rows(ranking.with_row_number(skewed, [F.desc("place")], "n", by)) == rows(
        expected
    )


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    numbered = ranking.with_row_number(skewed, ["place"], "n", ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert numbered.where("key = 0").select("task").distinct().count() > 1


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum("id").over(window.orderBy("place")), F.sum("id").over(window)
    )
    assert rows(ranking.with_running_totals(skewed, ["id"], "place", ["key"])) == rows(
        expected
    )


def test_surrogate_key_is_unique_and_independent_of_partitioning(skewed):
    duplicates_df = skewed.select("key")
    keyed_df = ranking.with_row_key(duplicates_df, "row")
    assert keyed_df.select("row").distinct().count() == 6000
    assert rows(keyed_df) == rows(
        ranking.with_row_key(duplicates_df.repartition(3), "row")
    )
