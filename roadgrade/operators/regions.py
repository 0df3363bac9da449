"""Connected-component labelling of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.operators.joins import lookup_join
from roadgrade.sources.scratch import checkpoint, checkpoint_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component. Roots have no row of their own.

    `edges` has two columns of node ids. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the number of iterations is logarithmic in the path length.
    """
    non_loop_edges = edges.toDF("a", "b").where("a != b")
    directed_edges = checkpoint_summary(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_summary(
            _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges


def label_regions(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Add `region`, the minimum `(row, column)` in each cell's connected component.

    Cells must be distinct, and are adjacent if they share an edge or a corner (8-connectivity). Each contiguous run
    of cells within a row is collapsed into one node, which makes the graph far smaller than the grid.
    """
    run_id = F.col(column) - F.row_number().over(
        Window.partitionBy(row).orderBy(column)
    )
    run_start = F.struct(
        row, F.min(column).over(Window.partitionBy(row, "_unbroken")).alias(column)
    )
    runs = checkpoint(
        cells.withColumn("_unbroken", run_id)
        .withColumn("node", run_start)
        .drop("_unbroken")
    )

    adjacent_column = F.explode(F.sequence(F.col(column) - 1, F.col(column) + 1))
    next_row = runs.select(
        (F.col(row) + 1).alias(row),
        adjacent_column.alias(column),
        F.col("node").alias("neighbour"),
    )
    roots = connected_components(
        runs.join(next_row, [row, column]).select("node", "neighbour")
    )
    return (
        lookup_join(runs, roots, ["node"])
        .withColumn("region", F.coalesce("root", "node"))
        .drop("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    return (
        endpoints.agg(F.expr("count(*) > 1 AND bool_or(role = 'node') AS is_tangled"))
        .where("is_tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its root points to, if there is one."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined_df = lookup_join(edges.withColumnRenamed("root", "via"), min_roots, ["via"])
    return joined_df.select("node", F.coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node with multiple roots, connect the node and its other roots to the minimum root."""
    with_min_root = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
