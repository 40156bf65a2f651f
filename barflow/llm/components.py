"""Distributed connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from barflow.llm.frames import materialize
from barflow.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has columns ``a`` and ``b``. In each iteration, a node takes its smallest neighbor
    as its parent. The edge to that parent is redirected to the grandparent, and every other edge to
    the parents of both endpoints. Path lengths halve until only star graphs remain (Liu and Tarjan,
    2019), and the edge count never grows. Parents are computed with map-side aggregation and the
    joins salt high-degree nodes, so no single task receives all the edges of a hub.
    """
    edges = materialize(
        edge_list.filter(col("a") != col("b")).select(*_orient_edge("a", "b"))
    )
    changed = not edges.isEmpty()
    while changed:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.toDF("root", "next")
        in_degrees = edges.groupBy("root").count()
        joined = lookup_join(edges, parents, "node", spread_by=["root"])
        joined = lookup_join(
            joined, root_parents, "root", "left", spread_by=["node"], sizes=in_degrees
        )
        src = when(col("parent") == col("root"), col("node")).otherwise(col("parent"))
        dst = coalesce("next", "root")
        edge_changed = (src != col("node")) | (dst != col("root"))
        updated = materialize(
            joined.select(*_orient_edge(src, dst), edge_changed.alias("moved"))
        )
        edges = updated.filter(col("node") != col("root")).drop("moved")
        changed = not updated.filter(
            col("moved") & (col("node") != col("root"))
        ).isEmpty()
    return materialize(edges.distinct())


def _orient_edge(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    return greatest(a, b).alias("node"), least(a, b).alias("root")
