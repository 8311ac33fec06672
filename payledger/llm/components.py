"""Connected components of a graph given by its links, for graphs of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import discard, written


def connected_components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to ``node`` and ``component``, the smallest node it is joined with.

    In each round every node joins the neighbour, or itself, that comes first
    in some order, and links between joined nodes vanish. Two rounds in three
    go by the nodes' own order, which ends any star of links at once; the third
    goes by a random order, so that the links of any other graph, long chains
    too, fall by a constant factor and a few rounds do. Nothing but
    a count of links reaches the driver. A node linked only with itself is a
    component; nodes in no link are absent.
    """
    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = written(nodes.select("node", F.col("node").alias("label")), "node-labels")
    left = written(links.where("a <> b").select(*pair).distinct(), "links")
    for round_ in range(1 << 30):
        if left.isEmpty():
            break
        order = {end: F.xxhash64(end, F.lit(round_)) if round_ % 3 == 2 else F.col(end) for end in ("a", "b")}
        first = F.min(F.struct(order["b"].alias("order"), F.col("b")))
        joins = written(
            left.union(left.select("b", "a")).groupBy("a").agg(first.alias("first"))
            .select(F.col("a").alias("old"), F.when(F.col("first.order") < order["a"], F.col("first.b")).otherwise(F.col("a")).alias("new")),
            "joined-nodes")
        moved_labels = written(
            labels.join(joins, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label")),
            "node-labels")
        moved = reduce(
            lambda rows, end: rows.join(joins, F.col(end) == F.col("old")).drop("old", end).withColumnRenamed("new", end), ("a", "b"), left)
        moved = written(moved.where("a <> b").select(*pair).distinct(), "links")
        discard(labels, left, joins)
        labels, left = moved_labels, moved
    discard(left)
    smallest = written(labels.groupBy("label").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "label").select("node", "component")
