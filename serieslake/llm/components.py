"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.stages import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its least neighbour (or itself) to its larger neighbours."""
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node joins its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``component`` (its least node).

    ``edges`` holds undirected links between ids; loops, repeats and NULL ends
    are ignored, and no edge gives an empty result.  Each round works on edges
    only: minima combine per task before the shuffle, and the joins back are
    plain equi-joins whose hot nodes adaptive execution can split, so no task
    ever holds a whole component.  The graph ends as stars around the least
    nodes, after a number of rounds logarithmic in the number of nodes.
    """
    current = (
        edges.select(F.greatest(left, right).cast("long").alias("high"), F.least(left, right).cast("long").alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
    )
    current = written(current, "component-edges")
    before = _state(current)
    while before[0]:
        current = written(_small_star(_large_star(current)), "component-edges")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        current.select("low", "low").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("high", "low") % 1000003)).first())
