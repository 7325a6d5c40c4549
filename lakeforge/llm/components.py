"""Connected components of a graph given as an edge table.

Each pass replaces edges by edges to smaller neighbours, first looking at a node's
larger neighbours and then at its smaller ones, until every component is a star
around its smallest node.  The number of passes grows with the logarithm of the
longest chain.  All passes are joins and aggregates on stored edge tables; no list of
neighbours is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import Workspace


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) of every node on an edge; component is its smallest node.

    ``edges`` holds two long columns.  NULL ends and self-loops are ignored, repeated
    edges are harmless, and no edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = work.store(edges.where(a != b)
                       .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = work.store(both.where("v > u").join(_least_neighbour(both), "u").where("v != m")
                            .select(F.col("v").alias("u"), F.col("m").alias("v")), "larger")
        least = _least_neighbour(larger)
        smaller = (larger.join(least, "u").where("v != m")
                   .select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(least.select("u", F.col("m").alias("v"))))
        edges = work.store(smaller.distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
