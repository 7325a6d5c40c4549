"""Positions of rows within groups of any size.

A window over a whole group runs in one task.  Here every group is cut into blocks by
a hash of the order column; blocks are numbered on their own and a table of block
sizes supplies how many rows of the group come before each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import Workspace

BLOCK_ROWS = 20_000


def number_within(rows: DataFrame, keys: list[str], order: list[Column], name: str,
                  work: Workspace, total: int) -> DataFrame:
    """Add the 0-based gapless position ``name`` of each row within its ``keys``.

    Rows follow ``xxhash64(*order)`` modulo the number of blocks, then ``order``, so the
    same rows get the same positions in every run.  ``total`` is the row count of
    ``rows``, a stored table; it sets the number of blocks.
    """
    blocks = total // BLOCK_ROWS + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = work.store(sizes.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_block").alias("_b"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")), "offsets")
    here = Window.partitionBy(*keys, "_block").orderBy(*order)
    match = F.col("_block") == F.col("_b")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    placed = rows.withColumn("_position", F.row_number().over(here) - 1).join(offsets, match)
    return placed.withColumn(name, F.col("_before") + F.col("_position")).drop(
        "_block", "_b", "_before", "_position", *[f"_k{i}" for i in range(len(keys))])
