"""Keeping one row per key.

``latest_per_key`` filters ``row_number() == 1`` over a key window.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key and a hot key does not pile up in one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a list of sort orders)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def tie_break(columns: list[str]) -> list[Column]:
    """Ascending, NULL-last order over columns: the deterministic last resort."""
    return [F.col(c).asc_nulls_last() for c in columns]


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key; without an order the smallest row by all columns wins."""
    if order is None:
        order = tie_break([c for c in df.columns if c not in keys])
    return latest_per_key(df, keys, order)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows identical in every column kept once (hash aggregate, map-side combine)."""
    return df.dropDuplicates()
