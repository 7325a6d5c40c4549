"""Data quality checks: not null, unique, relationships, accepted values, bounds.

Each check is a small aggregate.  Row-level checks on one table run as one
``agg`` pass with ``count_if`` per rule.  Key checks aggregate the child by
key *before* the anti-join against the parent, so a hot key is collapsed
map-side and the join sees one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for each column, 0 included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("null_rows")) for c in columns])).alias("r")).select("r.*")


def check_unique(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Key values held by several rows (rows with a NULL key column are ignored)."""
    not_null = df
    for c in columns:
        not_null = not_null.where(F.col(c).isNotNull())
    dup = not_null.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1)
    return dup.select(F.lit(table).alias("table_name"),
                      F.lit(",".join(columns)).alias("key_columns"),
                      F.concat_ws("|", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
                      "occurrences")


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """``(test_type, failures)``: NULL keys and distinct keys held by several rows.

    Both come from one count per value, so ``df`` is built once.
    """
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
        F.count_if(F.col("_v").isNotNull() & (F.col("_n") > 1)).alias("unique"))
    return counts.unpivot([], ["not_null", "unique"], "test_type", "failures")


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                        child_name: str, parent_name: str) -> DataFrame:
    """``(child, parent, orphan_rows, orphan_values)``; NULL foreign keys pass."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(pk).alias("_v")).distinct()
    orphans = per_value.join(parents, "_v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_values")).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        "orphan_rows", "orphan_values")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, failures)`` NULL counts of several columns in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c in columns]))
        .alias("r")).select("r.*")


def check_accepted_values(df: DataFrame, column: str, values: list[str],
                          table: str) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")


def check_bounds(df: DataFrame, rules: dict[str, tuple[str, Column]], table: str) -> DataFrame:
    """``rules`` maps a rule name to (column, violation predicate); NULL passes.

    One aggregate pass over ``df`` for all its rules.
    """
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name)
                      for name, (_, pred) in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule_name"), F.lit(table).alias("table_name"),
                 F.lit(col).alias("column_name"), F.col(name).alias("violations"))
        for name, (col, pred) in rules.items()])).alias("r")).select("r.*")


def null_key_audit(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys])
