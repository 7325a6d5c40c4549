"""Schema conforming and the source database's delete rules as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType | str,
                   renames: dict[str, str] | None = None,
                   defaults: dict[str, object] | None = None) -> DataFrame:
    """Select, rename, order and cast columns to ``schema``.

    ``renames`` maps source names to target names.  A default fills a target
    column that is *missing* from the input; an explicit NULL in a present
    column stays NULL.  A missing column without a default is an error.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    renames = renames or {}
    defaults = defaults or {}
    source_of = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in target.fields:
        if field.name in source_of:
            cols.append(F.col(source_of[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name} is missing and has no default")
    return df.select(*cols)


def purge_invalid_rows(df: DataFrame, predicate: Column, day_column: str | None = None,
                       day=None) -> DataFrame:
    """Drop rows matching ``predicate`` (restricted to ``day`` when given).

    A NULL predicate keeps the row, as a SQL ``DELETE ... WHERE`` would.
    """
    hit = F.coalesce(predicate, F.lit(False))
    if day_column is not None:
        hit = hit & F.coalesce(F.to_date(F.col(day_column)) == F.lit(day), F.lit(False))
    return df.where(~hit)


def delete_cascade(child: DataFrame, deleted_keys: DataFrame, fk: str,
                   key: str | None = None) -> DataFrame:
    """Children whose ``fk`` is not among the deleted parent keys.

    Rows with a NULL key stay; they skip the join, where they would all meet in one task.
    """
    key = key or deleted_keys.columns[0]
    gone = deleted_keys.select(F.col(key).alias("_deleted_key")).distinct()
    keyed = child.where(F.col(fk).isNotNull())
    return keyed.join(gone, F.col(fk) == F.col("_deleted_key"), "left_anti").unionByName(
        child.where(F.col(fk).isNull()))


def delete_set_null(child: DataFrame, deleted_keys: DataFrame, fk: str,
                    key: str | None = None) -> DataFrame:
    """Every child row, with ``fk`` cleared where it names a deleted parent.

    Rows without a key skip the join, where they would all meet in one task.
    """
    key = key or deleted_keys.columns[0]
    gone = deleted_keys.select(F.col(key).alias("_deleted_key")).distinct()
    marked = child.where(F.col(fk).isNotNull()).join(gone, F.col(fk) == F.col("_deleted_key"), "left")
    fk_type = child.schema[fk].dataType
    return marked.select(*[
        F.when(F.col("_deleted_key").isNotNull(), F.lit(None).cast(fk_type))
        .otherwise(F.col(fk)).alias(fk) if c == fk else F.col(c) for c in child.columns]).unionByName(
        child.where(F.col(fk).isNull()))


def removed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys present before and absent after (the next level of a cascade)."""
    return (before.select(F.col(key).alias("_k")).distinct()
            .join(after.select(F.col(key).alias("_k")), "_k", "left_anti")
            .withColumnRenamed("_k", key))
