"""Date-partitioned staging tables: replace one partition, keep the others.

A dynamic partition overwrite with no rows would leave the old partition
in place, so a reload writes straight into the named partition folder:
an empty day file empties that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_path(target: str, column: str, value) -> str:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{target.rstrip('/')}/{column}={text}"


def partition_reload(day_rows: DataFrame, target: str, column: str, day: dt.date) -> None:
    """Replace every row of ``column = day`` in ``target`` with ``day_rows``."""
    day_rows.drop(column).write.mode("overwrite").parquet(partition_path(target, column, day))


def partition_count(spark: SparkSession, target: str, column: str, day: dt.date) -> DataFrame:
    """``(column, row_count)`` of one partition (pruned to that folder on read)."""
    rows = spark.read.parquet(target).where(F.col(column) == F.lit(day))
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(day).alias(column), "row_count")


def write_partitioned(df: DataFrame, target: str, column: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite).

    Rows are gathered by partition first, so a partition gets few files of a good size.
    """
    (df.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(target))
