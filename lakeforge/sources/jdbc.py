"""Database tables over JDBC: split parallel reads and truncate-and-load writes.

A whole-table read is split on a numeric key: the key's bounds are read
first (one small query at the source), then Spark issues
``num_partitions`` range queries in parallel.  Rows outside the bounds
still land in the first or last partition, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_query_scan(spark: SparkSession, url: str, sql: str,
                    properties: dict | None = None) -> DataFrame:
    """The result of ``sql`` run at the source (joins pushed to the database)."""
    return (spark.read.format("jdbc").option("url", url).option("query", sql)
            .options(**(properties or {})).load())


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel ranges of ``split_column``."""
    props = dict(properties or {})
    if not split_column:
        return spark.read.jdbc(url, table, properties=props)
    # The bounds are an aggregate pushed to the database (one row comes back).
    whole = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
             .option("pushDownAggregate", "true").options(**props).load())
    bounds = whole.agg(F.min(split_column), F.max(split_column)).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo,
                           upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                           properties=props)


def jdbc_truncate_load(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                       properties: dict | None = None) -> None:
    """Empty ``table`` (keeping its definition) and insert ``df`` in batches."""
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**(properties or {})).save())


def table_append(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                 properties: dict | None = None) -> None:
    """Append a batch of rows to a database table."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {})).save())
