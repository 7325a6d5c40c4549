"""Source-database extracts into bronze and a star load into a warehouse database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.combine import labelled_counts
from lakeforge.plans.medallion.layers import bronze_ingest
from lakeforge.sources.jdbc import jdbc_scan, jdbc_truncate_load
from lakeforge.sources.layers import layer_scan, layer_write

LOAD_TS = dt.datetime(2024, 7, 1, 2, 0, 0)


def database_table_extract(spark: SparkSession, url: str, tables: dict[str, str],
                           out_root: str, num_partitions: int = 8,
                           properties: dict | None = None, load_ts=LOAD_TS) -> DataFrame:
    """Copy whole tables into bronze with lineage; ``tables`` maps table to split key.

    Returns ``(table_name, row_count)`` of the written bronze tables.
    """
    for table, key in tables.items():
        df = jdbc_scan(spark, url, table, key, num_partitions, properties)
        df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
        layer_write(bronze_ingest(df, "database", table), out_root, "bronze", table)
    return labelled_counts({t: layer_scan(spark, out_root, "bronze", t) for t in tables})


def warehouse_truncate_load(spark: SparkSession, results: dict[str, DataFrame], url: str,
                            properties: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Empty each warehouse table and insert its computed rows in batches.

    Returns ``(table_name, row_count)`` read back from the database.
    """
    for table, df in results.items():
        jdbc_truncate_load(df, url, table, batch_size, properties)
    return labelled_counts({t: spark.read.jdbc(url, t, properties=dict(properties or {}))
                            for t in results})
