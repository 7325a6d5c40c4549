"""Medallion layer tables: path-addressed bronze, silver and gold tables.

A layer table lives at ``<root>/<layer>/<name>`` in a configurable format
(Parquet by default).  Writes overwrite in full.  Plain Parquet overwrite is
not atomic, so a job never overwrites the table it is reading: each layer
reads the previous layer's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def layer_write(df: DataFrame, root: str, layer: str, name: str,
                fmt: str = "parquet") -> str:
    path = layer_path(root, layer, name)
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def layer_scan(spark: SparkSession, root: str, layer: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(layer_path(root, layer, name))


def materialize(df: DataFrame, namespace: str, name: str, kind: str = "table",
                location: str | None = None, database_location: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view or as a table in a catalog database.

    ``kind='view'`` registers ``<namespace>_<name>`` as a temporary view (a
    lazy model).  ``kind='table'`` creates the database when missing and
    rebuilds the table in full; with ``location`` the table's files go there, and
    ``database_location`` places a newly created database.
    Returns the published DataFrame.
    """
    spark = df.sparkSession
    if kind == "view":
        view = f"{namespace}_{name}"
        df.createOrReplaceTempView(view)
        return spark.table(view)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(f"{namespace}.{name}")
    return spark.table(f"{namespace}.{name}")
