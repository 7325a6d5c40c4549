"""Landing files of the media warehouse: dated CSV snapshots in and out.

``export_snapshot`` writes each table under ``<root>/<table>/<yyyy-MM-dd>/``;
``load_snapshot`` loads a day's files by column position into typed staging
tables and sets bad lines aside; ``load_landing_day`` replaces one day of the
staging tables with the landing files named for it; ``landing_completeness``
reports which expected tables have files for a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import path_exists, run_dir
from lakeforge.sources.csv_io import (csv_dated_export, csv_scan, csv_tolerant_store,
                                      matching_files, snapshot_path)
from lakeforge.sources.partitions import partition_path, partition_reload
from lakeforge.sources.schemas import JSON_COLUMNS, media_schema
from lakeforge.sources.tables import MEDIA_TABLES, read_table

DEFAULT_DAY = dt.date(2024, 7, 1)
LOAD_TS = dt.datetime(2024, 7, 1, 2, 0, 0)
LOAD_DATE = "load_date"
EXPORT_ORDER = ["users", "content", "episodes", "viewing_sessions", "ratings",
                "subscription_events", "search_queries", "episode_viewing"]


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Export every table; returns ``(table_name, day, exported_rows, written)``."""
    results = []
    for name in EXPORT_ORDER:
        if name in tables:
            rows, written = csv_dated_export(tables[name], root, name, day)
            results.append((name, day, rows, written))
    return spark.createDataFrame(results, "table_name string, day date, exported_rows long, "
                                          "written boolean")


def read_snapshot(spark: SparkSession, root: str, table: str,
                  day: dt.date = DEFAULT_DAY) -> DataFrame:
    """A table's exported files read back with its declared schema."""
    return csv_scan(spark, snapshot_path(root, table, day), media_schema(table))


def load_snapshot(spark: SparkSession, root: str, target: str, day: dt.date = DEFAULT_DAY,
                  load_ts=LOAD_TS, tables=MEDIA_TABLES) -> DataFrame:
    """Load a day's files into ``<target>/<table>`` and bad lines into ``<target>/_rejects``.

    Returns ``(table_name, loaded_rows, rejected_rows)``: loaded rows are counted while they
    are written, rejected ones in the written table.
    """
    out = []
    rejects_path = f"{target}/_rejects"
    first = True
    for name in tables:
        path = snapshot_path(root, name, day)
        if not path_exists(spark, path):
            out.append((name, 0))
            continue
        loaded_rows, rejects = csv_tolerant_store(spark, path, media_schema(name), name, load_ts,
                                                  JSON_COLUMNS.get(name, []), f"{target}/{name}")
        rejects.write.mode("overwrite" if first else "append").parquet(rejects_path)
        first = False
        out.append((name, loaded_rows))
    rejected = {} if first else dict(spark.read.parquet(rejects_path).groupBy("table_name").count().collect())
    return spark.createDataFrame([(name, n, rejected.get(name, 0)) for name, n in out],
                                 "table_name string, loaded_rows long, rejected_rows long")


def stage_tables(tables: dict[str, DataFrame], staging: str) -> None:
    """Write staging tables, partitioned by the day that loaded each row."""
    for name, df in tables.items():
        df.withColumn(LOAD_DATE, F.to_date("_loaded_at")).hint("rebalance", F.col(LOAD_DATE)).write.mode(
            "overwrite").partitionBy(LOAD_DATE).parquet(f"{staging}/{name}")


def staged_table(spark: SparkSession, staging: str, table: str) -> DataFrame:
    """A staging table with its ``load_date``; one that was never written is empty."""
    schema = media_schema(table).add(LOAD_DATE, "date")
    path = f"{staging}/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def load_landing_day(spark: SparkSession, root: str, staging: str, day: dt.date = DEFAULT_DAY,
                     pattern: str = "{table}_{day:%Y%m%d}*.csv", tables=MEDIA_TABLES) -> DataFrame:
    """Replace each table's staging rows of ``day`` with those of the day's landing files.

    A table takes only files in ``<root>/<table>/<day>/`` whose names match ``pattern``.
    Without one it stays as it is.  Other load days, and rows without a load time, are never
    touched.  Rows are loaded to a separate folder first, so lines that stop the load
    leave the day in place; loading again gives the same tables.  Rejected lines
    replace those of an earlier load of that day in ``<staging>/rejects``.

    Returns (table_name, load_date, loaded, replaced_rows, loaded_rows, rejected_rows).
    """
    out, work = [], run_dir(spark, "landing-day")
    load_ts = dt.datetime.combine(day, dt.time(2))
    for name in tables:
        files = matching_files(spark, root, name, day, pattern.format(table=name, day=day))
        if not files:
            out.append((name, day, False, 0, 0, 0))
            continue
        loaded_rows, rejects = csv_tolerant_store(spark, files, media_schema(name), name, load_ts,
                                                  JSON_COLUMNS.get(name, []), f"{work}/{name}")
        partition_reload(rejects, f"{staging}/rejects/{name}", LOAD_DATE, day)
        new = spark.read.schema(media_schema(name)).parquet(f"{work}/{name}")
        replaced = staged_table(spark, staging, name).where(F.col(LOAD_DATE) == F.lit(day)).count()
        partition_reload(new, f"{staging}/{name}", LOAD_DATE, day)
        rejected = spark.read.schema(rejects.schema).parquet(partition_path(f"{staging}/rejects/{name}", LOAD_DATE, day)).count()
        out.append((name, day, True, replaced, loaded_rows, rejected))
    return spark.createDataFrame(out, "table_name string, load_date date, loaded boolean, "
                                      "replaced_rows long, loaded_rows long, rejected_rows long")


def landing_completeness(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY,
                         expected=MEDIA_TABLES) -> DataFrame:
    """Per expected table: non-empty data files under ``<table>/<day>/``."""
    folders = [snapshot_path(root, t, day) for t in expected]
    present = [p for p in folders if path_exists(spark, p)]
    wanted = spark.createDataFrame([(t,) for t in expected], "table_name string")
    if present:
        files = (spark.read.format("binaryFile").load(present).select("path", "length"))
        per_table = (files.where(F.col("length") > 0)
                     .select(F.element_at(F.split("path", "/"), -3).alias("table_name"))
                     .groupBy("table_name").agg(F.count(F.lit(1)).alias("file_count")))
    else:
        per_table = spark.createDataFrame([], "table_name string, file_count long")
    return wanted.join(per_table, "table_name", "left").select(
        "table_name", F.lit(day).alias("day"),
        F.coalesce(F.col("file_count"), F.lit(0)).cast("long").alias("file_count"),
        (F.coalesce(F.col("file_count"), F.lit(0)) > 0).alias("complete"))


def dated_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports the eight media tables under a fresh run folder; returns the summary."""
    tables = {t: read_table(spark, root, t) for t in MEDIA_TABLES}
    return export_snapshot(spark, tables, run_dir(spark, "export"), DEFAULT_DAY)
