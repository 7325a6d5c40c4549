"""Intermediate tables of corpus jobs, written to the cluster's shared folder.

A stored table is read back from files, so a lost executor costs only the tasks
that ran on it, and a join of two stored tables shuffles both sides directly, which
lets adaptive execution split the partition of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import run_dir


class Workspace:
    """A new folder for the stored tables of one run of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = run_dir(spark, purpose)
        self._count = 0

    def store(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` once and return the written rows."""
        self._count += 1
        path = f"{self.path}/{self._count:03d}_{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
