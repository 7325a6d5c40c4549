"""Reading the warehouse's source tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = ["customer_extracts", "products", "shop_orders", "order_lines"]
MEDIA_TABLES = ["users", "content", "episodes", "viewing_sessions", "ratings",
                "subscription_events", "search_queries", "episode_viewing"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
