"""Tables stored in buckets by key, of which a load rewrites only those that it changes.

All rows of a key lie in one bucket, a folder of Parquet files.  New buckets are written
beside the old ones and replace them when the whole job has finished.  The number of
buckets belongs to the table: choose it so that a bucket holds about a gigabyte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.session import path_exists
from lakeforge.sources.partitions import write_partitioned

BUCKET = "bucket"
BUCKETS = 16


def bucket_of(keys: list[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucketed_table(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """The stored rows with their ``bucket``; a table never written is empty."""
    fields = StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    full = StructType([*fields]).add(BUCKET, "integer")
    return spark.read.schema(full).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], full)


def changed_buckets(rows: DataFrame, keys: list[str], buckets: int = BUCKETS) -> list[int]:
    """Buckets that hold the keys of ``rows``."""
    return [r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()]


def replace_buckets(rows: DataFrame, target: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Replace the buckets of ``rows``, which may be read from the same table."""
    write_partitioned(rows.withColumn(BUCKET, bucket_of(keys, buckets)), target, BUCKET)
