"""Streaming views of viewing sessions that arrive in load order.

``daily_engagement_stream`` keeps per-day engagement current with two
queries on the same source:

* the distinct (day, user) pairs, deduplicated in the state store and
  appended once each, give daily active users exactly, however late a
  session arrives (no watermark, so nothing is dropped for lateness);
* per-day sums and counts are kept in complete mode and rewritten whole
  after each batch (one row per day).

``dedup_stream`` appends each session id once, the first-loaded copy.  The
earliest copy per id and the time the id was first seen live in the state
store; each batch writes only the ids it saw first, into its own
``batch_id`` partition by overwrite, so a replayed batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.session import path_exists
from lakeforge.streaming import ANY_AGE


def _source(spark: SparkSession, source: str, schema: StructType, fmt: str) -> DataFrame:
    return spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_AGE).load(source)


def daily_engagement_stream(spark: SparkSession, source: str, schema: StructType,
                            out: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process every new source file, updating ``out/viewer_days`` and ``out/day_totals``."""
    stream = _source(spark, source, schema, fmt).withColumn(
        "viewing_date", F.to_date("session_start"))
    pairs = (stream.where(F.col("user_id").isNotNull()).select("viewing_date", "user_id")
             .dropDuplicates(["viewing_date", "user_id"]))
    q1 = (pairs.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/viewer_days")
          .trigger(availableNow=True).start(f"{out}/viewer_days"))
    totals = stream.groupBy("viewing_date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("duration_seconds").cast("long").alias("total_watch_time_seconds"),
        F.sum("completion_rate").alias("completion_sum"),
        F.count("completion_rate").alias("completion_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/day_totals")

    q2 = (totals.writeStream.outputMode("complete").foreachBatch(publish)
          .option("checkpointLocation", f"{checkpoint}/day_totals")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()


def _written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written; nothing yet if no batch had rows."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def daily_engagement_result(spark: SparkSession, out: str) -> DataFrame:
    """The current per-day engagement built by ``daily_engagement_stream``."""
    viewers = _written(spark, f"{out}/viewer_days", "viewing_date date, user_id long").groupBy("viewing_date").agg(
        F.count(F.lit(1)).alias("daily_active_users"))
    totals = _written(spark, f"{out}/day_totals", "viewing_date date, total_sessions long, total_watch_time_seconds long, "
                                                  "completion_sum decimal(15,2), completion_count long")
    mean = F.try_divide(F.col("completion_sum").cast("double"), F.col("completion_count"))
    return totals.join(viewers, "viewing_date", "left").select(
        "viewing_date",
        F.coalesce(F.col("daily_active_users"), F.lit(0)).cast("long").alias("daily_active_users"),
        "total_sessions", "total_watch_time_seconds",
        mean.cast("double").alias("avg_completion_rate"))


def first_copy_order(columns: list[str]) -> list:
    """Earliest load first (a dated row before NULL), then smallest values."""
    rest = [c for c in columns if c not in ("id", "_loaded_at")]
    return [F.col("_loaded_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def _first_copy_key(columns: list[str]) -> F.Column:
    """A struct whose natural order is :func:`first_copy_order` (NULLs last)."""
    rest = ["_loaded_at"] + [c for c in columns if c not in ("id", "_loaded_at")]
    fields = []
    for c in rest:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def dedup_stream(spark: SparkSession, source: str, schema: StructType, target: str,
                 checkpoint: str, fmt: str = "parquet") -> None:
    """Append each new session id once to ``target`` (partitioned by batch id).

    A streaming aggregate per id keeps, in the state store, the earliest copy
    and the first and last batch time the id was seen.  In update mode a
    batch emits every id it touched; only ids first seen in that batch are
    written.  A replayed batch restores the same state version and rewrites
    its own partition.
    """
    columns = [f.name for f in schema.fields]
    # current_timestamp() is the micro-batch's own time in a streaming query.
    stream = _source(spark, source, schema, fmt).withColumn("_batch_time", F.current_timestamp())
    per_id = stream.groupBy("id").agg(
        F.min_by(F.struct(*columns), _first_copy_key(columns)).alias("row"),
        F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("row.*")
        (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    query = (per_id.writeStream.outputMode("update").foreachBatch(append_new)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def dedup_result(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The session rows that ``dedup_stream`` has written."""
    return _written(spark, target, schema).select(*schema.names)
