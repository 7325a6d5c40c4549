"""Incremental ingest of landing CSV files into a staging table.

The file source records every file it has read in the checkpoint, so each
new file is loaded exactly once across stops and restarts, and a file that
is touched again is not reloaded.  The Parquet sink commits each batch with
its own log, so a batch replayed after a failure is not appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeforge.session import path_exists
from lakeforge.sources.csv_io import READ_OPTIONS, text_schema, typed_columns
from lakeforge.streaming import ANY_AGE


def incremental_file_ingest(spark: SparkSession, landing_glob: str, target: str,
                            schema: StructType, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Load every CSV file under ``landing_glob`` not loaded yet, then stop."""
    reader = spark.readStream.format("csv").schema(text_schema(schema)).options(
        **READ_OPTIONS, maxFileAge=ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_glob)
    stream = raw.select(*typed_columns(raw, schema))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(target))
    query.awaitTermination()


def ingested_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The staging rows loaded so far; none before the first file."""
    return spark.read.schema(schema).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], schema)
