"""Headed CSV snapshots: dated export, typed read and tolerant positional load.

Format, both ways: a header line; fields holding the delimiter, a quote or
a line break are quoted with inner quotes doubled; NULL is an empty
unquoted field and an empty string is ``""``; arrays are JSON arrays;
timestamps are ``yyyy-MM-dd HH:mm:ss.SSSSSS``.  Quoted line breaks need
``multiLine`` on read, which keeps a file in one task, so exports are
written as several part files.
"""

from __future__ import annotations

import datetime as dt
import re
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lakeforge.session import files_below, path_exists

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"
# A quoted empty field reads as this marker, so it stays apart from NULL (an
# unquoted empty field); the conversion turns it back into "".
EMPTY_MARK = "\u0001"
WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                 "emptyValue": '""', "timestampNTZFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "nullValue": "", "emptyValue": EMPTY_MARK, "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def snapshot_path(root: str, table: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/{day.isoformat()}"


def for_csv(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; everything else is written as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_dated_export(df: DataFrame, root: str, table: str, day: dt.date,
                     files: int | None = None) -> tuple[int, bool]:
    """Write ``df`` under ``root/table/day/``; returns (rows written, written).

    An empty table writes no folder, but replaces rows exported earlier that day.  The row
    count is observed during the write itself, so the data is scanned once.
    """
    if df.isEmpty():
        if path_exists(df.sparkSession, snapshot_path(root, table, day)):
            for_csv(df).write.mode("overwrite").csv(snapshot_path(root, table, day))
        return 0, False
    obs = Observation(f"export_{table}")
    out = for_csv(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(snapshot_path(root, table, day))
    return int(obs.get["rows"]), True


def text_schema(schema: StructType, corrupt: bool = False) -> StructType:
    """The same columns, all as text (plus the corrupt-record column if asked)."""
    fields = [StructField(f.name, StringType(), True) for f in schema.fields]
    if corrupt:
        fields.append(StructField(CORRUPT, StringType(), True))
    return StructType(fields)


def read_csv_text(spark: SparkSession, path: str | list[str], schema: StructType,
                  corrupt: bool = False) -> DataFrame:
    """Fields as text, bound by position (the header is skipped)."""
    reader = spark.read.schema(text_schema(schema, corrupt)).options(**READ_OPTIONS)
    if corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.csv(path)


def convert(text: Column, data_type) -> Column:
    """Text to a declared type; NULL when it does not convert.

    Integers accept an integral decimal such as ``12.0`` but not ``12.5``.
    Arrays parse from JSON, single quotes allowed.
    """
    text = F.when(text == EMPTY_MARK, F.lit("")).otherwise(text)
    if isinstance(data_type, (IntegerType, LongType)):
        whole = F.when(F.trim(text).rlike(r"^[+-]?\d+(\.0*)?$"), text.try_cast("decimal(38,0)"))
        return whole.try_cast(data_type.simpleString())
    if isinstance(data_type, ArrayType):
        return F.from_json(text, data_type, {"allowSingleQuotes": "true"})
    form = None  # casts alone would drop trailing text and round decimals
    if isinstance(data_type, DecimalType):
        form = rf"^[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?$"
    elif isinstance(data_type, DateType):
        form = r"^\d{4}-\d{2}-\d{2}$"
    elif isinstance(data_type, TimestampNTZType):
        form = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
    if form:
        return F.when(F.trim(text).rlike(form), text.try_cast(data_type.simpleString()))
    if isinstance(data_type, BooleanType):
        return text.try_cast("boolean")
    return text


def typed_columns(raw: DataFrame, schema: StructType) -> list[Column]:
    return [convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read headed CSV into the declared types (arrays from JSON text)."""
    raw = read_csv_text(spark, path, schema)
    return raw.select(*typed_columns(raw, schema))


def _unconverted(schema: StructType) -> Column:
    """Whether a non-empty field doesn't convert to its declared type."""
    bad = F.lit(False)
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):
            text = F.col(f.name)
            bad = bad | (text.isNotNull() & ~text.isin("", EMPTY_MARK) & convert(text, f.dataType).isNull())
    return bad


def _lines_as_read(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Fields as text, with each line's own text in the corrupt-record column.

    The reader keeps the text of lines that have too few fields, so one field more than
    the files hold is asked for.
    """
    return read_csv_text(spark, path, StructType([*schema.fields, StructField("_more", StringType())]), corrupt=True)


def csv_tolerant_load(spark: SparkSession, path: str | list[str], schema: StructType, table: str, load_ts,
                      json_columns: list[str] = (), lines: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejects)`` of a positional load.

    A line with the wrong number of fields, or a non-empty field that does
    not convert to its type, goes to ``rejects`` (table_name, file, raw_line)
    with its text as it stands in the file; other lines load with ``_loaded_at`` set to
    ``load_ts``.  JSON text columns keep valid JSON and turn other text into NULL.

    ``lines`` learns from a run of ``loaded`` how many lines load (``loaded``) and which files
    hold others (``rejecting``).
    """
    raw = read_csv_text(spark, path, schema, corrupt=True)
    good = F.col(CORRUPT).isNull() & ~_unconverted(schema)
    loaded = raw
    if lines is not None:
        loaded = raw.withColumns({"_good": good, "_file": F.col("_metadata.file_path")}).observe(
            lines, F.count_if("_good").alias("loaded"), F.collect_set(F.when(~F.col("_good"), F.col("_file"))).alias("rejecting"))
        good = F.col("_good")
    loaded = loaded.where(good).select(*typed_columns(raw, schema))
    for c in json_columns:
        loaded = loaded.withColumn(c, F.when(F.try_parse_json(F.col(c)).isNotNull(), F.col(c)))
    ts = load_ts.isoformat(sep=" ") if hasattr(load_ts, "isoformat") else str(load_ts)
    loaded = loaded.withColumn("_loaded_at", F.lit(ts).cast("timestamp_ntz"))
    # Spark refuses queries that read nothing but the corrupt-record column.
    line = F.coalesce(F.col(CORRUPT), F.col(schema.names[0]))
    columns = [F.lit(table).alias("table_name"), F.col("_metadata.file_path").alias("file"), line.alias("raw_line")]
    miscounted = raw.where(F.col(CORRUPT).isNotNull() & line.isNotNull()).select(*columns)
    fields = F.from_csv(CORRUPT, text_schema(schema, corrupt=True).toDDL(), {**READ_OPTIONS, "columnNameOfCorruptRecord": CORRUPT})
    mistyped = _lines_as_read(spark, path, schema).where(_unconverted(schema)).where(
        fields.getField(CORRUPT).isNull()).select(*columns)
    return loaded, miscounted.unionByName(mistyped)


def csv_tolerant_store(spark: SparkSession, path: str | list[str], schema: StructType, table: str, load_ts,
                       json_columns: list[str], target: str) -> tuple[int, DataFrame]:
    """Write the loaded rows of a positional load to ``target``; returns their number and the rejects.

    Only files that were seen to hold rejected lines are read again for their text.
    """
    lines = Observation()
    loaded, rejects = csv_tolerant_load(spark, path, schema, table, load_ts, json_columns, lines)
    loaded.write.mode("overwrite").parquet(target)
    seen = lines.get
    return seen["loaded"], rejects.where(F.col("file").isin(seen["rejecting"]))


def matching_files(spark: SparkSession, root: str, table: str, day: dt.date, pattern: str) -> list[str]:
    """The files of a table's folder for ``day`` whose path below it matches ``pattern``.

    The pattern has ``*``, ``?`` and ``[...]``; case matters.  Only names are looked at.
    """
    folder = snapshot_path(root, table, day)
    literal = re.compile(r"([\\{}\[\]*?])")  # characters that Spark would expand in a path
    return [f"{folder}/{literal.sub(r'\\\1', name)}" for name in files_below(spark, folder) if fnmatchcase(name, pattern)]


def csv_pattern_load(spark: SparkSession, root: str, table: str, day: dt.date,
                     pattern: str, schema: StructType) -> DataFrame:
    """That day's rows from the files whose names match ``pattern``; others are not opened."""
    files = matching_files(spark, root, table, day, pattern)
    return csv_scan(spark, files, schema) if files else spark.createDataFrame([], schema)
