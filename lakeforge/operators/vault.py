"""Data Vault loaders: hubs, links and satellites, append-only.

Each loader takes the table as loaded so far and one batch, and returns
only the rows to *append*; nothing already loaded is rewritten.

* A hub holds one row per business key: the MD5 of the key's text, the key,
  the load date of the first batch holding it and the record source.
* A link holds one row per relationship, keyed by the hash of its parts.
* A satellite holds versions of a parent's attributes: a batch adds a row
  for a parent when the parent has none yet, or when its ``hash_diff``
  differs from the parent's row as of the batch's load date.  Comparing
  "as of the load date" (not with the newest row) makes replaying any
  loaded batch add nothing.  ``load_end_date`` is derived on read as the
  next row's load date, so stored rows never change.

``*_series`` functions compute the same tables for a whole ordered series
of batches in one pass, for backfills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.hashing import md5_key, md5_values

RECORD_SOURCE = "OLTP"


def hub_rows(hub: DataFrame | None, batch: DataFrame, key: str, hash_name: str,
             load_date: Column, record_source: str = RECORD_SOURCE) -> DataFrame:
    """New hub rows: distinct keys of ``batch`` not yet in ``hub``."""
    keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
    if hub is not None:
        keys = keys.join(hub.select(key), key, "left_anti")
    return keys.select(md5_key(F.col(key)).alias(hash_name), key,
                       load_date.cast("timestamp_ntz").alias("load_date"),
                       F.lit(record_source).alias("record_source"))


def hub_series(batches: DataFrame, key: str, hash_name: str, date_col: str,
               record_source: str = RECORD_SOURCE) -> DataFrame:
    """The hub after every batch: each key dated by its first batch."""
    first = batches.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(date_col).alias("_first"))
    return first.select(md5_key(F.col(key)).alias(hash_name), key,
                        F.col("_first").cast("timestamp_ntz").alias("load_date"),
                        F.lit(record_source).alias("record_source"))


def link_rows(link: DataFrame | None, batch: DataFrame, id_col: str, parts: list[str],
              hash_name: str, part_hashes: dict[str, str], load_date: Column,
              record_source: str = RECORD_SOURCE) -> DataFrame:
    """New link rows: one per distinct ``id_col``, keyed by the hash of ``parts``."""
    one = batch.select(*dict.fromkeys([id_col, *parts])).dropDuplicates([id_col])
    rows = one.select(md5_values(*[F.col(p) for p in parts]).alias(hash_name),
                      *[md5_key(F.col(c)).alias(h) for c, h in part_hashes.items()],
                      id_col, load_date.cast("timestamp_ntz").alias("load_date"),
                      F.lit(record_source).alias("record_source"))
    if link is not None:
        rows = rows.join(link.select(hash_name), hash_name, "left_anti")
    return rows


def satellite_rows(sat: DataFrame | None, batch: DataFrame, parent_hash: Column,
                   hash_name: str, attributes: list[str], diff_values: list[Column],
                   load_date: Column, record_source: str = RECORD_SOURCE) -> DataFrame:
    """New satellite rows for one batch (one row per parent in ``batch``)."""
    rows = batch.select(parent_hash.alias(hash_name),
                        load_date.cast("timestamp_ntz").alias("load_date"),
                        *attributes,
                        F.lit(None).cast("timestamp_ntz").alias("load_end_date"),
                        F.lit(record_source).alias("record_source"),
                        md5_values(*diff_values).alias("hash_diff"))
    if sat is None:
        return rows
    prior = sat.select(hash_name, F.col("load_date").alias("_ld"),
                       F.col("hash_diff").alias("_hd"))
    cand = rows.join(prior, hash_name, "left").where(
        F.col("_ld").isNull() | (F.col("_ld") <= F.col("load_date")))
    w = Window.partitionBy(hash_name).orderBy(F.col("_ld").desc_nulls_last())
    latest = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    add = latest.where(F.col("_ld").isNull() | (F.col("_hd") != F.col("hash_diff")))
    new_keys = add.select(hash_name, "load_date")
    return rows.join(new_keys, [hash_name, "load_date"], "left_semi")


def satellite_series(batches: DataFrame, parent_hash: Column, hash_name: str,
                     attributes: list[str], diff_values: list[Column], date_col: str,
                     record_source: str = RECORD_SOURCE) -> DataFrame:
    """The satellite after every batch: a row wherever the hash changes."""
    rows = batches.select(parent_hash.alias(hash_name),
                          F.col(date_col).cast("timestamp_ntz").alias("load_date"),
                          *attributes, md5_values(*diff_values).alias("hash_diff"))
    w = Window.partitionBy(hash_name).orderBy("load_date")
    changed = rows.withColumn("_prev", F.lag("hash_diff").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
    return with_end_dates(changed.select(hash_name, "load_date", *attributes,
                                         F.lit(None).cast("timestamp_ntz").alias("load_end_date"),
                                         F.lit(record_source).alias("record_source"),
                                         "hash_diff"), hash_name)


def with_end_dates(sat: DataFrame, hash_name: str) -> DataFrame:
    """Fill ``load_end_date`` with the load date of the parent's next row."""
    w = Window.partitionBy(hash_name).orderBy("load_date")
    return sat.withColumn("load_end_date", F.lead("load_date").over(w).cast("timestamp_ntz"))
