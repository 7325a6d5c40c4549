"""Type 2 slowly changing dimension.

A dimension row is one version of a natural key: its attributes, the dates
it was valid (``date_debut`` to ``date_fin``, inclusive, open-ended when
NULL), an ``est_courant`` flag, a version number and a surrogate key.

Snapshot rules: identical rows of one snapshot count once; a key on several
differing rows is *rejected* for that snapshot and treated as absent.
Tracked attributes are compared as stored, NULL equal to NULL.  A key with
no version gets version 1; a key whose tracked values differ from its
current version has that version closed the day before the snapshot and
the next version opened; unchanged and absent keys keep their rows.

``scd2_apply`` applies one snapshot to a dimension with one join.
``scd2_history`` computes the same result for a whole series of snapshots
at once: per key, the snapshots are ordered by date and a version opens
wherever the tracked values differ from the previous present snapshot,
which is exactly when the incremental rule would open one.  Its window
partitions hold one row per snapshot of one key, so they stay small.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.calendar import timestamp_ntz
from lakeforge.operators.keys import number_rows

DIM_COLUMNS = ["client_key", "client_id", "nom", "prenom", "email", "ville", "segment",
               "date_debut", "date_fin", "est_courant", "version", "date_chargement"]


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def split_snapshot(snapshot: DataFrame, keys: list[str],
                   date_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: one row per key, and the keys on differing rows.

    With ``date_col`` the rule applies per (key, date), for a series of
    snapshots.  ``rejected`` holds the key columns (and the date).
    """
    group = keys + ([date_col] if date_col else [])
    distinct = snapshot.dropDuplicates()
    # Rows per key, counted with a partial aggregate, then joined back.
    counts = distinct.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    rejected = counts.where(F.col("_rows") > 1).select(*group)
    accepted = distinct.join(counts.where(F.col("_rows") == 1).select(*group), group, "left_semi")
    return accepted, rejected


def scd2_current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("est_courant"))


def scd2_classify(dim: DataFrame, snapshot: DataFrame, keys: list[str],
                  tracked: list[str]) -> DataFrame:
    """``keys`` + ``status``: new, changed, unchanged or rejected."""
    accepted, rejected = split_snapshot(snapshot, keys)
    cur = scd2_current(dim).select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked],
                                   F.lit(True).alias("_matched"))
    joined = accepted.join(cur, keys, "left")
    same = _same([F.col(c) for c in tracked], [F.col(f"_cur_{c}") for c in tracked])
    status = (F.when(F.col("_matched").isNull(), "new").when(same, "unchanged")
              .otherwise("changed"))
    labelled = joined.select(*keys, status.alias("status"))
    return labelled.unionByName(rejected.select(*keys, F.lit("rejected").alias("status")))


def scd2_initial(snapshot: DataFrame, keys: list[str], attributes: list[str], as_of: dt.date,
                 load_ts, key_name: str = "client_key") -> DataFrame:
    """Version 1 of every accepted key, valid from ``as_of``, keys 1..n in key order."""
    accepted, _ = split_snapshot(snapshot, keys)
    opened = accepted.select(*keys, *attributes)
    numbered = number_rows(opened, keys, key_name)
    return numbered.select(
        key_name, *keys, *attributes, F.lit(as_of).alias("date_debut"),
        F.lit(None).cast("date").alias("date_fin"), F.lit(True).alias("est_courant"),
        F.lit(1).alias("version"), timestamp_ntz(load_ts).alias("date_chargement"))


def scd2_apply(dim: DataFrame, snapshot: DataFrame, keys: list[str], attributes: list[str],
               tracked: list[str], as_of: dt.date, load_ts,
               key_name: str = "client_key") -> DataFrame:
    """The dimension after applying one snapshot dated ``as_of``.

    Closed and opened versions are computed together and returned with the
    untouched rows as one new dimension (write it to a new location).  A key
    whose current version starts on or after ``as_of`` stays as it is, so
    applying an older or an already applied snapshot again changes nothing.
    """
    accepted, _ = split_snapshot(snapshot, keys)
    cur = scd2_current(dim).select(*keys, "version", F.col("date_debut").alias("_since"), *[F.col(c).alias(f"_cur_{c}")
                                                        for c in tracked])
    joined = accepted.select(*keys, *attributes).join(cur, keys, "left")
    same = _same([F.col(c) for c in tracked], [F.col(f"_cur_{c}") for c in tracked])
    is_new = F.col("version").isNull()
    later = F.coalesce(F.col("_since") >= F.lit(as_of), F.lit(False))
    opened = joined.where(is_new | (~same & ~later)).select(
        *keys, *attributes,
        F.coalesce(F.col("version") + 1, F.lit(1)).cast("int").alias("version"),
        (~is_new).alias("_closes"))
    changed_keys = opened.where("_closes").select(*keys, F.lit(True).alias("_close"))
    previous_max = dim.select(F.max(key_name)).first()[0] or 0
    opened_rows = number_rows(opened.drop("_closes"), keys, key_name,
                              start=previous_max + 1).select(
        key_name, *keys, *attributes, F.lit(as_of).alias("date_debut"),
        F.lit(None).cast("date").alias("date_fin"), F.lit(True).alias("est_courant"),
        "version", timestamp_ntz(load_ts).alias("date_chargement"))
    marked = dim.join(changed_keys, keys, "left")
    closing = F.coalesce(F.col("_close"), F.lit(False)) & F.col("est_courant")
    kept = marked.select(
        key_name, *keys, *attributes, "date_debut",
        F.when(closing, F.date_sub(F.lit(as_of), 1)).otherwise(F.col("date_fin")).alias("date_fin"),
        F.when(closing, F.lit(False)).otherwise(F.col("est_courant")).alias("est_courant"),
        "version", "date_chargement")
    return kept.unionByName(opened_rows.select(*kept.columns))


def scd2_history(snapshots: DataFrame, keys: list[str], attributes: list[str],
                 tracked: list[str], date_col: str, load_ts,
                 key_name: str = "client_key") -> tuple[DataFrame, DataFrame]:
    """``(dimension, rejects)`` after applying every snapshot in date order."""
    accepted, rejected = split_snapshot(snapshots, keys, date_col)
    present = accepted.select(*keys, date_col, *attributes)
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.row_number().over(w) == 1
    opens = present.withColumn("_opens", first | ~_same([F.col(c) for c in tracked], prev))
    opened = opens.where("_opens").drop("_opens")
    wv = Window.partitionBy(*keys).orderBy(date_col)
    versions = (opened
                .withColumn("version", F.row_number().over(wv).cast("int"))
                .withColumn("_next", F.lead(date_col).over(wv)))
    numbered = number_rows(versions, [date_col, *keys], key_name)
    dim = numbered.select(
        key_name, *keys, *attributes, F.col(date_col).alias("date_debut"),
        F.date_sub(F.col("_next"), 1).alias("date_fin"),
        F.col("_next").isNull().alias("est_courant"), "version",
        timestamp_ntz(load_ts).alias("date_chargement"))
    return dim, rejected


def scd2_load_stats(classified: DataFrame) -> DataFrame:
    s = F.col("status")
    return classified.agg(
        F.count_if(s == "new").alias("new_count"),
        F.count_if(s == "changed").alias("changed_count"),
        F.count_if(s == "unchanged").alias("unchanged_count"),
        F.count_if(s == "rejected").alias("rejected_count"),
        F.count(F.lit(1)).alias("total"))
