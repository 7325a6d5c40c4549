"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition first reduces its documents to a run: one row per distinct text
digest with the id that stays and the number of copies.  Runs are then merged in
rounds, ``FAN_IN`` neighbouring runs into one, until one run spread over all tasks is
left.  A merge sorts the rows of its runs by digest and id, so equal digests, verified by
their length, stand next to each other; the first row of each stays and takes over the
counts of the others.  A digest that fills a third of the corpus enters each round as
one row per run, so no task sees more than ``FAN_IN`` of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import Workspace

FAN_IN = 8


def _sorted_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One row per partition and digest: (run, digest, n_bytes, keep_id, group_size)."""
    best = F.max if keep == "largest" else F.min
    return digests.groupBy("run", "digest", "n_bytes").agg(
        best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _merge(runs: DataFrame, keep: str) -> DataFrame:
    """Rows of the same ``run`` merged in digest order, one left of each digest."""
    first = F.col("keep_id").desc_nulls_last() if keep == "largest" else F.col("keep_id").asc_nulls_last()
    equal = Window.partitionBy("run", "digest", "n_bytes").orderBy(first)
    every = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return runs.withColumns({"_place": F.row_number().over(equal), "group_size": F.sum("group_size").over(every)}).where(
        "_place = 1").drop("_place")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row for each row of ``docs``.

    Texts are equal when their UTF-8 bytes have the same SHA-256 and the same length;
    NULL counts as the empty text.  ``keep`` says whether the "smallest" or the
    "largest" doc_id of equal texts stays.  NULL ids never win over others, and rows
    that repeat the staying id are all marked kept.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    work = Workspace(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = work.store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"), F.spark_partition_id().alias("run")), "digests")
    last = digests.agg(F.max("run")).first()[0] or 0
    runs = _sorted_runs(digests, keep)
    while last:
        last //= FAN_IN
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / FAN_IN)), keep)
    kept = work.store(runs.select("digest", "n_bytes", "keep_id", "group_size"), "kept")
    return digests.join(kept, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
