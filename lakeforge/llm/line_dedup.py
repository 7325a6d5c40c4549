"""Removal of boilerplate lines, judged by how common a line is within its site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import Workspace


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, ratio: float, min_pages: int, work: Workspace) -> DataFrame:
    """(site, lines): hashes of the lines on more than ``ratio`` of a site's pages.

    A site has at most (mean distinct lines of its pages / ratio) such lines.
    """
    pages = docs.groupBy(F.col(site).alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    lines = docs.select(F.col(site).alias("site"), F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))).alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= min_pages)
    common = counts.join(pages.withColumnRenamed("site", "other"), F.col("site").eqNullSafe(F.col("other")))
    return work.store(common.where(F.col("holding") > F.col("pages") * ratio).groupBy("site").agg(
        F.collect_list("line").alias("lines")), "boilerplate")


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text``.

    A line is boilerplate when it stands on more than ``ratio`` of its site's pages and on
    at least ``min_pages``; spaces around it don't count, and a page counts once however
    often it repeats the line.  Blank lines stay.  A page that holds nothing but such lines
    is a copy of other pages rather than their frame, and stays as it is.  NULL sites form
    one site; NULL texts stay NULL.  Every row and all other columns stay.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    known = boilerplate_lines(docs, site, ratio, min_pages, work).withColumnRenamed("site", "known_site")
    kept = F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("lines", _line_key(x)) | (F.trim(x) == ""))
    # The row travels as one column, so its own names can't clash with those added here.
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(
        known, F.col("row").getField(site).eqNullSafe(F.col("known_site")), "left").withColumn(
        "rest", F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n")))
    text = F.when(F.trim(F.translate("rest", "\n", "")) != "", F.col("rest")).otherwise(F.col("row.text"))
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
