"""What viewers search for, and whether it leads to something they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table


def search_effectiveness(queries: DataFrame, sessions: DataFrame, days: int = 7) -> DataFrame:
    """Searches per term: how many were empty, clicked, and followed by watching the clicked title.

    Terms ignore case and surrounding white space.  A search is watched if its user starts
    the clicked title within ``days`` days.  Searches and sessions of one user and title are
    put in one order of time, so each search meets only the next session.  Copies of a
    search count once; anonymous and undated searches are never watched.
    """
    term = F.trim(F.regexp_replace(F.lower("query_text"), r"[ \t\r\n]+", " "))
    searches = queries.dropDuplicates(["id"]).withColumn("term", term)
    totals = searches.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers"),
        F.count_if(F.col("results_count") == 0).alias("empty_searches"),
        F.count("clicked_content_id").alias("clicked_searches"))
    clicks = searches.where("user_id is not null and search_date is not null and clicked_content_id is not null").select(
        "user_id", F.col("clicked_content_id").alias("content_id"), F.col("search_date").alias("at"), "term",
        F.lit(True).alias("search"))
    views = sessions.where("duration_seconds > 0 and session_start is not null").select(
        "user_id", "content_id", F.col("session_start").alias("at"), F.lit(None).cast("string").alias("term"),
        F.lit(False).alias("search"))
    backwards = Window.partitionBy("user_id", "content_id").orderBy(F.col("at").desc(), "search").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(~F.col("search"), F.col("at"))).over(backwards)
    watched = clicks.unionByName(views).withColumn("following", following).where(
        F.col("search") & (F.col("following") < F.col("at") + F.make_dt_interval(F.lit(days)))).groupBy("term").agg(
        F.count(F.lit(1)).alias("watched_searches"))
    return totals.join(watched, "term", "left").fillna(0, ["watched_searches"])


def search_effectiveness_job(spark, root):
    return search_effectiveness(read_table(spark, root, "search_queries"), read_table(spark, root, "viewing_sessions"))
