"""Deleting titles from the media tables, with every row that depends on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.quality import union_all
from lakeforge.operators.relations import delete_cascade, delete_set_null, removed_keys
from lakeforge.session import run_dir
from lakeforge.sources.tables import read_table

TABLES = ["content", "viewing_sessions", "ratings", "episodes", "episode_viewing", "search_queries"]


def unavailable_titles(content: DataFrame) -> DataFrame:
    """Ids of titles that no country offers any more."""
    return content.where(F.coalesce(F.size("available_countries"), F.lit(0)) <= 0).select("id")


def content_delete_cascade(tables: dict[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """Tables after deleting the titles in ``deleted``, a DataFrame of content ids.

    Sessions, ratings and episodes of a title go with it, then the views of those episodes
    and sessions, unless a remaining session still has that id.  Search queries stay, but
    lose a click on a deleted title.  Ids that ``content`` does not hold delete nothing.
    """
    gone = held_titles(tables["content"], deleted)
    sessions = delete_cascade(tables["viewing_sessions"], gone, "content_id")
    episodes = delete_cascade(tables["episodes"], gone, "tv_show_id")
    views = delete_cascade(tables["episode_viewing"], removed_keys(tables["episodes"], episodes, "id"), "episode_id")
    views = delete_cascade(views, removed_keys(tables["viewing_sessions"], sessions, "id"), "viewing_session_id")
    return {"content": delete_cascade(tables["content"], gone, "id"), "viewing_sessions": sessions,
            "ratings": delete_cascade(tables["ratings"], gone, "content_id"), "episodes": episodes,
            "episode_viewing": views,
            "search_queries": delete_set_null(tables["search_queries"], gone, "clicked_content_id")}


def held_titles(content: DataFrame, deleted: DataFrame) -> DataFrame:
    ids = deleted.select(F.col(deleted.columns[0]).alias("id"))
    return content.select("id").join(ids, "id", "left_semi")


def _sizes(tables: dict[str, DataFrame], when: str) -> DataFrame:
    """Rows and clicks of each table; only search queries have clicks."""
    return union_all([df.agg(
        F.count(F.lit(1)).alias(f"rows_{when}"),
        F.count("clicked_content_id" if name == "search_queries" else F.lit(None)).alias(f"clicks_{when}"))
        .withColumn("table_name", F.lit(name)) for name, df in tables.items()])


def content_delete_cascade_job(spark, root):
    """Writes every table without unavailable titles; returns the counts before and after."""
    out = run_dir(spark, "title-deletes")
    tables = {t: read_table(spark, root, t) for t in TABLES}
    unavailable_titles(tables["content"]).write.parquet(f"{out}/deleted")
    for name, df in content_delete_cascade(tables, spark.read.parquet(f"{out}/deleted")).items():
        df.write.parquet(f"{out}/{name}")
    written = {t: spark.read.schema(tables[t].schema).parquet(f"{out}/{t}") for t in TABLES}
    return _sizes(tables, "before").join(_sizes(written, "after"), "table_name").select(
        "table_name", "rows_before", "rows_after",
        (F.col("clicks_before") - F.col("clicks_after")).alias("cleared_references"))
