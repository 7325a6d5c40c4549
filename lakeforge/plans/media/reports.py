"""Media reports over the raw tables: engagement, popularity, KPIs, top lists,
and recomputed completion.  Measures are aggregated before any join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.numeric import div_half_up, mean
from lakeforge.operators.combine import combine_one_row
from lakeforge.operators.ranking import top_k

AS_OF_TS = dt.datetime(2024, 7, 1, 0, 0, 0)


def daily_engagement(sessions: DataFrame) -> DataFrame:
    """Per day of ``session_start`` over all raw rows; newest first."""
    return (sessions.groupBy(F.to_date("session_start").alias("viewing_date"))
            .agg(F.count_distinct("user_id").alias("daily_active_users"),
                 F.count(F.lit(1)).alias("total_sessions"),
                 F.sum("duration_seconds").cast("long").alias("total_watch_time_seconds"),
                 mean("completion_rate").alias("avg_completion_rate"))
            .orderBy(F.col("viewing_date").desc()))


def popular_content(content: DataFrame, sessions: DataFrame, ratings: DataFrame,
                    min_views: int = 1000) -> DataFrame:
    """Titles whose joined view count reaches ``min_views``.

    A join of sessions and ratings per title yields sessions x max(1, ratings)
    rows; that number is computed here as a product of two aggregates, next
    to the true session count.
    """
    s = sessions.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        mean("completion_rate").alias("avg_completion"))
    r = ratings.groupBy("content_id").agg(F.count(F.lit(1)).alias("_ratings"),
                                          mean("rating").alias("avg_rating"))
    c = content.select(F.col("id").alias("content_id"), "title", "content_type", "genre")
    joined = c.join(s, "content_id", "left").join(r, "content_id", "left").withColumn(
        "session_count", F.coalesce(F.col("session_count"), F.lit(0)).cast("long"))
    views = F.col("session_count") * F.greatest(F.coalesce(F.col("_ratings"), F.lit(0)), F.lit(1))
    return (joined.withColumn("view_count", views.cast("long"))
            .where(F.col("view_count") >= min_views)
            .select("content_id", "title", "content_type", "genre", "view_count",
                    "session_count", "avg_completion", "avg_rating")
            .orderBy(F.col("view_count").desc(), F.col("content_id").asc()))


def platform_kpis(sessions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Hours watched, mean rating and mean completion; one row, 0 on empty input."""
    one = combine_one_row({
        "sessions": sessions.agg(F.sum("duration_seconds").cast("long").alias("_secs"),
                                 mean("completion_rate").alias("_completion")),
        "ratings": ratings.agg(mean("rating").alias("_rating")),
    })
    return one.select(
        div_half_up(F.coalesce(F.col("_secs"), F.lit(0)), F.lit(3600), 2).alias("total_hours_watched"),
        F.coalesce(F.col("_rating"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("_completion"), F.lit(0.0)).alias("avg_completion"))


def distinct_viewers(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def active_users(users_stg: DataFrame, as_of=AS_OF_TS, days: int = 30) -> DataFrame:
    """Active accounts whose last login is within ``days`` before ``as_of``."""
    since = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    return users_stg.where((F.col("is_active") == F.lit(True)) & (F.col("last_login") >= since)) \
        .select("user_id", "username", "subscription_plan", "last_login")


def plan_distribution(users_stg: DataFrame) -> DataFrame:
    """Accounts and share per plan; the total is a scalar subquery over the accounts."""
    per_plan = users_stg.groupBy("subscription_plan").agg(F.count(F.lit(1)).alias("count"))
    total = users_stg.select(F.count(F.lit(1))).scalar()
    return per_plan.select("subscription_plan", "count",
                           div_half_up(F.col("count") * 100, total, 1).alias("percentage")) \
        .orderBy(F.col("count").desc(), F.col("subscription_plan").asc_nulls_last())


def top_content(content: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    s = sessions.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        mean("completion_rate").alias("avg_completion"))
    c = content.select(F.col("id").alias("content_id"), "title", "content_type", "genre")
    per_title = c.join(s, "content_id", "inner").select(
        "content_id", "title", "content_type", "genre", "view_count", "avg_completion")
    return top_k(per_title, [F.col("view_count").desc(), F.col("content_id").asc()], k)


def recent_engagement(sessions: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` latest days that have sessions, newest first."""
    per_day = sessions.groupBy(F.to_date("session_start").alias("viewing_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("sessions"),
        div_half_up(F.coalesce(F.sum("duration_seconds"), F.lit(0)), F.lit(3600), 1)
        .alias("total_hours_watched"))
    return per_day.where(F.col("viewing_date").isNotNull()).orderBy(
        F.col("viewing_date").desc()).limit(k)


def top_rated_content(content: DataFrame, k: int = 100) -> DataFrame:
    """Highest catalogue score first, NULL scores first as in the source database."""
    c = content.select("id", "title", "content_type", "imdb_rating")
    return top_k(c, [F.col("imdb_rating").desc_nulls_first(), F.col("id").asc()], k)


def sessions_of_content_type(sessions: DataFrame, content: DataFrame,
                             content_type: str = "tv_show") -> DataFrame:
    ids = content.where(F.col("content_type") == content_type).select(
        F.col("id").alias("_cid"))
    return sessions.join(ids, sessions["content_id"] == ids["_cid"], "left_semi")


def recomputed_completion(duration: F.Column, minutes: F.Column) -> F.Column:
    """``min(duration / (minutes x 60), 1) x 100`` exactly, half up to 2 decimals."""
    length = minutes * 60
    return (F.when(minutes.isNull() | (minutes == 0), F.lit(None).cast("decimal(24,2)"))
            .when(duration >= length, F.lit(100).cast("decimal(24,2)"))
            .otherwise(div_half_up(duration * 100, length, 2)))


def session_completion(sessions: DataFrame, content: DataFrame) -> DataFrame:
    c = content.select(F.col("id").alias("content_id"), "duration_minutes")
    joined = sessions.join(c, "content_id", "inner")
    return joined.select(
        "id", "content_id",
        F.timestamp_add("SECOND", F.col("duration_seconds"), F.col("session_start")).alias("computed_end"),
        recomputed_completion(F.col("duration_seconds"), F.col("duration_minutes")).alias("computed_completion"),
        "completion_rate")


def episode_completion(views: DataFrame, episodes: DataFrame) -> DataFrame:
    e = episodes.select(F.col("id").alias("episode_id"), "duration_minutes")
    joined = views.join(e, "episode_id", "inner")
    return joined.select(
        "id", "episode_id",
        F.timestamp_add("SECOND", F.col("duration_watched"), F.col("start_time")).alias("computed_end"),
        recomputed_completion(F.col("duration_watched"), F.col("duration_minutes")).alias("computed_completion"),
        "completion_rate")


def approx_daily_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per day (relative sd ``rsd``)."""
    return sessions.groupBy(F.to_date("session_start").alias("viewing_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_daily_active_users"))


def approx_content_viewers(sessions_stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    return sessions_stg.groupBy("content_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_unique_viewers"),
        F.count(F.lit(1)).alias("total_sessions"))
