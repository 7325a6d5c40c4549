"""Marts of the media warehouse: user engagement, content performance and
subscription analytics.  All read the staging views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.calendar import timestamp_ntz
from lakeforge.functions.numeric import div_half_up
from lakeforge.operators.ranking import abc_classes, rank_tiers, running_share, share_pct
from lakeforge.plans.media.core import LOAD_TS, session_measures


GROUP_KEYS = ["engagement_date", "country_code", "customer_tier", "subscription_plan"]


def _per_group(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of known users with the columns that the engagement mart groups by."""
    return rows.join(users.select("user_id", F.col("country").alias("country_code"), F.col("age_group").alias("customer_tier"),
                                  "subscription_plan"), "user_id")


def mart_user_engagement(sessions_stg: DataFrame, users_stg: DataFrame,
                         load_ts=LOAD_TS) -> DataFrame:
    """Daily engagement per country, age group (as ``customer_tier``) and plan.

    A user belongs to one group, so sessions are first added up per day and user, which
    also makes the active users a plain count.  Titles are told apart in a second, narrow
    aggregate; counting both at once would copy every session for each.
    """
    platform, quality = F.col("platform"), F.col("quality")
    sessions = sessions_stg.withColumn("engagement_date", F.date_trunc("day", "session_start").cast("timestamp_ntz"))
    counts = {"total_sessions": F.count(F.lit(1)), "completions": F.count("completion_rate"), "buffered": F.count("buffering_count"),
              "web_sessions": F.count_if(platform == "web"), "mobile_sessions": F.count_if(platform.startswith("mobile")),
              "tv_sessions": F.count_if(platform == "smart_tv"), "high_quality_sessions": F.count_if(quality.isin("4K", "HDR")),
              "full_hd_sessions": F.count_if(quality == "Full HD"), "hd_sessions": F.count_if(quality == "HD"),
              "sd_sessions": F.count_if(quality == "SD")}
    sums = {"total_watch_time_seconds": "duration_seconds", "completion": "completion_rate", "buffering": "buffering_count"}
    per_user = sessions.groupBy("engagement_date", "user_id").agg(
        *[c.alias(n) for n, c in counts.items()], *[F.sum(c).alias(n) for n, c in sums.items()])
    totals = _per_group(per_user, users_stg).groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("daily_active_users"), *[F.sum(n).alias(n) for n in [*counts, *sums]])
    titles = _per_group(sessions.select("engagement_date", "user_id", "content_id").distinct(), users_stg).where(
        "content_id is not null").select(*GROUP_KEYS, "content_id").distinct().groupBy(
        *[F.col(k).alias(f"_{k}") for k in GROUP_KEYS]).agg(F.count(F.lit(1)).alias("titles"))
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GROUP_KEYS])
    agg = totals.join(titles, same, "left").select(
        *GROUP_KEYS, "daily_active_users", F.coalesce("titles", F.lit(0)).alias("unique_content_viewed"),
        "total_sessions", F.col("total_watch_time_seconds").cast("long").alias("total_watch_time_seconds"),
        F.try_divide(F.col("completion").cast("double"), "completions").alias("avg_completion_rate"),
        F.try_divide(F.col("buffering").cast("double"), "buffered").alias("avg_buffering_count"),
        "web_sessions", "mobile_sessions", "tv_sessions", "high_quality_sessions", "full_hd_sessions", "hd_sessions", "sd_sessions")
    secs, total = F.col("total_watch_time_seconds"), F.col("total_sessions")
    return agg.select(
        "*",
        div_half_up(secs, F.lit(3600), 2).alias("total_watch_time_hours"),
        div_half_up(total, F.col("daily_active_users"), 2).alias("sessions_per_user"),
        div_half_up(secs, total, 2).alias("avg_session_duration_seconds"),
        share_pct(F.col("web_sessions"), total, 1).alias("web_sessions_pct"),
        share_pct(F.col("mobile_sessions"), total, 1).alias("mobile_sessions_pct"),
        share_pct(F.col("tv_sessions"), total, 1).alias("tv_sessions_pct"),
        timestamp_ntz(load_ts).alias("built_at"),
    ).orderBy(F.col("engagement_date").desc(), F.col("total_watch_time_seconds").desc())


def content_watch_stats(sessions_stg: DataFrame, content_stg: DataFrame) -> DataFrame:
    """Per watched title: sessions, viewers, watch time, mean completion, first/last view."""
    measures = session_measures(sessions_stg).withColumnRenamed(
        "total_viewing_sessions", "total_sessions")
    titles = content_stg.select("content_id", "title", "content_type", "genre")
    return measures.join(titles, "content_id", "inner").select(
        "content_id", "title", "content_type", "genre", "total_sessions", "unique_viewers",
        "total_watch_time_seconds", "avg_completion_rate", "first_viewing_date",
        "last_viewing_date")


def mart_content_performance(sessions_stg: DataFrame, content_stg: DataFrame,
                             load_ts=LOAD_TS) -> DataFrame:
    measures = session_measures(sessions_stg).withColumnRenamed(
        "total_viewing_sessions", "total_sessions")
    titles = content_stg.select("content_id", "title", "content_type", "genre", "subgenre",
                                "release_year", "duration_minutes", "is_original",
                                "imdb_rating")
    per_title = measures.join(titles, "content_id", "inner")
    order = [F.col("total_watch_time_seconds").desc(), F.col("content_id").asc()]
    ranked = running_share(per_title, "total_watch_time_seconds", order, "watch_time_rank",
                           "cumulative_watch_time", "total_watch_time_all")
    own, cum, alls = (F.col("total_watch_time_seconds"), F.col("cumulative_watch_time"),
                      F.col("total_watch_time_all"))
    cum_pct = share_pct(cum, alls, 2)
    score = F.round(0.4 * F.coalesce(F.col("avg_completion_rate"), F.lit(0.0))
                    + 0.3 * F.coalesce(F.col("imdb_rating").cast("double"), F.lit(0.0))
                    + 0.3 * F.ln(F.greatest(F.col("total_sessions"), F.lit(1)).cast("double")), 2)
    rank = F.col("watch_time_rank")
    return ranked.select(
        "content_id", "title", "content_type", "genre", "subgenre", "release_year",
        "duration_minutes", "is_original", "total_sessions", "unique_viewers",
        "total_watch_time_seconds", "avg_completion_rate",
        F.col("imdb_rating").alias("avg_rating"),
        F.lit(0).cast("long").alias("total_ratings"),
        F.lit(0).cast("long").alias("five_star_ratings"),
        "first_viewing_date", "last_viewing_date",
        rank.cast("int").alias("watch_time_rank"),
        cum.cast("long").alias("cumulative_watch_time"),
        alls.cast("long").alias("total_watch_time_all"),
        share_pct(own, alls, 3).alias("watch_time_pct"),
        cum_pct.alias("cumulative_watch_time_pct"),
        abc_classes(cum_pct).alias("abc_class"),
        rank_tiers(rank).alias("popularity_tier"),
        score.alias("content_score"),
        timestamp_ntz(load_ts).alias("built_at"),
    ).orderBy("watch_time_rank")


def mart_subscription_analytics(events_stg: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    """Every event with the count of that user's events of that type.

    The counts are a partial aggregate joined back on (user, type) with
    NULL-safe keys, rather than a window, so a very active user is counted
    map-side and the join's skew handling can split it.
    """
    counts = events_stg.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("event_count")).select(
        F.col("user_id").alias("_u"), F.col("event_type").alias("_t"), "event_count")
    joined = events_stg.join(counts, F.col("user_id").eqNullSafe(F.col("_u"))
                             & F.col("event_type").eqNullSafe(F.col("_t")), "inner")
    return joined.select(
        "user_id", "event_type", F.col("event_at").alias("event_date"), "previous_plan",
        "new_plan", "event_count", timestamp_ntz(load_ts).alias("built_at"),
    ).orderBy(F.col("event_date").desc_nulls_first(), F.col("user_id").asc())
