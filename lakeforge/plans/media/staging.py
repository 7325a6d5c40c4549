"""Staging views of the media tables: renamed columns, light filtering.

Only ``stg_users`` (latest row per account) and ``stg_viewing_sessions``
(start date and positive duration) change rows; the others rename.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.dedup import latest_per_key

SESSION_START_DATE = dt.datetime(2024, 1, 6)

USER_COLUMNS = ["email", "username", "first_name", "last_name", "country", "age_group",
                "subscription_plan", "subscription_start", "subscription_end", "created_at",
                "last_login", "is_active", "payment_method", "device_preference", "_loaded_at"]


def latest_user_rows(users: DataFrame) -> DataFrame:
    """Latest loaded row per account; a NULL ``_loaded_at`` counts as now and wins.

    Remaining ties go to the smallest values, column by column (NULL last).
    """
    order = [F.col("_loaded_at").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in USER_COLUMNS if c != "_loaded_at"]
    return latest_per_key(users, ["id"], order)


def stg_users(users: DataFrame) -> DataFrame:
    return latest_user_rows(users).select(F.col("id").alias("user_id"), *USER_COLUMNS)


def stg_viewing_sessions(sessions: DataFrame, start_date=SESSION_START_DATE) -> DataFrame:
    """Sessions from ``start_date`` on with a positive duration (pushed to the scan)."""
    start = F.lit(start_date.isoformat(sep=" ")).cast("timestamp_ntz")
    kept = sessions.where((F.col("session_start") >= start) & (F.col("duration_seconds") > 0))
    return kept.select(
        F.col("id").alias("viewing_session_id"), "user_id", "content_id", "session_start",
        "session_end", "duration_seconds", "completion_rate", "buffering_count", "avg_bitrate",
        "platform", "device_type", "quality", "city", "ip_address", "_loaded_at")


def stg_content(content: DataFrame) -> DataFrame:
    return content.select(
        F.col("id").alias("content_id"), "title", "content_type", "genre", "subgenre",
        "release_year", "duration_minutes", "director", "main_actor", "imdb_rating",
        "content_rating", "is_original", "added_date", "available_countries", "description",
        "_loaded_at")


def stg_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.col("id").alias("rating_id"), "user_id", "content_id",
        F.col("rating").alias("rating_value"), F.col("rating_date").alias("rated_at"),
        "review_text", "helpful_count", "_loaded_at")


def stg_subscription_events(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("id").alias("event_id"), "user_id", "event_type",
        F.col("event_date").alias("event_at"), "previous_plan", "new_plan", "amount",
        "currency", "payment_gateway", "transaction_id", "_loaded_at")


def stg_search_queries(queries: DataFrame) -> DataFrame:
    return queries.select(
        F.col("id").alias("query_id"), "user_id", "query_text", "search_date",
        "results_count", "clicked_content_id", "search_filters", "session_id", "_loaded_at")


def stg_episodes(episodes: DataFrame) -> DataFrame:
    return episodes.select(
        F.col("id").alias("episode_id"), "tv_show_id", "season_number", "episode_number",
        "title", "duration_minutes", "release_date", "director", "imdb_rating", "description",
        "_loaded_at")


def stg_episode_viewing(views: DataFrame) -> DataFrame:
    return views.select(
        F.col("id").alias("episode_viewing_id"), "viewing_session_id", "episode_id", "user_id",
        F.col("start_time").alias("started_at"), F.col("end_time").alias("ended_at"),
        F.col("duration_watched").alias("duration_seconds"), "completion_rate", "_loaded_at")
