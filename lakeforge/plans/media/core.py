"""Core dimensions and facts of the media warehouse.

Measures are aggregated per key *before* joining the dimension rows, so the
join sees one row per key.  A hot title or user is combined map-side by the
partial aggregate; distinct viewers shuffle on (title, user), which spreads
a hot title over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.numeric import mean
from lakeforge.functions.calendar import timestamp_ntz

AS_OF = dt.date(2024, 7, 1)
LOAD_TS = dt.datetime(2024, 7, 1, 2, 0, 0)
PREMIUM_PLANS = ("premium", "family", "ultimate")
ACTIVE_DAYS = 30


def customer_tier(plan: F.Column, premium_plans=PREMIUM_PLANS) -> F.Column:
    return (F.when(plan.isin(*premium_plans), "Premium")
            .when(plan == "free_trial", "Free Trial").otherwise("Basic"))


def dim_users(users_stg: DataFrame, sessions: DataFrame, events: DataFrame,
              as_of: dt.date = AS_OF, premium_plans=PREMIUM_PLANS,
              load_ts=LOAD_TS) -> DataFrame:
    """Profile, viewing and subscription totals, tier and engagement per account.

    ``sessions`` and ``events`` are the raw tables (no filtering, repeats count).
    """
    viewing = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_viewing_sessions"),
        F.sum("duration_seconds").cast("long").alias("total_watch_time_seconds"),
        mean("completion_rate").alias("avg_completion_rate"),
        F.min("session_start").alias("first_viewing_date"),
        F.max("session_start").alias("last_viewing_date"))
    subs = events.groupBy("user_id").agg(
        F.min("event_date").alias("first_subscription_date"),
        F.max("event_date").alias("last_subscription_event_date"),
        F.count_if(F.col("event_type") == "subscription_start").alias("subscription_starts"),
        F.count_if(F.col("event_type") == "cancellation").alias("cancellations"))
    joined = users_stg.join(viewing, "user_id", "left").join(subs, "user_id", "left")
    days_since = F.datediff(F.lit(as_of), F.to_date("last_viewing_date"))
    status = (F.when(F.col("total_viewing_sessions").isNull(), "Never Watched")
              .when(days_since <= ACTIVE_DAYS, "Active").otherwise("Inactive"))
    return joined.select(
        F.col("user_id").alias("user_key"), "email", "username", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.upper("country").alias("country_code"), "age_group", "subscription_plan",
        "subscription_start", "subscription_end", "payment_method",
        customer_tier(F.col("subscription_plan"), premium_plans).alias("customer_tier"),
        "is_active", "last_login", F.col("created_at").alias("registration_date"),
        "device_preference",
        F.coalesce("total_viewing_sessions", F.lit(0)).cast("long").alias("total_viewing_sessions"),
        F.coalesce("total_watch_time_seconds", F.lit(0)).cast("long").alias("total_watch_time_seconds"),
        F.coalesce("avg_completion_rate", F.lit(0.0)).alias("avg_completion_rate"),
        "first_viewing_date", "last_viewing_date", "first_subscription_date",
        "last_subscription_event_date",
        F.coalesce("subscription_starts", F.lit(0)).cast("long").alias("subscription_starts"),
        F.coalesce("cancellations", F.lit(0)).cast("long").alias("cancellations"),
        status.alias("engagement_status"),
        timestamp_ntz(load_ts).alias("built_at"))


def session_measures(sessions: DataFrame, key: str = "content_id") -> DataFrame:
    return sessions.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_viewing_sessions"),
        F.count_distinct("user_id").alias("unique_viewers"),
        F.sum("duration_seconds").cast("long").alias("total_watch_time_seconds"),
        mean("completion_rate").alias("avg_completion_rate"),
        F.min("session_start").alias("first_viewing_date"),
        F.max("session_start").alias("last_viewing_date"))


def dim_content(content: DataFrame, sessions_stg: DataFrame, ratings: DataFrame,
                load_ts=LOAD_TS) -> DataFrame:
    """Raw catalogue rows with zero-filled viewing (cleaned sessions) and rating totals."""
    viewing = session_measures(
        sessions_stg.select("content_id", "user_id", "duration_seconds", "completion_rate",
                            "session_start"))
    rated = ratings.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        mean("rating").alias("avg_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star_ratings"))
    joined = (content.join(viewing, content["id"] == viewing["content_id"], "left")
              .drop(viewing["content_id"])
              .join(rated, content["id"] == rated["content_id"], "left")
              .drop(rated["content_id"]))

    def zero(c, cast="long", z=0):
        return F.coalesce(F.col(c), F.lit(z)).cast(cast).alias(c)

    return joined.select(
        F.col("id").alias("content_key"), "title", "content_type", "genre", "subgenre",
        "description", "release_year", "duration_minutes", "director", "main_actor",
        "imdb_rating", "content_rating", "is_original", "added_date", "available_countries",
        "tags", zero("total_viewing_sessions"), zero("unique_viewers"),
        zero("total_watch_time_seconds"), zero("avg_completion_rate", "double", 0.0),
        zero("total_ratings"), zero("avg_rating", "double", 0.0), zero("five_star_ratings"),
        timestamp_ntz(load_ts).alias("built_at"))


def dim_observed_dates(sessions: DataFrame) -> DataFrame:
    d = F.to_date("session_start")
    days = sessions.where(F.col("session_start").isNotNull()).select(d.alias("date")).distinct()
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"),
                       F.date_format("date", "yyyy-MM-dd").alias("date_string")).orderBy("date")


def dim_platform(sessions_stg: DataFrame) -> DataFrame:
    return sessions_stg.select("platform").distinct().select(
        F.col("platform").alias("platform_id"), F.col("platform").alias("platform_name"))


def completion_status(rate: F.Column) -> F.Column:
    return (F.when(rate >= 90, "Complete").when(rate >= 50, "Partial").otherwise("Abandoned"))


def fact_viewing_sessions(sessions_stg: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    return sessions_stg.select(
        F.col("viewing_session_id").alias("viewing_session_key"),
        F.col("user_id").alias("user_key"), F.col("content_id").alias("content_key"),
        F.to_date("session_start").alias("date_key"), "platform", "device_type", "quality",
        "city", "session_start", "session_end", "duration_seconds", "completion_rate",
        "buffering_count", "avg_bitrate",
        completion_status(F.col("completion_rate")).alias("completion_status"),
        timestamp_ntz(load_ts).alias("built_at"))


def fact_ratings(ratings_stg: DataFrame) -> DataFrame:
    return ratings_stg.select("rating_id", "user_id", "content_id",
                              F.to_date("rated_at").alias("rating_date"), "rating_value")
