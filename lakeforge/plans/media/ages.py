"""Ages of viewers by the birth dates that they declared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.bands import age_bands
from lakeforge.operators.dedup import latest_per_key
from lakeforge.plans.media.staging import stg_users
from lakeforge.sources.tables import read_table

#: The form's default, left by those who entered nothing.
FORM_DEFAULT = dt.date(1900, 1, 1)
MINIMUM_AGES = {"R": 17, "NC-17": 18}
AS_OF = dt.date(2024, 7, 1)


def declared_births(birth_dates: DataFrame) -> DataFrame:
    """(user_id, birth_date): each viewer's latest declaration that can be true.

    Missing dates, the form's default and dates after the day of declaration don't count.
    """
    possible = birth_dates.where((F.col("birth_date") > F.lit(FORM_DEFAULT)) & (F.col("birth_date") <= F.to_date("declared_at")))
    return possible.groupBy("user_id").agg(F.max_by("birth_date", F.struct("declared_at", "birth_date")).alias("birth_date"))


def completed_years(born: Column, day: Column) -> Column:
    """Age on a day; someone born on 29 February gets older on 1 March in other years."""
    before = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    return F.year(day) - F.year(born) - before.cast("int")


def user_age_bands(users: DataFrame, birth_dates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """(user_id, age_group, birth_year, age_band) per account; NULL without a declared date."""
    born = declared_births(birth_dates).select("user_id", F.year("birth_date").alias("birth_year"))
    return age_bands(stg_users(users).select("user_id", "age_group").join(born, "user_id", "left"), "birth_year", as_of)


def underage_viewing(sessions: DataFrame, content: DataFrame, birth_dates: DataFrame,
                     minimum_ages: dict[str, int] = MINIMUM_AGES) -> DataFrame:
    """Sessions of viewers who were too young for the title's content rating.

    A session loaded several times counts once, by its latest load (NULL counts as the
    latest).  Viewers without a declared birth date, and sessions before it, are left out.
    """
    rest = [F.col(c).asc_nulls_last() for c in ("user_id", "content_id", "session_start")]
    latest = latest_per_key(sessions.where("duration_seconds > 0").select("id", "user_id", "content_id", "session_start", "_loaded_at"),
                            ["id"], [F.col("_loaded_at").desc_nulls_first(), *rest])
    limit = F.coalesce(*[F.when(F.col("content_rating") == rating, age) for rating, age in minimum_ages.items()])
    rated = content.select(F.col("id").alias("content_id"), "content_rating", limit.alias("minimum")).where("minimum is not null")
    day = F.to_date("session_start")
    found = latest.join(rated, "content_id").join(declared_births(birth_dates), "user_id").where(day >= F.col("birth_date"))
    return found.withColumn("age", completed_years(F.col("birth_date"), day)).where("age < minimum").select(
        F.col("id").alias("viewing_session_id"), "user_id", "content_id", "session_start", "content_rating", "age")


def user_age_bands_job(spark, root):
    return user_age_bands(read_table(spark, root, "users"), read_table(spark, root, "birth_dates"))


def underage_viewing_job(spark, root):
    return underage_viewing(*[read_table(spark, root, t) for t in ("viewing_sessions", "content", "birth_dates")])
