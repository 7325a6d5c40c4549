"""Loading and maintenance of the media staging tables.

* day cleanup: drop non-positive durations and exact repeats within one
  load day, leaving other days alone;
* backfill: clean every load day in date order, recording finished days so
  a restart resumes at the first unfinished one;
* profile upsert: merge daily user loads into a current table;
* deletes: remove deleted users and, level by level, rows depending on them,
  or clear the user reference where the source sets it to NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.combine import labelled_counts
from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.relations import (delete_cascade, delete_set_null, purge_invalid_rows,
                                           removed_keys)
from lakeforge.plans.media.staging import USER_COLUMNS, latest_user_rows, stg_users
from lakeforge.session import path_exists, run_dir
from lakeforge.sources.buckets import BUCKET, bucketed_table, changed_buckets, replace_buckets
from lakeforge.sources.partitions import write_partitioned
from lakeforge.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 15)
LOAD_DATE = "load_date"
#: Loads that a rebuild of the user table merges one by one, after all earlier ones at once.
RECENT_LOADS = 3


def load_date() -> F.Column:
    return F.to_date("_loaded_at")


def _midnight(day: dt.date) -> F.Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def clean_rows(rows: DataFrame) -> DataFrame:
    """Non-positive durations removed (NULL stays); identical rows kept once."""
    return purge_invalid_rows(rows, F.col("duration_seconds") <= 0).dropDuplicates()


def cleanup_day(sessions: DataFrame, day: dt.date) -> DataFrame:
    """All rows, with only the rows loaded on ``day`` cleaned."""
    on_day = load_date() == F.lit(day)
    return clean_rows(sessions.where(on_day)).unionByName(
        sessions.where(~on_day | F.col("_loaded_at").isNull()))


def cleanup_all_days(sessions: DataFrame) -> DataFrame:
    """Every load day cleaned at once (identical rows share their load day)."""
    dated = F.col("_loaded_at").isNotNull()
    return clean_rows(sessions.where(dated)).unionByName(sessions.where(~dated))


def _finished_days(spark: SparkSession, data: str, progress: str) -> set:
    """Recorded days, and days committed just before a stop kept them from being recorded."""
    done = set()
    if path_exists(spark, progress):
        done |= {r[0] for r in spark.read.parquet(progress).select("day").distinct().collect()}
    if path_exists(spark, data):
        done |= {r[0] for r in spark.read.parquet(data).select(LOAD_DATE).distinct().collect()}
    return done


def media_backfill(spark: SparkSession, sessions: DataFrame, target: str,
                   days_per_job: int = 31, stop_after: int | None = None) -> DataFrame:
    """Clean every load day in ascending order into ``target`` (partitioned by day).

    Days are processed in groups of ``days_per_job``; a group's partitions
    are committed by one job, then its days are appended to the progress
    table ``<target>/_progress``.  A restart skips recorded and committed days; rows with
    no load time are copied once, untouched.  ``stop_after`` stops after
    that many groups (to exercise a restart).  Returns the cleaned table.
    """
    data, progress = f"{target}/data", f"{target}/_progress"
    days = sorted(r[0] for r in sessions.select(load_date().alias("d")).where("d is not null")
                  .distinct().collect())
    done = _finished_days(spark, data, progress)
    todo = [d for d in days if d not in done]
    groups = [todo[i:i + days_per_job] for i in range(0, len(todo), days_per_job)]
    def result() -> DataFrame:
        if not path_exists(spark, data):
            return sessions.limit(0)
        schema = sessions.withColumn(LOAD_DATE, F.lit(None).cast("date")).schema
        return spark.read.schema(schema).parquet(data).drop(LOAD_DATE)

    for n, group in enumerate(groups):
        if stop_after is not None and n >= stop_after:
            return result()
        loaded = F.col("_loaded_at")  # a plain range reaches the scan, the list of days does not
        within = (loaded >= _midnight(group[0])) & (loaded < _midnight(group[-1] + dt.timedelta(days=1)))
        rows = sessions.where(within & load_date().isin(*group))
        write_partitioned(clean_rows(rows).withColumn(LOAD_DATE, load_date()), data, LOAD_DATE)
        spark.createDataFrame([(d,) for d in group], "day date").write.mode("append").parquet(progress)
    undated = sessions.where(F.col("_loaded_at").isNull()).withColumn(
        LOAD_DATE, F.lit(None).cast("date"))
    write_partitioned(undated, data, LOAD_DATE)
    return result()


def upsert_loads(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The user table after merging one or more loads into it.

    Per id the row of the latest load wins, wherever it is; a NULL load time counts as
    the latest.  Merging an old load again therefore changes nothing.
    """
    rows = loads.select(F.col("id").alias("user_id"), *USER_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select("user_id", *USER_COLUMNS))
    order = [F.col("_loaded_at").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in USER_COLUMNS if c != "_loaded_at"]
    return latest_per_key(rows, ["user_id"], order)


def merge_user_load(spark: SparkSession, target: str, load: DataFrame) -> None:
    """Merge one load, or several at once, into the user table stored in buckets at ``target``.

    Only buckets that hold one of the load's users are read and written.
    """
    touched = changed_buckets(load.select(F.col("id").alias("user_id")), ["user_id"])
    if touched:
        current = bucketed_table(spark, target, stg_users(load).schema).where(F.col(BUCKET).isin(touched))
        replace_buckets(upsert_loads(current, load), target, ["user_id"])


def deleted_user_ids(users: DataFrame) -> DataFrame:
    """Ids whose latest row is flagged inactive."""
    return stg_users(users).where(F.col("is_active") == F.lit(False)).select(
        F.col("user_id").alias("_deleted"))


def user_delete_cascade(tables: dict[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """Tables after removing deleted users and, level by level, their dependants.

    Level 1: rows of users and of the four tables that reference a user.
    Level 2: episode views of a removed session, unless a remaining session
    still has that id.
    """
    users = delete_cascade(tables["users"], deleted, "id")
    sessions = delete_cascade(tables["viewing_sessions"], deleted, "user_id")
    gone_sessions = removed_keys(tables["viewing_sessions"], sessions, "id")
    views = delete_cascade(tables["episode_viewing"], deleted, "user_id")
    views = delete_cascade(views, gone_sessions, "viewing_session_id")
    return {"users": users, "viewing_sessions": sessions,
            "ratings": delete_cascade(tables["ratings"], deleted, "user_id"),
            "subscription_events": delete_cascade(tables["subscription_events"], deleted,
                                                  "user_id"),
            "episode_viewing": views}


def user_delete_set_null(queries: DataFrame, deleted: DataFrame) -> DataFrame:
    return delete_set_null(queries, deleted, "user_id")


# --- (spark, root) entry points ------------------------------------------------

CASCADE_TABLES = ["users", "viewing_sessions", "ratings", "subscription_events", "episode_viewing"]


def staging_day_cleanup_job(spark, root):
    """Writes the staging table with the default day cleaned; returns it."""
    cleaned = cleanup_day(read_table(spark, root, "viewing_sessions"), DEFAULT_DAY)
    path = f"{run_dir(spark, 'cleanup')}/viewing_sessions"
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def media_backfill_job(spark, root):
    return media_backfill(spark, read_table(spark, root, "viewing_sessions"),
                          run_dir(spark, "backfill"))


def user_profile_upsert_job(spark, root):
    """Merges the backlog at once, then the last loads one by one; returns the stored table."""
    users = read_table(spark, root, "users")
    target = f"{run_dir(spark, 'user-profiles')}/users"
    days = sorted(r[0] for r in users.select(load_date()).distinct().collect() if r[0])
    recent = days[-RECENT_LOADS:]
    if days:
        merge_user_load(spark, target, users.where(load_date() < F.lit(recent[0])))
    for day in recent:
        merge_user_load(spark, target, users.where(load_date() == F.lit(day)))
    merge_user_load(spark, target, users.where(F.col("_loaded_at").isNull()))
    return bucketed_table(spark, target, stg_users(users).schema).drop(BUCKET)


def user_delete_cascade_job(spark, root):
    tables = {t: read_table(spark, root, t) for t in CASCADE_TABLES}
    out = run_dir(spark, "cascade")
    deleted_user_ids(tables["users"]).write.parquet(f"{out}/deleted")
    after = user_delete_cascade(tables, spark.read.parquet(f"{out}/deleted"))
    for name, df in after.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    before = labelled_counts({t: tables[t] for t in CASCADE_TABLES}, value="rows_before")
    written = labelled_counts({t: spark.read.parquet(f"{out}/{t}") for t in CASCADE_TABLES},
                              value="rows_after")
    return before.join(written, "table_name")


def user_delete_set_null_job(spark, root):
    return user_delete_set_null(read_table(spark, root, "search_queries"),
                                deleted_user_ids(read_table(spark, root, "users")))


def session_preview(sessions: DataFrame, columns=("id", "user_id", "content_id", "session_start"),
                    n: int = 5) -> DataFrame:
    rest = [c for c in sessions.columns if c not in ("id", "_loaded_at")]
    order = [F.col("id").asc_nulls_last(), F.col("_loaded_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest]
    return sessions.orderBy(*order).limit(n).select(*columns)


def session_preview_job(spark, root):
    return session_preview(read_table(spark, root, "viewing_sessions"))
