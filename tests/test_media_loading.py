import datetime as dt
import glob

from pyspark.sql import functions as F

from lakeforge.plans.media import loading
from lakeforge.plans.media.staging import stg_users
from lakeforge.sources.partitions import write_partitioned
from lakeforge.sources.tables import read_table

SESSION_SCHEMA = ("id long, user_id long, content_id long, session_start timestamp_ntz, "
                  "session_end timestamp_ntz, duration_seconds int, platform string, "
                  "device_type string, quality string, completion_rate decimal(5,2), "
                  "buffering_count int, avg_bitrate int, city string, ip_address string, "
                  "_loaded_at timestamp_ntz")


def session(i, dur, loaded):
    return (i, 1, 1, dt.datetime(2024, 3, 1), None, dur, "web", "desktop", "HD", None, None,
            None, None, None, loaded)


def multiset(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_cleanup_touches_only_that_day(spark):
    d1, d2 = dt.datetime(2024, 3, 15, 2), dt.datetime(2024, 3, 16, 2)
    rows = [session(1, 10, d1), session(1, 10, d1), session(2, 0, d1), session(3, None, d1),
            session(4, -5, d2), session(4, -5, d2), session(5, 0, None), session(1, 10, d2)]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    out = loading.cleanup_day(df, dt.date(2024, 3, 15))
    ids = sorted(r.id for r in out.collect())
    assert ids == [1, 1, 3, 4, 4, 5]
    assert multiset(loading.cleanup_day(out, dt.date(2024, 3, 15))) == multiset(out)


def test_backfill_resumes_and_matches_one_pass(spark, sf001, scratch):
    sessions = read_table(spark, sf001, "viewing_sessions")
    target = f"{scratch}/backfill"
    loading.media_backfill(spark, sessions, target, days_per_job=40, stop_after=1)
    done = spark.read.parquet(f"{target}/_progress").count()
    assert done == 40
    result = loading.media_backfill(spark, sessions, target, days_per_job=40)
    assert multiset(result) == multiset(loading.cleanup_all_days(sessions))
    again = loading.media_backfill(spark, sessions, target, days_per_job=40)
    assert multiset(again) == multiset(result)


def test_upsert_fold_equals_batch_and_stg_users(spark, sf001):
    users = read_table(spark, sf001, "users")
    days = sorted(r[0] for r in users.select(F.to_date("_loaded_at")).distinct().collect()
                  if r[0] is not None)
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    d = F.to_date("_loaded_at")
    loads = [users.where(d < cut1), users.where((d >= cut1) & (d < cut2)), users.where(d >= cut2),
             users.where(F.col("_loaded_at").isNull())]
    current = None
    for load in loads:
        current = loading.upsert_loads(current, load)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert multiset(current) == multiset(stg_users(users))
    assert multiset(loading.upsert_loads(current, loads[0])) == multiset(current)
    assert multiset(loading.upsert_loads(None, users)) == multiset(stg_users(users))


def test_cascade_removes_dependants_level_by_level(spark):
    users = spark.createDataFrame([(1, False, dt.datetime(2024, 1, 1)), (2, True, dt.datetime(2024, 1, 1))],
                                  "id long, is_active boolean, _loaded_at timestamp_ntz")
    users = users.select("id", *[F.lit(None).cast("string").alias(c) for c in
                                 ["email", "username", "first_name", "last_name", "country",
                                  "age_group", "subscription_plan"]],
                         F.lit(None).cast("date").alias("subscription_start"),
                         F.lit(None).cast("date").alias("subscription_end"),
                         F.lit(None).cast("timestamp_ntz").alias("created_at"),
                         F.lit(None).cast("timestamp_ntz").alias("last_login"), "is_active",
                         F.lit(None).cast("string").alias("payment_method"),
                         F.lit(None).cast("string").alias("device_preference"), "_loaded_at")
    sessions = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 1), (13, 2)],
                                     "id long, user_id long")
    views = spark.createDataFrame([(100, 10, 2), (101, 11, 2), (102, 13, 2), (103, None, 1),
                                   (104, None, 2)], "id long, viewing_session_id long, user_id long")
    small = spark.createDataFrame([(1, 1), (2, 2)], "id long, user_id long")
    tables = {"users": users, "viewing_sessions": sessions, "ratings": small,
              "subscription_events": small, "episode_viewing": views}
    after = loading.user_delete_cascade(tables, loading.deleted_user_ids(users))
    assert sorted(r.id for r in after["users"].collect()) == [2]
    assert sorted(r.id for r in after["viewing_sessions"].collect()) == [11, 12, 13]
    assert sorted(r.id for r in after["episode_viewing"].collect()) == [101, 102, 104]
    queries = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id long, user_id long")
    cleared = {r.id: r.user_id for r in
               loading.user_delete_set_null(queries, loading.deleted_user_ids(users)).collect()}
    assert cleared == {1: None, 2: 2, 3: None}


def test_preview_in_key_order(spark, sf001):
    rows = loading.session_preview_job(spark, sf001).collect()
    assert [r.id for r in rows] == sorted(r.id for r in rows) and len(rows) == 5


def test_backfill_keeps_days_committed_before_they_were_recorded(spark, sf0001, scratch):
    sessions = read_table(spark, sf0001, "viewing_sessions")
    first = sessions.select(F.min(loading.load_date())).first()[0]
    day = sessions.where(loading.load_date() == F.lit(first)).withColumn("load_date", F.lit(first))
    write_partitioned(loading.clean_rows(day), f"{scratch}/data", "load_date")
    files = set(glob.glob(f"{scratch}/data/load_date={first}/*.parquet"))
    result = loading.media_backfill(spark, sessions, scratch)
    assert files and set(glob.glob(f"{scratch}/data/load_date={first}/*.parquet")) == files
    assert multiset(result) == multiset(loading.cleanup_all_days(sessions))
