"""How viewers watch: load peaks, returning viewers, watch time per plan, titles watched together
and where series lose their viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.overlap import most_similar
from lakeforge.operators.ranking import share_pct
from lakeforge.plans.media.staging import stg_viewing_sessions
from lakeforge.sources.tables import read_table

#: Parts into which the sessions of one viewer are dealt for the plan lookup.
VIEWER_PARTS = 8


def _month(moment: str) -> Column:
    return F.trunc(F.to_date(moment), "month")


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Largest number of sessions running at one instant of each day, and when first reached.

    A session includes its start and excludes its end.  Copies of a session count once, by
    the latest load.  Starts and ends are summed per instant; running totals are then taken
    within minutes, on top of the total of the minutes before.
    """
    kept = latest_per_key(
        sessions.where((F.col("duration_seconds") > 0) & F.col("session_start").isNotNull()).select(
            "id", "session_start", "duration_seconds", "_loaded_at"),
        ["id"], [F.col("_loaded_at").desc_nulls_first(), F.col("session_start"), F.col("duration_seconds")])
    start = F.col("session_start")
    end = start + F.make_dt_interval(secs=F.col("duration_seconds"))

    def change(at: Column, by: int) -> Column:
        return F.struct(at.cast("timestamp_ntz").alias("at"), F.lit(by).alias("change"))

    last_day = F.to_date(end - F.expr("interval '0.000001' second"))
    midnights = F.transform(F.sequence(F.to_date(start), last_day), lambda day: change(day, 0))
    changes = kept.select(F.explode(F.concat(F.array(change(start, 1), change(end, -1)), midnights)).alias("c")).groupBy(
        "c.at").agg(F.sum("c.change").alias("change")).withColumn("minute", F.date_trunc("minute", "at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    running = changes.withColumn("so_far", so_far).join(minutes, "minute").select(
        "at", (F.col("before") + F.col("so_far")).alias("running")).where("running > 0")
    return running.groupBy(F.to_date("at").alias("day")).agg(
        F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak")).select(
        "day", (-F.col("peak.less")).alias("peak_sessions"), F.col("peak.at").alias("peak_at"))


def viewer_retention(sessions: DataFrame) -> DataFrame:
    """Viewers who come back in each month after the month of their first session.

    Every month up to the latest session has a row, also without returning viewers.
    """
    visits = sessions.where("duration_seconds > 0 and user_id is not null and session_start is not null").select(
        "user_id", _month("session_start").alias("month")).distinct()
    active = visits.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id"))).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("viewers"))
    latest = F.max("month").over(Window.partitionBy(F.lit(0)))
    cohorts = active.withColumn("latest", latest).groupBy("cohort_month").agg(
        F.max("latest").alias("latest"),
        F.map_from_entries(F.collect_list(F.struct("month", "viewers"))).alias("viewers"))
    months = cohorts.select("cohort_month", "viewers", F.explode(F.sequence(
        "cohort_month", "latest", F.expr("interval 1 month"))).alias("month"))
    size = F.try_element_at("viewers", F.col("cohort_month"))
    back = F.coalesce(F.try_element_at("viewers", F.col("month")), F.lit(0))
    return months.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"), back.alias("active_viewers"),
        share_pct(back, size, 1).cast("decimal(5,1)").alias("retention_pct"))


def plan_periods(events: DataFrame) -> DataFrame:
    """(user_id, plan, since, until): which plan each billing event puts in force, and for how long.

    Failed payments and undated events change nothing; of events at one instant the greatest id counts.
    """
    following = Window.partitionBy("user_id").orderBy("event_date", "id")
    return events.where(~F.col("event_type").eqNullSafe("payment_failed") & F.col("event_date").isNotNull()).select(
        "user_id", F.col("new_plan").alias("plan"), F.col("event_date").alias("since"),
        F.lead("event_date").over(following).alias("until")).where("until is null or since < until")


def watch_time_by_plan_in_force(sessions_stg: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions, viewers and watch time per month and plan held when each session started.

    Sessions before a viewer's first event and after a cancellation have no plan.
    """
    part = F.pmod(F.xxhash64("viewing_session_id"), F.lit(VIEWER_PARTS)).cast("int")
    sessions = sessions_stg.select("user_id", "session_start", "duration_seconds", part.alias("part")).alias("s")
    periods = plan_periods(events).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(VIEWER_PARTS - 1)))).alias("p")
    held = sessions.join(periods, F.expr(
        "s.user_id = p.user_id and s.part = p.part and p.since <= s.session_start "
        "and (p.until is null or s.session_start < p.until)"), "left")
    return held.groupBy(_month("session_start").alias("watch_month"), "plan").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("s.user_id").alias("viewers"),
        F.sum("duration_seconds").alias("watch_time_seconds"))


def also_watched_titles(sessions: DataFrame, content: DataFrame, k: int = 10) -> DataFrame:
    """For each watched title of the catalogue, the ``k`` titles that share most of its audience.

    All viewers and titles count.  Titles are told apart by id, and repeated sessions of a
    viewer change nothing.
    """
    known = stg_viewing_sessions(sessions).join(content.select(F.col("id").alias("content_id")), "content_id", "left_semi")
    return most_similar(known, "user_id", "content_id", k).select(
        F.col("item").alias("content_id"), "rank", F.col("similar").alias("similar_content_id"),
        F.col("shared").alias("shared_viewers"), "similarity")


def series_drop_off(episodes: DataFrame, episode_viewing: DataFrame) -> DataFrame:
    """Viewers of each episode, how many also saw the next one, and how many saw none after it.

    Episodes of a show follow season, number and id.  A viewer counts once for an episode,
    whatever the order of watching; unknown episodes are ignored.
    """
    order = Window.partitionBy("tv_show_id").orderBy("season_number", "episode_number", "id")
    numbered = episodes.select("tv_show_id", F.row_number().over(order).alias("position"), F.col("id").alias("episode_id"),
                               "season_number", "episode_number")
    seen = episode_viewing.where("duration_watched > 0 and user_id is not null").select("episode_id", "user_id").distinct()
    following = F.lead("position").over(Window.partitionBy("tv_show_id", "user_id").orderBy("position"))
    steps = seen.join(numbered.select("tv_show_id", "position", "episode_id"), "episode_id").withColumn("following", following)
    counts = steps.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("following") == F.col("position") + 1).alias("continued_viewers"),
        F.count_if(F.col("following").isNull()).alias("stopped_viewers"))
    return numbered.join(counts, "episode_id", "left").select(
        "tv_show_id", "position", "episode_id", "season_number", "episode_number",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("viewers", "continued_viewers", "stopped_viewers")])


def peak_concurrent_sessions_job(spark, root):
    return peak_concurrent_sessions(read_table(spark, root, "viewing_sessions"))


def viewer_retention_job(spark, root):
    return viewer_retention(read_table(spark, root, "viewing_sessions"))


def watch_time_by_plan_in_force_job(spark, root):
    return watch_time_by_plan_in_force(stg_viewing_sessions(read_table(spark, root, "viewing_sessions")),
                                       read_table(spark, root, "subscription_events"))


def also_watched_titles_job(spark, root):
    return also_watched_titles(read_table(spark, root, "viewing_sessions"), read_table(spark, root, "content"))


def series_drop_off_job(spark, root):
    return series_drop_off(read_table(spark, root, "episodes"), read_table(spark, root, "episode_viewing"))
