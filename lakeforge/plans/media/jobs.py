"""``(spark, root)`` entry points of the media warehouse.

``MediaWarehouse`` reads the eight media tables under ``root`` and defines
every staging view, core table, mart and report lazily on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans.media import core, marts, reports, staging
from lakeforge.sources.tables import read_table


class MediaWarehouse:
    def __init__(self, spark: SparkSession, root: str, load_ts=core.LOAD_TS,
                 as_of=core.AS_OF, tables: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.load_ts, self.as_of = spark, root, load_ts, as_of
        self._tables = dict(tables or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    # staging
    def stg_users(self):
        return staging.stg_users(self.raw("users"))

    def stg_viewing_sessions(self):
        return staging.stg_viewing_sessions(self.raw("viewing_sessions"))

    def stg_content(self):
        return staging.stg_content(self.raw("content"))

    def stg_ratings(self):
        return staging.stg_ratings(self.raw("ratings"))

    def stg_subscription_events(self):
        return staging.stg_subscription_events(self.raw("subscription_events"))

    def stg_search_queries(self):
        return staging.stg_search_queries(self.raw("search_queries"))

    def stg_episodes(self):
        return staging.stg_episodes(self.raw("episodes"))

    def stg_episode_viewing(self):
        return staging.stg_episode_viewing(self.raw("episode_viewing"))

    # core
    def dim_users(self):
        return core.dim_users(self.stg_users(), self.raw("viewing_sessions"),
                              self.raw("subscription_events"), self.as_of,
                              load_ts=self.load_ts)

    def dim_content(self):
        return core.dim_content(self.raw("content"), self.stg_viewing_sessions(),
                                self.raw("ratings"), self.load_ts)

    def dim_observed_dates(self):
        return core.dim_observed_dates(self.raw("viewing_sessions"))

    def dim_platform(self):
        return core.dim_platform(self.stg_viewing_sessions())

    def fact_viewing_sessions(self):
        return core.fact_viewing_sessions(self.stg_viewing_sessions(), self.load_ts)

    def fact_ratings(self):
        return core.fact_ratings(self.stg_ratings())

    # marts
    def mart_user_engagement(self):
        return marts.mart_user_engagement(self.stg_viewing_sessions(), self.stg_users(),
                                          self.load_ts)

    def mart_content_performance(self):
        return marts.mart_content_performance(self.stg_viewing_sessions(), self.stg_content(),
                                              self.load_ts)

    def mart_subscription_analytics(self):
        return marts.mart_subscription_analytics(self.stg_subscription_events(), self.load_ts)


STAGING = ["stg_users", "stg_viewing_sessions", "stg_content", "stg_ratings",
           "stg_subscription_events", "stg_search_queries", "stg_episodes", "stg_episode_viewing"]
CORE = ["dim_users", "dim_content", "dim_observed_dates", "dim_platform",
        "fact_viewing_sessions", "fact_ratings"]
MARTS = ["mart_user_engagement", "mart_content_performance", "mart_subscription_analytics"]


def stg_users_job(spark, root):
    return MediaWarehouse(spark, root).stg_users()


def stg_viewing_sessions_job(spark, root):
    return MediaWarehouse(spark, root).stg_viewing_sessions()


def stg_content_job(spark, root):
    return MediaWarehouse(spark, root).stg_content()


def stg_ratings_job(spark, root):
    return MediaWarehouse(spark, root).stg_ratings()


def stg_subscription_events_job(spark, root):
    return MediaWarehouse(spark, root).stg_subscription_events()


def stg_search_queries_job(spark, root):
    return MediaWarehouse(spark, root).stg_search_queries()


def stg_episodes_job(spark, root):
    return MediaWarehouse(spark, root).stg_episodes()


def stg_episode_viewing_job(spark, root):
    return MediaWarehouse(spark, root).stg_episode_viewing()


def dim_users_job(spark, root):
    return MediaWarehouse(spark, root).dim_users()


def dim_content_job(spark, root):
    return MediaWarehouse(spark, root).dim_content()


def dim_observed_dates_job(spark, root):
    return MediaWarehouse(spark, root).dim_observed_dates()


def dim_platform_job(spark, root):
    return MediaWarehouse(spark, root).dim_platform()


def fact_viewing_sessions_job(spark, root):
    return MediaWarehouse(spark, root).fact_viewing_sessions()


def fact_ratings_job(spark, root):
    return MediaWarehouse(spark, root).fact_ratings()


def mart_user_engagement_job(spark, root):
    return MediaWarehouse(spark, root).mart_user_engagement()


def mart_content_performance_job(spark, root):
    return MediaWarehouse(spark, root).mart_content_performance()


def mart_subscription_analytics_job(spark, root):
    return MediaWarehouse(spark, root).mart_subscription_analytics()


def content_watch_stats_job(spark, root):
    w = MediaWarehouse(spark, root)
    return marts.content_watch_stats(w.stg_viewing_sessions(), w.stg_content())


def daily_engagement_job(spark, root):
    return reports.daily_engagement(read_table(spark, root, "viewing_sessions"))


def popular_content_job(spark, root):
    return reports.popular_content(read_table(spark, root, "content"),
                                   read_table(spark, root, "viewing_sessions"),
                                   read_table(spark, root, "ratings"))


def platform_kpis_job(spark, root):
    return reports.platform_kpis(read_table(spark, root, "viewing_sessions"),
                                 read_table(spark, root, "ratings"))


def distinct_viewers_job(spark, root):
    return reports.distinct_viewers(read_table(spark, root, "viewing_sessions"))


def active_users_job(spark, root):
    return reports.active_users(MediaWarehouse(spark, root).stg_users())


def plan_distribution_job(spark, root):
    return reports.plan_distribution(MediaWarehouse(spark, root).stg_users())


def top_content_job(spark, root):
    return reports.top_content(read_table(spark, root, "content"),
                               read_table(spark, root, "viewing_sessions"))


def recent_engagement_job(spark, root):
    return reports.recent_engagement(read_table(spark, root, "viewing_sessions"))


def top_rated_content_job(spark, root):
    return reports.top_rated_content(read_table(spark, root, "content"))


def sessions_of_content_type_job(spark, root):
    return reports.sessions_of_content_type(read_table(spark, root, "viewing_sessions"),
                                            read_table(spark, root, "content"))


def session_completion_job(spark, root):
    return reports.session_completion(read_table(spark, root, "viewing_sessions"),
                                      read_table(spark, root, "content"))


def episode_completion_job(spark, root):
    return reports.episode_completion(read_table(spark, root, "episode_viewing"),
                                      read_table(spark, root, "episodes"))


def approx_daily_active_users_job(spark, root):
    return reports.approx_daily_active_users(read_table(spark, root, "viewing_sessions"))


def approx_content_viewers_job(spark, root):
    return reports.approx_content_viewers(MediaWarehouse(spark, root).stg_viewing_sessions())
