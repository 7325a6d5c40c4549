"""Declared data rules of the media source and the warehouse's data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import quality as Q
from lakeforge.plans.media.jobs import MediaWarehouse
from lakeforge.session import run_dir
from lakeforge.sources.tables import MEDIA_TABLES, read_table

# Columns the media source declares NOT NULL, per table.
REQUIRED = {
    "users": ["id", "email", "username", "country", "subscription_plan", "subscription_start"],
    "content": ["id", "title", "content_type", "genre", "duration_minutes"],
    "viewing_sessions": ["id", "user_id", "content_id", "session_start", "duration_seconds",
                         "platform", "device_type"],
    "ratings": ["id", "user_id", "content_id", "rating"],
    "subscription_events": ["id", "user_id", "event_type"],
    "search_queries": ["id", "query_text"],
    "episodes": ["id", "tv_show_id", "season_number", "episode_number", "title",
                 "duration_minutes"],
    "episode_viewing": ["id", "episode_id", "user_id", "start_time", "duration_watched"],
}
# Keys the media source declares unique.
UNIQUE = [(t, ["id"]) for t in MEDIA_TABLES] + [
    ("users", ["email"]), ("users", ["username"]), ("ratings", ["user_id", "content_id"]),
    ("episodes", ["tv_show_id", "season_number", "episode_number"])]
# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("viewing_sessions", "user_id", "users", "id"),
    ("ratings", "user_id", "users", "id"),
    ("subscription_events", "user_id", "users", "id"),
    ("search_queries", "user_id", "users", "id"),
    ("episode_viewing", "user_id", "users", "id"),
    ("viewing_sessions", "content_id", "content", "id"),
    ("ratings", "content_id", "content", "id"),
    ("search_queries", "clicked_content_id", "content", "id"),
    ("episodes", "tv_show_id", "content", "id"),
    ("episode_viewing", "viewing_session_id", "viewing_sessions", "id"),
    ("episode_viewing", "episode_id", "episodes", "id"),
]
# Allowed values of the enumerated columns.
ACCEPTED = [
    ("users", "age_group", ["13-17", "18-24", "25-34", "35-44", "45-54", "55+"]),
    ("users", "subscription_plan", ["free_trial", "basic", "standard", "premium", "family"]),
    ("content", "content_type", ["movie", "tv_show", "documentary", "short_film", "original"]),
    ("content", "content_rating", ["G", "PG", "PG-13", "R", "NC-17"]),
    ("viewing_sessions", "platform", ["web", "mobile_ios", "mobile_android", "smart_tv",
                                      "game_console", "tablet"]),
    ("viewing_sessions", "device_type", ["desktop", "laptop", "phone", "tablet", "tv",
                                         "console"]),
    ("viewing_sessions", "quality", ["SD", "HD", "Full HD", "4K", "HDR"]),
    ("subscription_events", "event_type", ["subscription_start", "upgrade", "downgrade",
                                           "cancellation", "renewal", "payment_failed"]),
]
RELEASE_YEAR_MAX = 2024


def _between(c: str, lo, hi):
    return ~F.col(c).between(lo, hi)


def range_rules() -> dict[str, dict]:
    """Range, positivity and length rules: table -> {rule: (column, violation)}."""
    return {
        "content": {"release_year": ("release_year", _between("release_year", 1900, RELEASE_YEAR_MAX)),
                    "content_duration": ("duration_minutes", F.col("duration_minutes") <= 0),
                    "content_score": ("imdb_rating", _between("imdb_rating", 0, 10))},
        "viewing_sessions": {"session_duration": ("duration_seconds", F.col("duration_seconds") <= 0),
                             "session_completion": ("completion_rate", _between("completion_rate", 0, 100))},
        "episodes": {"episode_score": ("imdb_rating", _between("imdb_rating", 0, 10))},
        "episode_viewing": {"episode_completion": ("completion_rate", _between("completion_rate", 0, 100))},
        "ratings": {"rating_value": ("rating", _between("rating", 1, 5))},
        "users": {"country_length": ("country", F.char_length("country") > 3)},
    }

def source_not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.check_not_null(tables[t], cols, t) for t, cols in REQUIRED.items()])


def source_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.check_unique(tables[t], cols, t) for t, cols in UNIQUE])


def source_orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.check_relationships(tables[c], fk, tables[p], pk, f"{c}.{fk}",
                                              f"{p}.{pk}")
                        for c, fk, p, pk in RELATIONSHIPS])


def source_enum_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.check_accepted_values(tables[t], c, vals, t)
                        for t, c, vals in ACCEPTED])


def source_range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.check_bounds(tables[t], rules, t) for t, rules in range_rules().items()])


def dataset_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, four subset counts, and two totals (one adds the subsets)."""
    users = tables["users"].agg(F.count(F.lit(1)).alias("users"),
                                F.count_if(F.col("is_active") == F.lit(True)).alias("active_users"))
    ctype = F.col("content_type")
    content = tables["content"].agg(F.count(F.lit(1)).alias("content"),
                                    F.count_if(ctype == "movie").alias("movies"),
                                    F.count_if(ctype == "tv_show").alias("tv_shows"),
                                    F.count_if(ctype == "documentary").alias("documentaries"))
    frames = [users.select(F.explode(F.array(
        F.struct(F.lit("users").alias("metric"), F.col("users").alias("count")),
        F.struct(F.lit("active_users").alias("metric"), F.col("active_users").alias("count"))))
        .alias("r")).select("r.*"),
        content.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("count"))
            for m in ["content", "movies", "tv_shows", "documentaries"]])).alias("r")).select("r.*")]
    for t in ["viewing_sessions", "ratings", "subscription_events", "search_queries",
              "episodes", "episode_viewing"]:
        frames.append(tables[t].agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(t).alias("metric"), "count"))
    metrics = Q.union_all(frames)
    table_names = set(MEDIA_TABLES)
    totals = metrics.agg(
        F.sum("count").cast("long").alias("total"),
        F.sum(F.when(F.col("metric").isin(*table_names), F.col("count"))).cast("long")
        .alias("total_tables_only"))
    total_rows = totals.select(F.explode(F.array(
        F.struct(F.lit("total").alias("metric"), F.col("total").alias("count")),
        F.struct(F.lit("total_tables_only").alias("metric"),
                 F.col("total_tables_only").alias("count")))).alias("r")).select("r.*")
    return metrics.unionByName(total_rows)


def quality_report(tables: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """Failures per declared data test; a failing test is reported, never raised.

    One count per key serves its NULL and uniqueness tests, so each dimension is built
    once.  The other NULL tests of a table share one aggregate; relationship tests
    aggregate by key before their anti-join.
    """
    keys = dict.fromkeys(MEDIA_TABLES, "id") | {"dim_users": "user_key", "dim_content": "content_key"}
    not_null = {"viewing_sessions": ["user_id", "content_id"], "ratings": ["user_id", "content_id"],
                "subscription_events": ["user_id"], "episodes": ["tv_show_id"],
                "mart_user_engagement": ["engagement_date", "daily_active_users"],
                "mart_content_performance": ["content_id", "watch_time_rank"],
                "mart_subscription_analytics": ["user_id", "event_type", "event_date"]}
    frames = {**tables, **models}
    parts = []
    for name, column in keys.items():
        parts.append(Q.key_counts(frames[name], column).select(
            "test_type", F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "failures"))
    for name, cols in not_null.items():
        parts.append(Q.null_counts(frames[name], cols).select(
            F.lit("not_null").alias("test_type"), F.lit(name).alias("table_name"),
            F.col("column").alias("column_name"), "failures"))
    for c, fk, p, pk in RELATIONSHIPS:
        rel = Q.check_relationships(tables[c], fk, tables[p], pk, c, p)
        parts.append(rel.select(F.lit("relationships").alias("test_type"),
                                F.lit(c).alias("table_name"), F.lit(fk).alias("column_name"),
                                F.col("orphan_rows").alias("failures")))
    report = Q.union_all(parts).withColumn("failures", F.col("failures").cast("long"))
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def warehouse_models(w: MediaWarehouse) -> dict[str, DataFrame]:
    return {"mart_user_engagement": w.mart_user_engagement(),
            "mart_content_performance": w.mart_content_performance(),
            "mart_subscription_analytics": w.mart_subscription_analytics(),
            "dim_users": w.dim_users(), "dim_content": w.dim_content()}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in MEDIA_TABLES}


def source_not_null_violations_job(spark, root):
    return source_not_null_violations(_tables(spark, root))


def source_duplicate_keys_job(spark, root):
    return source_duplicate_keys(_tables(spark, root))


def source_orphan_keys_job(spark, root):
    return source_orphan_keys(_tables(spark, root))


def source_enum_violations_job(spark, root):
    return source_enum_violations(_tables(spark, root))


def source_range_violations_job(spark, root):
    return source_range_violations(_tables(spark, root))


def dataset_census_job(spark, root):
    return dataset_census(_tables(spark, root))


def quality_report_job(spark, root):
    """Runs the tests, writes the report table, returns it as written."""
    report = quality_report(_tables(spark, root), warehouse_models(MediaWarehouse(spark, root)))
    path = f"{run_dir(spark, 'quality')}/quality_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
