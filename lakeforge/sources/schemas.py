"""Declared schemas of the media tables (column order matters for CSV)."""

from __future__ import annotations

from pyspark.sql.types import StructType

MEDIA_SCHEMAS = {
    "users": ("id bigint, email string, username string, first_name string, last_name string, "
              "country string, age_group string, subscription_plan string, "
              "subscription_start date, subscription_end date, created_at timestamp_ntz, "
              "last_login timestamp_ntz, is_active boolean, payment_method string, "
              "device_preference string, _loaded_at timestamp_ntz"),
    "content": ("id bigint, title string, content_type string, genre string, subgenre string, "
                "release_year int, duration_minutes int, director string, main_actor string, "
                "imdb_rating decimal(3,1), content_rating string, is_original boolean, "
                "added_date date, available_countries array<string>, tags array<string>, "
                "description string, _loaded_at timestamp_ntz"),
    "episodes": ("id bigint, tv_show_id bigint, season_number int, episode_number int, "
                 "title string, duration_minutes int, release_date date, director string, "
                 "imdb_rating decimal(3,1), description string, _loaded_at timestamp_ntz"),
    "viewing_sessions": ("id bigint, user_id bigint, content_id bigint, "
                         "session_start timestamp_ntz, session_end timestamp_ntz, "
                         "duration_seconds int, platform string, device_type string, "
                         "quality string, completion_rate decimal(5,2), buffering_count int, "
                         "avg_bitrate int, city string, ip_address string, "
                         "_loaded_at timestamp_ntz"),
    "ratings": ("id bigint, user_id bigint, content_id bigint, rating int, "
                "rating_date timestamp_ntz, review_text string, helpful_count int, "
                "_loaded_at timestamp_ntz"),
    "subscription_events": ("id bigint, user_id bigint, event_type string, "
                            "event_date timestamp_ntz, previous_plan string, new_plan string, "
                            "amount decimal(10,2), currency string, payment_gateway string, "
                            "transaction_id string, _loaded_at timestamp_ntz"),
    "search_queries": ("id bigint, user_id bigint, query_text string, "
                       "search_date timestamp_ntz, results_count int, clicked_content_id bigint, "
                       "search_filters string, session_id string, _loaded_at timestamp_ntz"),
    "episode_viewing": ("id bigint, viewing_session_id bigint, episode_id bigint, user_id bigint, "
                        "start_time timestamp_ntz, end_time timestamp_ntz, duration_watched int, "
                        "completion_rate decimal(5,2), _loaded_at timestamp_ntz"),
}
# Text columns that hold JSON and are checked on load.
JSON_COLUMNS = {"search_queries": ["search_filters"]}


def media_schema(table: str) -> StructType:
    return StructType.fromDDL(MEDIA_SCHEMAS[table])
