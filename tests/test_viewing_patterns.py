"""Viewing patterns against their reference SQL and on small made-up sessions."""

import datetime as dt

import pytest

from lakeforge.operators.overlap import most_similar
from lakeforge.plans.media import viewing_patterns as patterns
from lakeforge.plans.sqlfiles import reference_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = ["peak_concurrent_sessions", "viewer_retention", "watch_time_by_plan_in_force", "also_watched_titles", "series_drop_off"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(patterns, f"{name}_job")
    assert_same_rows(rows_of_spark(job(spark, sf001)),
                     rows_of_duck(duck(sf001), reference_sql("lakeforge.plans.media", name)))


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_peak_carries_over_midnight_and_ends_are_excluded(spark):
    rows = [(1, at(1, 23), 7200, None), (2, at(1, 23, 30), 3600, None), (2, at(1, 9), 60, at(1, 10)),
            (3, at(2, 1), 600, None), (4, at(2, 5), 0, None), (5, at(4, 0), 60, None), (6, None, 60, None)]
    sessions = spark.createDataFrame(
        rows, "id long, session_start timestamp_ntz, duration_seconds int, _loaded_at timestamp_ntz")
    found = {r.day.day: (r.peak_sessions, r.peak_at) for r in patterns.peak_concurrent_sessions(sessions).collect()}
    assert found == {1: (2, at(1, 23, 30)), 2: (2, at(2, 0)), 4: (1, at(4, 0))}


def test_plan_periods_ignore_failed_payments_and_repeats(spark):
    events = spark.createDataFrame(
        [(1, 7, "start", at(1, 0), "basic"), (1, 7, "start", at(1, 0), "basic"), (2, 7, "payment_failed", at(2, 0), "x"),
         (4, 7, "upgrade", at(3, 0), "family"), (3, 7, "upgrade", at(3, 0), "solo"), (5, 7, "cancel", at(5, 0), None),
         (6, 7, "start", None, "lost")],
        "id long, user_id long, event_type string, event_date timestamp_ntz, new_plan string")
    found = sorted((r.since, r.until, r.plan) for r in patterns.plan_periods(events).collect())
    assert found == [(at(1, 0), at(3, 0), "basic"), (at(3, 0), at(5, 0), "family"), (at(5, 0), None, None)]


def test_overlap_counts_very_active_members_in_parts(spark):
    """Made-up memberships: one member holds every item; small parts change no result."""
    rows = [(m, i) for m in range(30) for i in range(60) if m == 0 or (m * 7 + i * i) % 11 < 3] + [(1, 5), (1, 5), (None, 5), (2, None)]
    held = spark.createDataFrame(rows, "member long, item long")
    members = {i: {m for m, j in rows if j == i and m is not None} for i in range(60)}
    want = []
    for a in range(60):
        scored = sorted((-len(members[a] & members[b]) / len(members[a] | members[b]), b) for b in range(60) if b != a)
        want += [(a, r, b, len(members[a] & members[b]), -s) for r, (s, b) in enumerate(scored[:4], 1)]
    for part_items in (500, 7):
        assert sorted(map(tuple, most_similar(held, "member", "item", 4, part_items).collect())) == want
