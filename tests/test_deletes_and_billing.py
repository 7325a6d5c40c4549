import datetime as dt

import pytest

from lakeforge.plans.media import billing, searches, title_deletes
from lakeforge.plans.retail import deletes
from lakeforge.plans.sqlfiles import reference_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("lakeforge.plans.media", "content_delete_cascade", title_deletes.content_delete_cascade_job),
    ("lakeforge.plans.retail", "retail_delete_cascade", deletes.retail_delete_cascade_job),
    ("lakeforge.plans.media", "subscription_revenue", billing.subscription_revenue_job),
    ("lakeforge.plans.media", "subscriber_movements", billing.subscriber_movements_job),
    ("lakeforge.plans.media", "search_effectiveness", searches.search_effectiveness_job),
]


@pytest.mark.parametrize("package,name,job", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, package, name, job):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck(sf001), reference_sql(package, name)))


def ids(df, column="id"):
    return sorted(r[column] for r in df.collect())


def test_deleted_title_takes_every_level_with_it(spark):
    tables = {
        "content": spark.createDataFrame([(1, []), (2, ["FR"]), (3, None)], "id long, available_countries array<string>"),
        "viewing_sessions": spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 1), (13, 2), (14, 99)],
                                                  "id long, content_id long"),
        "ratings": spark.createDataFrame([(20, 1), (21, 2)], "id long, content_id long"),
        "episodes": spark.createDataFrame([(30, 3), (31, 2)], "id long, tv_show_id long"),
        "episode_viewing": spark.createDataFrame(
            [(40, 30, None), (41, 31, 10), (42, 31, 13), (43, None, None), (44, 31, 11)],
            "id long, episode_id long, viewing_session_id long"),
        "search_queries": spark.createDataFrame([(50, 1), (51, 2), (52, None), (53, 99)],
                                                "id long, clicked_content_id long")}
    gone = title_deletes.unavailable_titles(tables["content"])
    after = title_deletes.content_delete_cascade(tables, gone.union(spark.createDataFrame([(99,)], "id long")))
    assert {t: ids(df) for t, df in after.items()} == {
        "content": [2], "viewing_sessions": [11, 12, 13, 14], "ratings": [21], "episodes": [31],
        "episode_viewing": [42, 43, 44], "search_queries": [50, 51, 52, 53]}
    assert {r.id: r.clicked_content_id for r in after["search_queries"].collect()} == {50: None, 51: 2, 52: None, 53: 99}


def test_retail_deletes_leave_no_orphans_and_a_rerun_removes_nothing(spark):
    extracts = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-01"), (1, "2025-02-01"), (3, "2025-02-01")],
                                     "client_id long, extract_date string")
    products = spark.createDataFrame([(7,), (8,)], "produit_id long")
    orders = spark.createDataFrame([(100, 1), (101, 2), (102, 3), (103, 3)], "id_commande long, id_client long")
    lines = spark.createDataFrame([(1, 100, 7), (2, 100, 9), (3, 101, 7), (4, 102, 8), (5, 999, 8)],
                                  "id_ligne long, id_commande long, id_produit long")
    after = deletes.retail_delete_cascade(extracts, products, orders, lines)
    assert ids(after["shop_orders"], "id_commande") == [100, 102, 103]
    assert ids(after["order_lines"], "id_ligne") == [1, 4]
    again = deletes.retail_delete_cascade(extracts, *after.values())
    assert {t: df.count() for t, df in again.items()} == {t: df.count() for t, df in after.items()}
    more = deletes.retail_delete_cascade(extracts, products, orders, lines,
                                         spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([(8,)], "id long"))
    assert ids(more["products"], "produit_id") == [7] and ids(more["order_lines"], "id_ligne") == []
    assert ids(more["shop_orders"], "id_commande") == [102, 103]


def test_subscriber_balance_tells_new_from_returning(spark):
    def on(month, day=1):
        return dt.datetime(2024, month, day)

    events = [(1, 7, "subscription_start", on(1)), (2, 7, "cancellation", on(2)), (3, 7, "renewal", on(4)),
              (4, 8, "subscription_start", on(1, 5)), (5, 8, "cancellation", on(1, 9)), (6, 8, "upgrade", on(4, 2)),
              (8, 9, "cancellation", on(4)), (7, 9, "subscription_start", on(4)), (9, 6, "payment_failed", on(6)),
              (10, 6, "renewal", None), (1, 7, "subscription_start", on(1))]
    rows = spark.createDataFrame(events, "id long, user_id long, event_type string, event_date timestamp_ntz")
    found = [tuple(r)[1:6] for r in billing.subscriber_movements(rows).orderBy("month").collect()]
    assert found == [(0, 1, 0, 0, 1), (1, 0, 0, 1, 0), (0, 0, 0, 0, 0), (0, 0, 2, 0, 2)]
    assert billing.subscriber_movements(rows.limit(0)).collect() == []


def test_search_is_watched_from_its_own_moment_for_seven_days(spark):
    """Searches made up for this test."""
    def at(day, hour=0):
        return dt.datetime(2024, 5, day, hour)

    queries = spark.createDataFrame(
        [(1, 7, " Atlas\t film ", at(1), 3, 50), (2, 7, "atlas FILM", at(2), 0, 50), (2, 7, "atlas FILM", at(2), 0, 50),
         (3, None, "atlas film", at(1), None, 50), (4, 8, "atlas film", None, 1, 50), (5, 8, "", at(1), 0, None)],
        "id long, user_id long, query_text string, search_date timestamp_ntz, results_count int, clicked_content_id long")
    sessions = spark.createDataFrame([(7, 50, at(8), 60), (7, 50, at(1, 1), 0), (8, 50, at(2), 60), (7, 51, at(2), 60)],
                                     "user_id long, content_id long, session_start timestamp_ntz, duration_seconds int")
    assert sorted(map(tuple, searches.search_effectiveness(queries, sessions).collect())) == [
        ("", 1, 1, 1, 0, 0), ("atlas film", 4, 2, 1, 4, 1)]
    more = sessions.union(spark.createDataFrame([(7, 50, at(1), 5)], sessions.schema))
    assert searches.search_effectiveness(queries, more).where("term > ''").first().watched_searches == 2
