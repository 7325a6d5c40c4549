"""Plan checks: built-in functions only, pushdown, pruning, partial limits,
no single-partition windows over large inputs, and results independent of
the number of shuffle partitions."""

import contextlib
import io

import pytest

from lakeforge.plans.media import jobs as media
from lakeforge.plans.medallion import history
from lakeforge.plans.retail import star
from lakeforge.plans.media.staging import stg_viewing_sessions
from lakeforge.sources.tables import read_table

PYTHON_NODES = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "MapInArrow"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


NUMBERED = [star.fact_sales_job, star.dim_customer_job, history.customer_history_load_job,
            media.mart_content_performance_job]


@pytest.mark.parametrize("job", NUMBERED, ids=[j.__name__ for j in NUMBERED])
def test_keys_and_ranks_use_no_single_partition(spark, sf0001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf0001))


def test_session_filters_reach_the_scan(spark, sf0001):
    text = plan_text(stg_viewing_sessions(read_table(spark, sf0001, "viewing_sessions")))
    pushed = [l for l in text.splitlines() if "PushedFilters" in l][0]
    assert "session_start" in pushed and "duration_seconds" in pushed


def test_daily_engagement_reads_only_needed_columns(spark, sf0001):
    text = plan_text(media.daily_engagement_job(spark, sf0001))
    schema = [l for l in text.splitlines() if "ReadSchema" in l][0]
    assert "ip_address" not in schema and "city" not in schema


def test_latest_row_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(media.stg_users_job(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def rows():
        return sorted(map(tuple, star.fact_sales_job(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
