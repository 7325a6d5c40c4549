import pytest

from lakeforge.plans.media import quality
from lakeforge.plans.sqlfiles import reference_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = ["source_not_null_violations", "source_orphan_keys", "source_enum_violations",
         "source_range_violations", "dataset_census", "source_duplicate_keys"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of_spark(getattr(quality, f"{name}_job")(spark, sf001))
    want = rows_of_duck(duck(sf001), reference_sql("lakeforge.plans.media", name))
    assert_same_rows(got, want)


def test_quality_report_never_raises_and_flags_failures(spark, sf001):
    rows = quality.quality_report_job(spark, sf001).collect()
    assert len(rows) == 44
    by_test = {(r.test_type, r.table_name, r.column_name): r for r in rows}
    assert by_test[("unique", "users", "id")].status == "fail"
    assert by_test[("unique", "dim_users", "user_key")].failures == 0
    assert all((r.failures == 0) == (r.status == "pass") for r in rows)
