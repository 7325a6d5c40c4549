"""Every job on empty tables: no failure, and the documented empty results."""

import pytest

from lakeforge.plans.media import jobs as media
from lakeforge.plans.media import quality
from lakeforge.plans.medallion import jobs as lake
from lakeforge.sources.tables import MEDIA_TABLES, RETAIL_TABLES, read_table

SKIP = {"scd2_initial_job"}  # needs at least one extract to pick the earliest


@pytest.fixture(scope="module")
def empty_root(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for t in MEDIA_TABLES + RETAIL_TABLES:
        read_table(spark, sf0001, t).limit(0).write.parquet(f"{root}/{t}.parquet")
    return root


def test_empty_results(spark, empty_root):
    kpis = media.platform_kpis_job(spark, empty_root).collect()
    assert len(kpis) == 1 and float(kpis[0].total_hours_watched) == 0.0
    assert kpis[0].avg_rating == 0.0 and kpis[0].avg_completion == 0.0
    assert lake.best_revenue_day_job(spark, empty_root).count() == 0
    assert lake.busiest_day_job(spark, empty_root).count() == 0
    period = lake.gold_period_job(spark, empty_root).first()
    assert period.nb_jours == 0 and period.premier_jour is None
    census = dict(quality.dataset_census_job(spark, empty_root).collect())
    assert census["total"] == 0 and census["total_tables_only"] == 0
    report = quality.quality_report_job(spark, empty_root).collect()
    assert len(report) == 44 and all(r.status == "pass" for r in report)
