import os

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import pipelines
from lakeforge.plans.retail import star
from lakeforge.sources.tables import read_table


def resolvable_copy(spark, root, out):
    """The retail tables without orders of unknown customers or lines of unknown products."""
    extracts = read_table(spark, root, "customer_extracts")
    products = read_table(spark, root, "products")
    orders = read_table(spark, root, "shop_orders").join(
        extracts.select(F.col("client_id").alias("id_client")).distinct(), "id_client", "left_semi")
    lines = read_table(spark, root, "order_lines").join(
        products.select(F.col("produit_id").alias("id_produit")), "id_produit", "left_semi")
    for name, df in [("customer_extracts", extracts), ("products", products),
                     ("shop_orders", orders), ("order_lines", lines)]:
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_strict_star_refresh_refuses_unresolved_keys(spark, sf001, scratch):
    with pytest.raises(pipelines.UnresolvedKeysError, match="NULL client keys"):
        pipelines.retail_star_refresh(spark, sf001, f"{scratch}/wh", strict=True)
    assert os.path.exists(f"{scratch}/wh/star/dim_customer")
    assert not os.path.exists(f"{scratch}/wh/star/fact_sales")
    assert not os.path.exists(f"{scratch}/wh/star/fact_sales_rejects")


def test_facts_with_unknown_keys_are_set_aside_with_their_number(spark, sf001, scratch):
    counts = dict(pipelines.retail_star_refresh(spark, sf001, f"{scratch}/wh").collect())
    kept, rejected = (spark.read.parquet(f"{scratch}/wh/star/{t}") for t in ("fact_sales", "fact_sales_rejects"))
    assert kept.where(" or ".join(f"{k} is null" for k in pipelines.FACT_KEYS)).isEmpty()
    for row in rejected.collect():
        assert row.reason == ", ".join(k for k in pipelines.FACT_KEYS if row[k] is None) != ""
    both = kept.unionByName(rejected.drop("reason"))
    assert sorted(both.collect()) == sorted(star.fact_sales_job(spark, sf001).collect())
    assert counts["fact_sales_rejects"] == rejected.count() > 0


def test_media_daily_refresh_publishes_every_model(spark, sf0001, scratch):
    rows = pipelines.media_daily_refresh(spark, sf0001, f"{scratch}/media").collect()
    assert [(r.layer, r.model) for r in rows][:1] == [("staging", "stg_users")]
    assert len(rows) == 17 and {r.layer for r in rows} == {"staging", "core", "marts"}
    report = spark.read.parquet(f"{scratch}/media/tests/quality_report")
    assert report.count() == 44
    assert spark.table("staging_stg_users").count() == [r.row_count for r in rows
                                                        if r.model == "stg_users"][0]
