"""End-to-end jobs: the retail star refresh and the daily media run.

Each is a plain function composing the operators; Spark schedules the
stages, and every write is one action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.combine import labelled_counts
from lakeforge.plans.media import jobs as media
from lakeforge.plans.media.loading import clean_rows
from lakeforge.plans.media.quality import quality_report, warehouse_models
from lakeforge.plans.retail import star
from lakeforge.plans.retail.reports import fact_null_key_audit
from lakeforge.session import run_dir
from lakeforge.sources.layers import layer_scan, layer_write, materialize
from lakeforge.sources.tables import MEDIA_TABLES, read_table

STAR_TABLES = ["dim_customer", "dim_product", "dim_calendar", "fact_sales"]
FACT_KEYS = ["id_client_dim", "id_produit_dim", "id_date_dim"]


class UnresolvedKeysError(ValueError):
    """The fact has rows whose customer, product or date lookup failed."""


def _publish_dimensions(spark: SparkSession, root: str, out_root: str, fmt: str) -> DataFrame:
    """Replace the three dimensions; returns the facts resolved against them as written."""
    layer_write(star.dim_customer(read_table(spark, root, "customer_extracts")), out_root,
                "star", "dim_customer", fmt)
    layer_write(star.dim_product(read_table(spark, root, "products")), out_root, "star",
                "dim_product", fmt)
    layer_write(star.dim_calendar(spark), out_root, "star", "dim_calendar", fmt)
    dims = {n: layer_scan(spark, out_root, "star", n, fmt) for n in STAR_TABLES[:3]}
    return star.resolved_facts(read_table(spark, root, "order_lines"),
                               read_table(spark, root, "shop_orders"), dims["dim_customer"],
                               dims["dim_product"], dims["dim_calendar"])


def retail_star_refresh(spark: SparkSession, root: str, out_root: str, fmt: str = "parquet",
                        strict: bool = False) -> DataFrame:
    """Rebuild the three dimensions, then the fact, each replacing its previous version.

    The fact is computed from the dimensions as written and numbered once.  Facts with a
    NULL key are not published: they go to ``fact_sales_rejects`` with the names of the
    missing keys as ``reason`` and keep their ``id_vente``, which leaves gaps in the
    published table.  With ``strict`` any such fact raises :class:`UnresolvedKeysError`
    with the three NULL counts before a fact is written; the dimensions already written
    stay.  Returns the row count of each table.
    """
    facts = star.fact_sales(_publish_dimensions(spark, root, out_root, fmt))
    if strict:
        audit = fact_null_key_audit(facts).first()
        if audit.null_client_keys or audit.null_product_keys or audit.null_date_keys:
            raise UnresolvedKeysError(
                f"fact_sales not written: {audit.null_client_keys} NULL client keys, "
                f"{audit.null_product_keys} NULL product keys, {audit.null_date_keys} NULL date keys")
    missing = F.concat_ws(", ", *[F.when(F.col(k).isNull(), k) for k in FACT_KEYS])
    layer_write(facts.withColumn("reason", missing).where("reason != ''"), out_root, "star",
                "fact_sales_rejects", fmt)
    layer_write(facts.dropna(subset=FACT_KEYS), out_root, "star", "fact_sales", fmt)
    return labelled_counts({n: layer_scan(spark, out_root, "star", n, fmt)
                            for n in [*STAR_TABLES, "fact_sales_rejects"]})


def media_daily_refresh(spark: SparkSession, root: str, out_root: str,
                        day: dt.date = dt.date(2024, 7, 1), load_ts=None) -> DataFrame:
    """Clean the day's staged sessions, publish staging views, core tables and
    marts, then write the data-test report (failed tests do not stop the run).

    A model that fails raises and stops the run.  Returns ``(layer, model,
    row_count)`` per published model.
    """
    load_ts = load_ts or dt.datetime.combine(day, dt.time(2, 0))
    as_of = day + dt.timedelta(days=1)
    tables = {t: read_table(spark, root, t) for t in MEDIA_TABLES}
    # Only the load day is rewritten; the other days are read in place.
    sessions = tables["viewing_sessions"]
    on_day = F.to_date("_loaded_at") == F.lit(day)
    clean_rows(sessions.where(on_day)).write.mode("overwrite").parquet(
        f"{out_root}/staging/viewing_sessions_{day.isoformat()}")
    tables["viewing_sessions"] = sessions.where(~on_day | F.col("_loaded_at").isNull()).unionByName(
        spark.read.parquet(f"{out_root}/staging/viewing_sessions_{day.isoformat()}"))
    w = media.MediaWarehouse(spark, root, load_ts=load_ts, as_of=as_of, tables=tables)
    published = []
    for name in media.STAGING:
        view = materialize(getattr(w, name)(), "staging", name, kind="view")
        published.append(("staging", name, view))
    for layer, names in [("core", media.CORE), ("marts", media.MARTS)]:
        for name in names:
            layer_write(getattr(w, name)(), out_root, layer, name)
            published.append((layer, name, layer_scan(spark, out_root, layer, name)))
    models = {n: df for _, n, df in published}
    report = quality_report(tables, {k: models[k] for k in warehouse_models(w)})
    layer_write(report, out_root, "tests", "quality_report")
    parts = [labelled_counts({name: df}, label="model").select(
        F.lit(layer).alias("layer"), "model", "row_count") for layer, name, df in published]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_star_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return retail_star_refresh(spark, root, run_dir(spark, "star"))


def media_daily_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return media_daily_refresh(spark, root, run_dir(spark, "media"))
