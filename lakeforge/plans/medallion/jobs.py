"""Entry points of the lakehouse: each takes ``(spark, root)``.

``root`` holds the retail source tables.  Jobs that publish tables write
them below a fresh run folder inside the shared folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.combine import combine_one_row, labelled_counts
from lakeforge.plans.medallion import layers as L
from lakeforge.plans.retail.star import RetailStar, order_lines_enriched
from lakeforge.session import run_dir
from lakeforge.sources.layers import layer_scan, layer_write
from lakeforge.sources.tables import read_table

BRONZE = ["bronze_clients", "bronze_produits", "bronze_ventes"]
SILVER = ["silver_customers", "silver_products", "silver_sales"]
REPORTS = ["gold_global_kpis", "gold_period", "top_revenue_days", "best_revenue_day",
           "busiest_day"]


def medallion_refresh(spark: SparkSession, root: str, out_root: str,
                      load_ts=L.LOAD_TS, fmt: str = "parquet") -> DataFrame:
    """Bronze, then silver, gold and report tables; each layer reads the one before.

    Every table is overwritten in full.  Returns ``(layer, table_name,
    row_count)`` for each written table, counted from the written files.
    """
    lake = L.Lakehouse(spark, root, load_ts)
    for name in BRONZE:
        layer_write(getattr(lake, name), out_root, "bronze", name, fmt)
    bronze = {n: layer_scan(spark, out_root, "bronze", n, fmt) for n in BRONZE}
    silver_defs = {
        "silver_customers": L.silver_customers(bronze["bronze_clients"], load_ts),
        "silver_products": L.silver_products(bronze["bronze_produits"], load_ts),
        "silver_sales": L.silver_sales(bronze["bronze_ventes"], load_ts),
    }
    for name, df in silver_defs.items():
        layer_write(df, out_root, "silver", name, fmt)
    silver_ventes = layer_scan(spark, out_root, "silver", "silver_sales", fmt)
    layer_write(L.gold_daily_sales(silver_ventes), out_root, "gold", "gold_daily_sales", fmt)
    daily = layer_scan(spark, out_root, "gold", "gold_daily_sales", fmt)
    report_defs = {
        "gold_global_kpis": L.gold_global_kpis(daily),
        "gold_period": L.gold_period(daily),
        "top_revenue_days": L.top_revenue_days(daily),
        "best_revenue_day": L.best_revenue_day(daily),
        "busiest_day": L.busiest_day(daily),
    }
    for name, df in report_defs.items():
        layer_write(df, out_root, "report", name, fmt)
    written = ([("bronze", n) for n in BRONZE] + [("silver", n) for n in SILVER]
               + [("gold", "gold_daily_sales")] + [("report", n) for n in REPORTS])
    parts = []
    for layer, name in written:
        counted = labelled_counts({name: layer_scan(spark, out_root, layer, name, fmt)})
        parts.append(counted.select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_audit(spark: SparkSession, tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Rows, column count and schema text per table; ``tables`` maps name to (layer, df)."""
    counts = labelled_counts({n: df for n, (_, df) in tables.items()})
    meta = spark.createDataFrame(
        [(n, layer, len(df.columns),
          ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields))
         for n, (layer, df) in tables.items()],
        "table_name string, layer string, column_count int, schema string")
    return counts.join(F.broadcast(meta), "table_name").select(
        "layer", "table_name", "row_count", "column_count", "schema")


def revenue_reconciliation(lines: DataFrame, orders: DataFrame, fact: DataFrame,
                           daily: DataFrame) -> DataFrame:
    """Revenue from source lines, the star fact and the gold table, side by side."""
    enriched = order_lines_enriched(lines, orders)
    amount = F.col("quantite") * F.col("prix_unitaire")
    distinct_lines = lines.dropDuplicates().join(orders.select("id_commande"), "id_commande")
    money = "decimal(38,2)"
    combined = combine_one_row({
        "source": enriched.agg(F.sum(amount).cast(money).alias("source_revenue")),
        "distinct": distinct_lines.agg(F.sum(amount).cast(money).alias("source_revenue_distinct")),
        "fact": fact.agg(F.sum("montant_total").cast(money).alias("fact_revenue")),
        "gold": daily.agg(F.sum("ca_total").cast(money).alias("gold_revenue")),
    })
    return combined.select(
        "source_revenue", "source_revenue_distinct", "fact_revenue", "gold_revenue",
        F.coalesce(F.col("fact_revenue") == F.col("source_revenue"), F.lit(False)).alias("fact_matches"),
        F.coalesce(F.col("gold_revenue") == F.col("source_revenue_distinct"), F.lit(False)).alias("gold_matches"))


# --- (spark, root) entry points ----------------------------------------------

def bronze_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the three bronze tables in full; returns the bronze sales as written."""
    lake = L.Lakehouse(spark, root)
    out_root = run_dir(spark, "bronze")
    for name in BRONZE:
        layer_write(getattr(lake, name), out_root, "bronze", name)
    return layer_scan(spark, out_root, "bronze", "bronze_ventes")


def silver_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return L.Lakehouse(spark, root).silver_clients


def silver_products_job(spark: SparkSession, root: str) -> DataFrame:
    return L.Lakehouse(spark, root).silver_produits


def silver_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return L.Lakehouse(spark, root).silver_ventes


def gold_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return L.Lakehouse(spark, root).gold_ventes_quotidiennes


def gold_global_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return L.gold_global_kpis(L.Lakehouse(spark, root).gold_ventes_quotidiennes)


def gold_period_job(spark: SparkSession, root: str) -> DataFrame:
    return L.gold_period(L.Lakehouse(spark, root).gold_ventes_quotidiennes)


def top_revenue_days_job(spark: SparkSession, root: str) -> DataFrame:
    return L.top_revenue_days(L.Lakehouse(spark, root).gold_ventes_quotidiennes)


def best_revenue_day_job(spark: SparkSession, root: str) -> DataFrame:
    return L.best_revenue_day(L.Lakehouse(spark, root).gold_ventes_quotidiennes)


def busiest_day_job(spark: SparkSession, root: str) -> DataFrame:
    return L.busiest_day(L.Lakehouse(spark, root).gold_ventes_quotidiennes)


def layer_audit_job(spark: SparkSession, root: str) -> DataFrame:
    lake = L.Lakehouse(spark, root)
    return layer_audit(spark, {
        "bronze_clients": ("bronze", lake.bronze_clients),
        "bronze_produits": ("bronze", lake.bronze_produits),
        "bronze_ventes": ("bronze", lake.bronze_ventes),
        "silver_clients": ("silver", lake.silver_clients),
        "silver_produits": ("silver", lake.silver_produits),
        "silver_ventes": ("silver", lake.silver_ventes),
        "gold_ventes_quotidiennes": ("gold", lake.gold_ventes_quotidiennes),
    })


def medallion_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return medallion_refresh(spark, root, run_dir(spark, "medallion"))


def revenue_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    star = RetailStar(spark, root)
    lake = L.Lakehouse(spark, root)
    return revenue_reconciliation(read_table(spark, root, "order_lines"),
                                  read_table(spark, root, "shop_orders"),
                                  star.resolved_facts, lake.gold_ventes_quotidiennes)
