"""Deleting retail customers and products, with the orders and lines that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.combine import labelled_counts
from lakeforge.operators.relations import delete_cascade
from lakeforge.session import run_dir
from lakeforge.sources.tables import read_table


def living_customers(extracts: DataFrame) -> DataFrame:
    """Customers that the latest extract still holds."""
    latest = extracts.select(F.max("extract_date")).scalar()
    return extracts.where(F.col("extract_date") == latest).select(F.col("client_id").alias("id_client"))


def retail_delete_cascade(extracts: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                          customers_too: DataFrame | None = None,
                          products_too: DataFrame | None = None) -> dict[str, DataFrame]:
    """Products, orders and lines that remain.

    An order needs a customer of the latest extract; a line needs its product and its order.
    ``customers_too`` and ``products_too`` hold further ids to delete.  An order without
    lines stays, and order totals are left alone.
    """
    customers = living_customers(extracts)
    if customers_too is not None:
        customers = delete_cascade(customers, customers_too, "id_client")
    if products_too is not None:
        products = delete_cascade(products, products_too, "produit_id")
    orders = orders.join(customers, "id_client", "left_semi").select(*orders.columns)
    kept = lines.join(products.select(F.col("produit_id").alias("id_produit")), "id_produit", "left_semi").join(
        orders.select("id_commande"), "id_commande", "left_semi")
    return {"products": products, "shop_orders": orders, "order_lines": kept.select(*lines.columns)}


def retail_delete_cascade_job(spark, root):
    """Writes each table without its removed rows; returns the counts before and after."""
    out = run_dir(spark, "retail-deletes")
    tables = {t: read_table(spark, root, t) for t in ["products", "shop_orders", "order_lines"]}
    after = retail_delete_cascade(read_table(spark, root, "customer_extracts"), *tables.values())
    for name, df in after.items():
        df.write.parquet(f"{out}/{name}")
    written = {t: spark.read.schema(df.schema).parquet(f"{out}/{t}") for t, df in tables.items()}
    return labelled_counts(tables, value="rows_before").join(labelled_counts(written, value="rows_after"), "table_name")
