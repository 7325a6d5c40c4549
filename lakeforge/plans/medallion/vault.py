"""Data Vault of the retail lakehouse: customer and product hubs, a sale
link and three satellites.

Customer batches are the extracts in date order (load date = extract date
at midnight); products and sales are one batch at the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.calendar import timestamp_ntz
from lakeforge.functions.hashing import md5_key, md5_values
from lakeforge.operators import vault as V
from lakeforge.operators.history import split_snapshot
from lakeforge.plans.medallion.layers import LOAD_TS, sales_source
from lakeforge.session import run_dir
from lakeforge.sources.tables import read_table

CUSTOMER_ATTRIBUTES = ["nom", "prenom", "email", "ville", "segment"]
PRODUCT_ATTRIBUTES = ["nom_produit", "categorie", "prix_unitaire", "cout_achat"]
SALE_ATTRIBUTES = ["date_vente", "quantite", "montant_total"]
TABLES = ["hub_client", "hub_produit", "link_vente", "sat_client", "sat_produit", "sat_vente"]


def _sale_hash() -> F.Column:
    return md5_values(F.col("vente_id"), F.col("client_id"), F.col("produit_id"))


def sales_batch(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per sale line id (copies of a line count once)."""
    s = sales_source(lines, orders)
    return s.withColumn("date_vente", F.to_date("date_vente")).dropDuplicates(["vente_id"])


def _two_decimals(c: str) -> F.Column:
    return F.col(c).cast("decimal(38,2)").cast("string")


def product_diff() -> list[F.Column]:
    return [F.col("nom_produit"), F.col("categorie"), _two_decimals("prix_unitaire"),
            _two_decimals("cout_achat")]


def sale_diff() -> list[F.Column]:
    return [F.date_format("date_vente", "yyyy-MM-dd"), F.col("quantite"),
            _two_decimals("montant_total")]


def customer_batches(extracts: DataFrame) -> DataFrame:
    """Accepted customer rows per extract (ids on differing rows skipped)."""
    accepted, _ = split_snapshot(extracts, ["client_id"], "extract_date")
    return accepted


# --- one-pass tables -----------------------------------------------------------

def hub_customer(extracts: DataFrame) -> DataFrame:
    return V.hub_series(extracts, "client_id", "client_hash_key", "extract_date")


def hub_product(products: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    return V.hub_rows(None, products, "produit_id", "produit_hash_key", timestamp_ntz(load_ts))


def link_sale(sales: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    return V.link_rows(None, sales, "vente_id", ["vente_id", "client_id", "produit_id"],
                       "vente_hash_key", {"client_id": "client_hash_key",
                                          "produit_id": "produit_hash_key"},
                       timestamp_ntz(load_ts)).select(
        "vente_hash_key", "client_hash_key", "produit_hash_key", "vente_id", "load_date",
        "record_source")


def sat_customer(extracts: DataFrame) -> DataFrame:
    return V.satellite_series(customer_batches(extracts), md5_key(F.col("client_id")),
                              "client_hash_key", CUSTOMER_ATTRIBUTES,
                              [F.col(c) for c in CUSTOMER_ATTRIBUTES], "extract_date")


def sat_product(products: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    return V.satellite_rows(None, products, md5_key(F.col("produit_id")), "produit_hash_key",
                            PRODUCT_ATTRIBUTES, product_diff(), timestamp_ntz(load_ts))


def sat_sale(sales: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    return V.satellite_rows(None, sales, _sale_hash(), "vente_hash_key", SALE_ATTRIBUTES,
                            sale_diff(), timestamp_ntz(load_ts))


# --- append-only load ------------------------------------------------------------

def _read(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = f"{root}/{name}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if fs.exists(jvm_path) else None


def _append(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("append").parquet(f"{root}/{name}")


def vault_load(spark: SparkSession, extracts: DataFrame, products: DataFrame,
               lines: DataFrame, orders: DataFrame, root: str, load_ts=LOAD_TS) -> DataFrame:
    """Append each batch to the six vault tables under ``root``; return their row counts.

    Hubs load before the link, the link before the satellites.  Every write
    appends; replaying a loaded batch appends nothing.
    """
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    batches = customer_batches(extracts)
    for d in dates:
        batch = extracts.where(F.col("extract_date") == F.lit(d))
        _append(V.hub_rows(_read(spark, root, "hub_client"), batch, "client_id",
                           "client_hash_key", F.lit(d)), root, "hub_client")
    _append(V.hub_rows(_read(spark, root, "hub_produit"), products, "produit_id",
                       "produit_hash_key", timestamp_ntz(load_ts)), root, "hub_produit")
    sales = sales_batch(lines, orders)
    _append(V.link_rows(_read(spark, root, "link_vente"), sales, "vente_id",
                        ["vente_id", "client_id", "produit_id"], "vente_hash_key",
                        {"client_id": "client_hash_key", "produit_id": "produit_hash_key"},
                        timestamp_ntz(load_ts)).select(
        "vente_hash_key", "client_hash_key", "produit_hash_key", "vente_id", "load_date",
        "record_source"), root, "link_vente")
    for d in dates:
        batch = batches.where(F.col("extract_date") == F.lit(d))
        _append(V.satellite_rows(_read(spark, root, "sat_client"), batch,
                                 md5_key(F.col("client_id")), "client_hash_key",
                                 CUSTOMER_ATTRIBUTES, [F.col(c) for c in CUSTOMER_ATTRIBUTES],
                                 F.lit(d)), root, "sat_client")
    _append(V.satellite_rows(_read(spark, root, "sat_produit"), products,
                             md5_key(F.col("produit_id")), "produit_hash_key",
                             PRODUCT_ATTRIBUTES, product_diff(), timestamp_ntz(load_ts)),
            root, "sat_produit")
    _append(V.satellite_rows(_read(spark, root, "sat_vente"), sales, _sale_hash(),
                             "vente_hash_key", SALE_ATTRIBUTES, sale_diff(),
                             timestamp_ntz(load_ts)), root, "sat_vente")
    counts = []
    for t in TABLES:
        table = _read(spark, root, t)
        counts.append((t, table.count() if table is not None else 0))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def read_satellite(spark: SparkSession, root: str, name: str, hash_name: str) -> DataFrame:
    """A stored satellite with ``load_end_date`` derived from the next row."""
    return V.with_end_dates(spark.read.parquet(f"{root}/{name}"), hash_name)


# --- (spark, root) entry points ----------------------------------------------------

def vault_hub_customer_job(spark, root):
    return hub_customer(read_table(spark, root, "customer_extracts"))


def vault_hub_product_job(spark, root):
    return hub_product(read_table(spark, root, "products"))


def vault_link_sale_job(spark, root):
    return link_sale(sales_batch(read_table(spark, root, "order_lines"),
                                 read_table(spark, root, "shop_orders")))


def vault_sat_customer_job(spark, root):
    return sat_customer(read_table(spark, root, "customer_extracts"))


def vault_sat_product_job(spark, root):
    return sat_product(read_table(spark, root, "products"))


def vault_sat_sale_job(spark, root):
    return sat_sale(sales_batch(read_table(spark, root, "order_lines"),
                                read_table(spark, root, "shop_orders")))


def vault_load_job(spark, root):
    return vault_load(spark, read_table(spark, root, "customer_extracts"),
                      read_table(spark, root, "products"), read_table(spark, root, "order_lines"),
                      read_table(spark, root, "shop_orders"), run_dir(spark, "vault"))
