"""Bronze, silver and gold tables of the retail lakehouse.

Sources: customers are the rows of the latest customer extract, products the
catalogue, and sales the order lines with their order.  Bronze adds lineage
columns; silver cleans and flags without dropping bad rows; gold aggregates
sales per day.  The report tables read the gold table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.calendar import iso_weekday, timestamp_ntz
from lakeforge.functions.numeric import div_half_up
from lakeforge.functions.text import title_case_words, trim_spaces
from lakeforge.operators.dedup import latest_per_key
from lakeforge.plans.retail.star import line_amount
from lakeforge.sources.tables import read_table

LOAD_TS = dt.datetime(2024, 7, 1, 2, 0, 0)
SOURCE_SYSTEM = "PostgreSQL"
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# The one mis-decoded text the product cleaning repairs: (broken, fixed).
ENCODING_FIXES = [("MÃ©canique", "Mécanique")]


# --- sources -----------------------------------------------------------------

def customers_source(extracts: DataFrame) -> DataFrame:
    """The rows of the latest extract (a scalar subquery, planned lazily)."""
    latest = extracts.select(F.max("extract_date")).scalar()
    return extracts.where(F.col("extract_date") == latest)


def sales_source(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One sale per order line of a known order, repeats kept."""
    o = orders.select("id_commande", "id_client", "date_commande")
    return lines.join(o, "id_commande", "inner").select(
        F.col("id_ligne").alias("vente_id"),
        F.col("id_client").alias("client_id"),
        F.col("id_produit").alias("produit_id"),
        F.col("date_commande").cast("timestamp_ntz").alias("date_vente"),
        "quantite",
        line_amount().alias("montant_total"),
        "created_at")


# --- bronze ------------------------------------------------------------------

def bronze_ingest(df: DataFrame, system: str, table: str, load_ts=LOAD_TS) -> DataFrame:
    """The source rows unchanged plus ingestion time, source system and table."""
    return df.withColumns({"ingestion_timestamp": timestamp_ntz(load_ts),
                           "source_system": F.lit(system),
                           "source_table": F.lit(table)})


# --- silver ------------------------------------------------------------------

def repair_encoding(c: F.Column, fixes=ENCODING_FIXES) -> F.Column:
    for broken, fixed in fixes:
        c = F.replace(c, F.lit(broken), F.lit(fixed))
    return c


def silver_customers(bronze: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    order = ([F.col("updated_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in ["nom", "prenom", "email", "ville", "segment",
                                                     "date_inscription", "created_at"]])
    one = latest_per_key(bronze, ["client_id"], order)
    email = F.lower(trim_spaces(F.col("email")))
    return one.select(
        "client_id", "extract_date",
        F.upper(trim_spaces(F.col("nom"))).alias("nom"),
        title_case_words(trim_spaces(F.col("prenom"))).alias("prenom"),
        email.alias("email"),
        F.upper(trim_spaces(F.col("ville"))).alias("ville"),
        F.upper(trim_spaces(F.col("segment"))).alias("segment"),
        "date_inscription", "created_at", "updated_at",
        "ingestion_timestamp", "source_system", "source_table",
        email.rlike(EMAIL_PATTERN).alias("email_valide"),
        timestamp_ntz(load_ts).alias("silver_ingestion_timestamp"))


def silver_products(bronze: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    order = [F.col("updated_at").desc_nulls_last(), F.col("nom_produit").asc_nulls_last(),
             F.col("categorie").asc_nulls_last(), F.col("prix_unitaire").asc_nulls_last(),
             F.col("cout_achat").asc_nulls_last()]
    one = latest_per_key(bronze, ["produit_id"], order)
    price, cost = F.col("prix_unitaire"), F.col("cout_achat")
    # (price - cost) / cost * 100 in integer cents, rounded half up exactly.
    rate = div_half_up(((price - cost) * 10000).cast("decimal(38,0)"),
                       (cost * 100).cast("decimal(38,0)"), 2, precision=18)
    return one.select(
        "produit_id",
        F.upper(trim_spaces(repair_encoding(F.col("nom_produit")))).alias("nom_produit"),
        F.upper(trim_spaces(F.col("categorie"))).alias("categorie"),
        "prix_unitaire", "cout_achat", "created_at", "updated_at",
        "ingestion_timestamp", "source_system", "source_table",
        (price - cost).cast("decimal(11,2)").alias("marge"),
        F.when(cost > 0, rate).otherwise(F.lit(0).cast("decimal(18,2)")).alias("taux_marge"),
        timestamp_ntz(load_ts).alias("silver_ingestion_timestamp"))


def silver_sales(bronze: DataFrame, load_ts=LOAD_TS) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in ["client_id", "produit_id", "date_vente",
                                                  "quantite", "montant_total", "created_at"]]
    one = latest_per_key(bronze, ["vente_id"], order)
    d = F.to_date(F.col("date_vente"))
    return one.select(
        "vente_id", "client_id", "produit_id", d.alias("date_vente"), "quantite",
        "montant_total", "created_at", "ingestion_timestamp", "source_system", "source_table",
        F.year(d).alias("annee"), F.month(d).alias("mois"), F.dayofmonth(d).alias("jour"),
        iso_weekday(d).alias("jour_semaine"),
        (F.col("montant_total") > 0).alias("montant_valide"),
        (F.col("quantite") > 0).alias("quantite_valide"),
        timestamp_ntz(load_ts).alias("silver_ingestion_timestamp"))


# --- gold and report ---------------------------------------------------------

def gold_daily_sales(silver: DataFrame) -> DataFrame:
    """Per sale date, over every silver row (flagged rows included)."""
    return (silver.groupBy(F.col("date_vente").alias("date"))
            .agg(F.count(F.lit(1)).alias("nb_ventes"),
                 F.sum("montant_total").cast("decimal(22,2)").alias("ca_total"),
                 div_half_up(F.sum("montant_total"), F.count(F.lit(1)), 6, num_scale=2,
                             precision=16).alias("panier_moyen"),
                 F.sum("quantite").cast("long").alias("quantite_totale"))
            .orderBy("date"))


def gold_global_kpis(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.sum("nb_ventes").cast("long").alias("total_ventes"),
        F.sum("ca_total").cast("decimal(38,2)").alias("ca_global"),
        div_half_up(F.sum("panier_moyen"), F.count("panier_moyen"), 6, num_scale=6,
                    precision=22).alias("panier_moyen_global"),
        div_half_up(F.sum("ca_total"), F.sum("nb_ventes"), 6, num_scale=2,
                    precision=22).alias("panier_moyen_pondere"))


def gold_period(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("date").alias("premier_jour"), F.max("date").alias("dernier_jour"),
                     F.count("date").alias("nb_jours"))


def top_revenue_days(daily: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("ca_total").desc(), F.col("date").asc()]
    top = daily.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rang"),
                      "date", "nb_ventes", "ca_total", "panier_moyen", "quantite_totale")


def best_revenue_day(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("ca_total").desc(), F.col("date").asc()).limit(1).select(
        "date", "ca_total", "nb_ventes")


def busiest_day(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("nb_ventes").desc(), F.col("date").asc()).limit(1).select(
        "date", "nb_ventes", "ca_total")


class Lakehouse:
    """The lakehouse tables of one source folder, defined lazily (not written)."""

    def __init__(self, spark: SparkSession, root: str, load_ts=LOAD_TS):
        self.spark, self.root, self.load_ts = spark, root, load_ts

    def src(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def bronze_clients(self) -> DataFrame:
        return bronze_ingest(customers_source(self.src("customer_extracts")), SOURCE_SYSTEM,
                             "clients", self.load_ts)

    @property
    def bronze_produits(self) -> DataFrame:
        return bronze_ingest(self.src("products"), SOURCE_SYSTEM, "produits", self.load_ts)

    @property
    def bronze_ventes(self) -> DataFrame:
        return bronze_ingest(sales_source(self.src("order_lines"), self.src("shop_orders")),
                             SOURCE_SYSTEM, "ventes", self.load_ts)

    @property
    def silver_clients(self) -> DataFrame:
        return silver_customers(self.bronze_clients, self.load_ts)

    @property
    def silver_produits(self) -> DataFrame:
        return silver_products(self.bronze_produits, self.load_ts)

    @property
    def silver_ventes(self) -> DataFrame:
        return silver_sales(self.bronze_ventes, self.load_ts)

    @property
    def gold_ventes_quotidiennes(self) -> DataFrame:
        return gold_daily_sales(self.silver_ventes)
