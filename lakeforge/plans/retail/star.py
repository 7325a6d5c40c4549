"""Retail star: customer, product and calendar dimensions and the sales fact.

Inputs are the retail sources: ``customer_extracts`` (dated full copies of
the customer table), ``products``, ``shop_orders`` and ``order_lines``.

Plan shape for large inputs: order lines join orders on ``id_commande`` (a
sort-merge join, both sides hash-partitioned on the key); the product and
customer lookups are left joins that adaptive execution turns into
broadcasts when the dimension is small, and the calendar (bounded by its
day count) is always broadcast.  Surrogate keys come from range-partitioned
numbering, never from a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.calendar import date_key, day_name_fr, iso_weekday, month_name_fr
from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.keys import surrogate_keys
from lakeforge.operators.lookup import dimension_lookup
from lakeforge.operators.relations import conform_schema
from lakeforge.sources.tables import read_table

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_DAYS = 1096
CUSTOMER_ATTRIBUTES = ["nom", "prenom", "email", "ville", "segment"]
FACT_SCHEMA = ("id_vente bigint, id_client_dim bigint, id_produit_dim bigint, id_date_dim int, "
               "quantite int, prix_unitaire decimal(10,2), montant_total decimal(12,2)")


def latest_customer_state(extracts: DataFrame) -> DataFrame:
    """Each customer's row in the latest extract holding it.

    Among several rows there: greatest ``updated_at``, then the smallest
    attributes (binary order, NULL last).
    """
    order = ([F.col("extract_date").desc(), F.col("updated_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRIBUTES]
             + [F.col(c).asc_nulls_last() for c in ["date_inscription", "created_at"]])
    return latest_per_key(extracts, ["client_id"], order)


def dim_customer(extracts: DataFrame) -> DataFrame:
    latest = latest_customer_state(extracts)
    keyed = surrogate_keys(latest, ["client_id"], "id_client_dim")
    return keyed.select(
        F.col("id_client_dim"),
        F.col("client_id").alias("id_client_source"),
        F.concat(F.col("prenom"), F.lit(" "), F.col("nom")).alias("nom_complet"),
        "email", "ville")


def dim_product(products: DataFrame) -> DataFrame:
    order = [F.col("updated_at").desc_nulls_last(), F.col("nom_produit").asc_nulls_last(),
             F.col("categorie").asc_nulls_last()]
    one = latest_per_key(products, ["produit_id"], order)
    keyed = surrogate_keys(one, ["produit_id"], "id_produit_dim")
    return keyed.select("id_produit_dim", F.col("produit_id").alias("id_produit_source"),
                        "nom_produit", "categorie")


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                 days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start`` for ``days`` days, with French names."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date_complete"))
            .select(date_key(F.col("date_complete")).alias("id_date_dim"),
                    "date_complete",
                    F.year("date_complete").alias("annee"),
                    F.quarter("date_complete").alias("trimestre"),
                    F.month("date_complete").alias("mois"),
                    month_name_fr(F.col("date_complete")).alias("nom_mois"),
                    F.dayofmonth("date_complete").alias("jour"),
                    iso_weekday(F.col("date_complete")).alias("jour_semaine"),
                    day_name_fr(F.col("date_complete")).alias("nom_jour")))


def order_lines_enriched(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's customer and date; lines of unknown orders drop."""
    o = orders.select("id_commande", "id_client", "date_commande")
    return lines.join(o, "id_commande", "inner").select(
        "id_ligne", "id_commande", "id_produit", "quantite", "prix_unitaire",
        "id_client", "date_commande")


def line_amount(quantite: str = "quantite", prix: str = "prix_unitaire") -> F.Column:
    """Exact line amount ``quantite x prix_unitaire``."""
    return (F.col(quantite) * F.col(prix)).cast("decimal(12,2)")


def resolved_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                   products: DataFrame, calendar: DataFrame) -> DataFrame:
    """One fact per order line with its dimension keys, not numbered yet.

    Reports read these: numbering would store every fact only to add ``id_vente``.
    """
    enriched = order_lines_enriched(lines, orders)
    with_client = dimension_lookup(enriched, customers, [("id_client", "id_client_source")],
                                   "id_client_dim")
    with_product = dimension_lookup(with_client, products, [("id_produit", "id_produit_source")],
                                    "id_produit_dim")
    cal = F.broadcast(calendar.select("date_complete", "id_date_dim"))
    with_date = dimension_lookup(with_product, cal, [("date_commande", "date_complete")],
                                 "id_date_dim")
    return with_date.select(
        "id_ligne",
        F.col("id_client_dim").cast("long"), F.col("id_produit_dim").cast("long"),
        F.col("id_date_dim").cast("int"), "quantite", "prix_unitaire",
        line_amount().alias("montant_total"))


def fact_sales(facts: DataFrame) -> DataFrame:
    """Resolved facts numbered by ``id_vente`` in line order."""
    return conform_schema(surrogate_keys(facts, ["id_ligne"], "id_vente"), FACT_SCHEMA)


class RetailStar:
    """The star's tables for one source folder, built lazily and reused."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(self.source("customer_extracts")))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(self.source("products")))

    @property
    def dim_calendar(self) -> DataFrame:
        return self._get("dim_calendar", lambda: dim_calendar(self.spark))

    @property
    def resolved_facts(self) -> DataFrame:
        return self._get("resolved_facts", lambda: resolved_facts(
            self.source("order_lines"), self.source("shop_orders"), self.dim_customer,
            self.dim_product, self.dim_calendar))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: fact_sales(self.resolved_facts))


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailStar(spark, root).dim_customer


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailStar(spark, root).dim_product


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailStar(spark, root).fact_sales


def order_lines_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    return order_lines_enriched(read_table(spark, root, "order_lines"),
                                read_table(spark, root, "shop_orders"))
