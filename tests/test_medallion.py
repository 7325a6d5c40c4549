import datetime as dt
from decimal import Decimal

from lakeforge.plans.medallion import jobs, layers

LOAD_TS = dt.datetime(2026, 1, 1, 3, 0)


def golden_sources(spark):
    # Three made-up customers each buying one product on 2026-01-01.
    products = spark.createDataFrame([
        (1, "Clavier MÃ©canique", " gaming ", Decimal("899.99"), Decimal("650.00"), None, None),
        (2, "souris", "Accessoires", Decimal("29.99"), Decimal("15.00"), None, None),
        (3, "Casque", "Audio", Decimal("149.99"), Decimal("80.00"), None, None),
    ], "produit_id long, nom_produit string, categorie string, prix_unitaire decimal(10,2), "
       "cout_achat decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz")
    orders = spark.createDataFrame([(10, 1, dt.date(2026, 1, 1)), (11, 2, dt.date(2026, 1, 1)),
                                    (12, 3, dt.date(2026, 1, 1))],
                                   "id_commande long, id_client long, date_commande date")
    lines = spark.createDataFrame([(1, 10, 1, 1, Decimal("899.99"), None),
                                   (2, 11, 2, 2, Decimal("29.99"), None),
                                   (3, 12, 3, 1, Decimal("149.99"), None)],
                                  "id_ligne long, id_commande long, id_produit long, quantite int, "
                                  "prix_unitaire decimal(10,2), created_at timestamp_ntz")
    return products, orders, lines


def test_golden_silver_and_gold(spark):
    products, orders, lines = golden_sources(spark)
    bronze_p = layers.bronze_ingest(products, "PostgreSQL", "produits", LOAD_TS)
    silver_p = {r.produit_id: r for r in layers.silver_products(bronze_p, LOAD_TS).collect()}
    assert silver_p[1].nom_produit == "CLAVIER MÉCANIQUE"
    assert silver_p[1].categorie == "GAMING"
    assert (silver_p[1].marge, silver_p[1].taux_marge) == (Decimal("249.99"), Decimal("38.46"))
    assert (silver_p[2].marge, silver_p[2].taux_marge) == (Decimal("14.99"), Decimal("99.93"))
    assert (silver_p[3].marge, silver_p[3].taux_marge) == (Decimal("69.99"), Decimal("87.49"))
    bronze_v = layers.bronze_ingest(layers.sales_source(lines, orders), "PostgreSQL", "ventes", LOAD_TS)
    silver_v = layers.silver_sales(bronze_v, LOAD_TS)
    assert len(silver_v.columns) == 17
    first = silver_v.orderBy("vente_id").first()
    assert (first.annee, first.mois, first.jour, first.jour_semaine) == (2026, 1, 1, 4)
    gold = layers.gold_daily_sales(silver_v).collect()
    assert len(gold) == 1
    g = gold[0]
    assert (g.nb_ventes, g.ca_total, g.panier_moyen, g.quantite_totale) == (
        3, Decimal("1109.96"), Decimal("369.986667"), 4)
    kpis = layers.gold_global_kpis(layers.gold_daily_sales(silver_v)).first()
    assert kpis.panier_moyen_global == Decimal("369.986667")


def test_cost_rules(spark):
    df = spark.createDataFrame([(1, "a", "c", Decimal("10.00"), None, None, None),
                                (2, "b", "c", Decimal("10.00"), Decimal("0.00"), None, None)],
                               "produit_id long, nom_produit string, categorie string, "
                               "prix_unitaire decimal(10,2), cout_achat decimal(10,2), "
                               "created_at timestamp_ntz, updated_at timestamp_ntz")
    rows = {r.produit_id: r for r in layers.silver_products(
        layers.bronze_ingest(df, "s", "produits")).collect()}
    assert rows[1].marge is None and rows[1].taux_marge == Decimal("0.00")
    assert rows[2].marge == Decimal("10.00") and rows[2].taux_marge == Decimal("0.00")


def test_customer_cleaning(spark):
    # Made-up customers with padded, mixed-case text and bad e-mails.
    df = spark.createDataFrame([
        (1, dt.date(2025, 4, 1), " dupont ", "jean-luc", " Jean@Mail.FR ", "paris", "gold",
         None, None, None),
        (2, dt.date(2025, 4, 1), "martin", "ANNE marie", "not-an-email", None, None, None, None,
         None),
        (3, dt.date(2025, 4, 1), "x", "y", None, "Lyon", "S", None, None, None)],
        "client_id long, extract_date date, nom string, prenom string, email string, "
        "ville string, segment string, date_inscription date, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    out = {r.client_id: r for r in layers.silver_customers(
        layers.bronze_ingest(df, "s", "clients")).collect()}
    assert (out[1].nom, out[1].prenom, out[1].email, out[1].ville) == (
        "DUPONT", "Jean-luc", "jean@mail.fr", "PARIS")
    assert out[1].email_valide is True and out[2].email_valide is False
    assert out[2].prenom == "Anne Marie" and out[3].email_valide is None


def test_layer_audit_column_counts(spark, sf001):
    rows = {r.table_name: r for r in jobs.layer_audit_job(spark, sf001).collect()}
    assert [rows[n].column_count for n in ["bronze_clients", "bronze_produits", "bronze_ventes",
                                           "silver_clients", "silver_produits", "silver_ventes",
                                           "gold_ventes_quotidiennes"]] == [13, 10, 10, 15, 13, 17, 5]


def test_refresh_is_repeatable_and_reconciles(spark, sf001):
    first = sorted(map(tuple, jobs.medallion_refresh_job(spark, sf001).collect()))
    second = sorted(map(tuple, jobs.medallion_refresh_job(spark, sf001).collect()))
    assert first == second and len(first) == 12
    rec = jobs.revenue_reconciliation_job(spark, sf001).first()
    assert rec.fact_matches and rec.gold_matches
