import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lakeforge.functions.hashing import md5_values
from lakeforge.operators import history as H
from lakeforge.operators import vault as V
from lakeforge.plans.medallion import history, vault
from lakeforge.sources.buckets import bucketed_table, replace_buckets
from lakeforge.sources.tables import read_table

SCHEMA = ("client_id long, extract_date date, nom string, prenom string, email string, "
          "ville string, segment string, date_inscription date, created_at timestamp_ntz, "
          "updated_at timestamp_ntz")
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def row(cid, d, ville, segment, email="x@y.fr", nom="N", prenom="P"):
    return (cid, d, nom, prenom, email, ville, segment, dt.date(2020, 1, 1), None, None)


def dims_equal(a, b):
    cols = [c for c in H.DIM_COLUMNS if c != "date_chargement"]
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ra == rb


def test_two_states_give_two_changes(spark):
    first = [row(1, D1, "Paris", "Gold"), row(2, D1, "Lyon", "Silver"),
             row(3, D1, "Marseille", "Bronze")]
    second = [row(1, D2, "Lyon", "Gold"), row(2, D2, "Lyon", "Platinum"),
              row(3, D2, "Marseille", "Bronze")]
    ex = spark.createDataFrame(first + second, SCHEMA)
    dim0 = H.scd2_initial(ex.where(F.col("extract_date") == D1), ["client_id"],
                          history.ATTRIBUTES, D1, dt.datetime(2025, 1, 1))
    stats = H.scd2_load_stats(history.classify_extract(dim0, ex, D2)).first()
    assert (stats.new_count, stats.changed_count, stats.unchanged_count) == (0, 2, 1)
    dim1 = history.apply_extract(dim0, ex, D2)
    assert dim1.count() == 5 and dim1.where("est_courant").count() == 3
    closed = dim1.where("not est_courant").collect()
    assert all(r.date_fin == D2 - dt.timedelta(days=1) for r in closed)
    dims_equal(dim1, history.customer_history(ex)[0])


def test_edge_rows_fold_equals_one_pass(spark, scratch):
    rows = [
        row(1, D1, None, "Gold"), row(1, D2, "Lyon", "Gold"), row(1, D3, None, "Gold"),
        row(2, D1, "Nice", None), row(2, D2, "Nice", None),            # NULL equals NULL
        row(3, D1, "Lille", "S", nom="A"), row(3, D2, "Lille", "S", nom="B"),  # name only
        row(4, D1, "Metz", "S"),                                        # vanishes later
        row(5, D2, "Caen", "S"), row(5, D2, "Brest", "S"),              # rejected
        row(5, D3, "Caen", "S"),
        row(6, D1, "Pau", "S"), row(6, D1, "Pau", "S"),                 # exact repeat
        row(7, D1, "Tours", "s"), row(7, D2, "Tours", "S"),             # case matters
    ]
    ex = spark.createDataFrame(rows, SCHEMA)
    one_pass, rejects = history.customer_history(ex)
    folded = history.load_history_incrementally(spark, ex, f"{scratch}/dim")
    dims_equal(folded, one_pass)
    again = history.load_history_incrementally(spark, ex, f"{scratch}/dim")
    dims_equal(again, one_pass)
    by_key = {}
    for r in one_pass.collect():
        by_key.setdefault(r.client_id, []).append(r)
    assert len(by_key[1]) == 3 and len(by_key[2]) == 1 and len(by_key[3]) == 1
    assert by_key[3][0].nom == "A"
    assert [r.est_courant for r in by_key[4]] == [True]
    assert len(by_key[5]) == 1 and by_key[5][0].date_debut == D3
    assert len(by_key[6]) == 1 and len(by_key[7]) == 2
    assert [tuple(r) for r in rejects.collect()] == [(5, D2)]
    keys = sorted(r.client_key for r in one_pass.collect())
    assert keys == list(range(1, len(keys) + 1))
    reapplied = history.apply_extract(one_pass, ex, D3)
    dims_equal(reapplied, one_pass)


def test_history_on_extracts_has_one_current_row_per_key(spark, sf001):
    dim = history.customer_history_load_job(spark, sf001)
    per_key = dim.groupBy("client_id").agg(F.count_if("est_courant").alias("n"))
    assert per_key.where("n != 1").count() == 0
    assert dim.select("client_id", "version").distinct().count() == dim.count()


def test_apply_matches_history_of_all_extracts(spark, sf001):
    dims_equal(history.scd2_apply_job(spark, sf001), history.customer_history_load_job(spark, sf001))


def test_applying_in_place_writes_only_changed_buckets(spark, sf001, scratch):
    extracts = read_table(spark, sf001, "customer_extracts")
    target, day = f"{scratch}/dim", history.DEFAULT_EXTRACT
    before = history.history_before(extracts, day)
    replace_buckets(before, target, history.KEYS)
    few = extracts.where((F.col("extract_date") != day) | (F.col("client_id") % 8 == 0))
    files = set(glob.glob(f"{target}/*/*.parquet"))
    written = history.apply_extract_in_place(spark, target, few, day)
    changed = {os.path.dirname(f) for f in files - set(glob.glob(f"{target}/*/*.parquet"))}
    assert 0 < written == len(changed) < 16
    dims_equal(bucketed_table(spark, target, history.DIMENSION), history.customer_history(few)[0])
    files = set(glob.glob(f"{target}/*/*.parquet"))
    assert history.apply_extract_in_place(spark, target, few, day) == 0
    assert set(glob.glob(f"{target}/*/*.parquet")) == files


def test_hash_encoding_separates_values(spark):
    df = spark.createDataFrame([(1, "23"), (12, "3"), (1, None), (1, "")], "a long, b string")
    hashes = [r[0] for r in df.select(md5_values(F.col("a"), F.col("b"))).collect()]
    assert len(set(hashes)) == 4
    assert hashes[0] == __import__("hashlib").md5(b"1:12:23").hexdigest()


def test_satellite_a_b_a_and_replay(spark):
    schema = "id long, v string, d date"
    batches = {D1: [(1, "A", D1)], D2: [(1, "B", D2)], D3: [(1, "A", D3)]}
    sat = None
    for d in [D1, D2, D3, D2, D3]:
        b = spark.createDataFrame(batches[d], schema)
        new = V.satellite_rows(sat, b, F.md5(F.col("id").cast("string")), "hk", ["v"],
                               [F.col("v")], F.lit(d))
        sat = new if sat is None else sat.unionByName(new)
        sat = spark.createDataFrame(sat.collect(), sat.schema)
    rows = V.with_end_dates(sat, "hk").orderBy("load_date").collect()
    assert [r.v for r in rows] == ["A", "B", "A"]
    assert rows[0].load_end_date == dt.datetime(2025, 2, 1) and rows[2].load_end_date is None


def test_vault_load_counts_match_tables_and_replay_adds_nothing(spark, sf001, scratch):
    args = [read_table(spark, sf001, t) for t in
            ["customer_extracts", "products", "order_lines", "shop_orders"]]
    first = dict(vault.vault_load(spark, *args, f"{scratch}/v").collect())
    again = dict(vault.vault_load(spark, *args, f"{scratch}/v").collect())
    assert first == again
    assert first["hub_client"] == vault.vault_hub_customer_job(spark, sf001).count()
    assert first["sat_client"] == vault.vault_sat_customer_job(spark, sf001).count()
    assert first["link_vente"] == vault.vault_link_sale_job(spark, sf001).count()
    assert first["sat_vente"] == vault.vault_sat_sale_job(spark, sf001).count()
    stored = vault.read_satellite(spark, f"{scratch}/v", "sat_client", "client_hash_key")
    one_pass = vault.vault_sat_customer_job(spark, sf001)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, one_pass.collect()))


def test_product_hash_uses_two_decimals(spark):
    df = spark.createDataFrame([("X", "C", Decimal("12.50"), None)],
                               "nom_produit string, categorie string, prix_unitaire decimal(10,2), cout_achat decimal(10,2)")
    h = df.select(md5_values(*vault.product_diff())).first()[0]
    assert h == __import__("hashlib").md5("1:X1:C5:12.50~".encode()).hexdigest()
