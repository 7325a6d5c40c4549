import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from lakeforge.functions.numeric import div_half_up
from lakeforge.operators.keys import number_rows
from lakeforge.operators.ranking import abc_classes, rank_tiers, running_share, share_pct


def test_numbering_and_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, *range(20)]), rng.randrange(1000), rng.randrange(-50, 50))
            for _ in range(400)]
    rows += rows[:30]  # exact repeats
    df = spark.createDataFrame(rows, "k int, tie int, v int")
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("tie").desc()], "n", start=5,
                      running={"run": "v"}, grand_totals={"total": "v"}, num_partitions=7)
    got = sorted((r.n, r.k, r.tie, r.v, r.run, r.total) for r in out.collect())
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, -r[1]))
    total = sum(r[2] for r in rows)
    assert [g[0] for g in got] == list(range(5, 5 + len(rows)))
    assert [(g[1], g[2]) for g in got] == [(r[0], r[1]) for r in order]
    running = 0
    for g in got:
        running += g[3]
        assert g[4] == running and g[5] == total


def test_half_up_division_is_exact(spark):
    rng = random.Random(3)
    cases = [(Decimal(rng.randrange(-10**7, 10**7)) / 100, rng.choice([0, 1, 3, 7, 8, 400, -3]))
             for _ in range(300)] + [(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.005"), 1)]
    df = spark.createDataFrame([(Decimal(a).quantize(Decimal("0.01")), b) for a, b in cases],
                               "a decimal(12,2), b long")
    got = df.select("a", "b", div_half_up(F.col("a"), F.col("b"), 2, num_scale=2).alias("r")).collect()
    for r in got:
        if r.b == 0:
            assert r.r is None
            continue
        exact = (r.a / Decimal(r.b))
        sign = -1 if exact < 0 else 1
        want = sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == want, (r.a, r.b, r.r, want)


def test_shares_classes_and_tiers_at_their_edges(spark):
    # Made-up watch times whose cumulative shares hit 80 and 95 exactly.
    rows = [(1, 80), (2, 15), (3, 5)]
    df = spark.createDataFrame(rows, "content_id int, secs long")
    ranked = running_share(df, "secs", [F.col("secs").desc(), F.col("content_id").asc()],
                           "rank", "cum", "all")
    out = ranked.select("content_id", "rank", share_pct(F.col("cum"), F.col("all"), 2).alias("pct"),
                        abc_classes(share_pct(F.col("cum"), F.col("all"), 2)).alias("abc"),
                        rank_tiers(F.col("rank")).alias("tier")).orderBy("rank").collect()
    assert [(r.rank, float(r.pct), r.abc) for r in out] == [(1, 80.0, "A"), (2, 95.0, "B"), (3, 100.0, "C")]
    tiers = spark.range(1, 102).select(rank_tiers(F.col("id")).alias("t")).collect()
    assert [tiers[i].t for i in (0, 9, 10, 49, 50, 99, 100)] == [
        "Top 10", "Top 10", "Top 50", "Top 50", "Top 100", "Top 100", "Long Tail"]
    single = running_share(df.limit(1), "secs", [F.col("secs").desc()], "rank", "cum", "all")
    one = single.select(abc_classes(share_pct(F.col("cum"), F.col("all"), 2)).alias("abc")).first()
    assert one.abc == "C"


def test_numbering_empty_input_keeps_types(spark):
    df = spark.createDataFrame([], "k long, v long")
    out = number_rows(df, ["k"], "n", running={"r": "v"}, grand_totals={"t": "v"})
    assert out.collect() == []
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint"] * 5
