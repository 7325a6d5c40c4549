"""Operators on texts against plain Python versions; all texts are made up."""

import hashlib
import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lakeforge.llm.exact_dedup import exact_duplicates
from lakeforge.llm.line_dedup import drop_boilerplate
from lakeforge.llm.quality_neighbours import score_quality
from lakeforge.llm.shards import balanced_shards, cut_points, smallest_capacity
from lakeforge.llm.source_mix import fit_subset, mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, run string, size string, shard string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "r", "s", "x") for i, t, s in rows], SCHEMA)


ROWS = [(1, None, "a"), (2, "", "a"), (3, "same", None), (4, "same", "b"), (5, "Same", "b"), (6, "é " * 4000, "b"),
        (7, "same", "a"), (8, "x\ny", "a")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, keep):
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: r for r in exact_duplicates(table(spark, ROWS).repartition(5), keep).collect()}
    assert len(got) == len(ROWS)
    for text, ids in groups.items():
        best = max(ids) if keep == "largest" else min(ids)
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best, len(ids), i == best)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(table(spark, []), keep).collect() == []


def test_smallest_capacity_and_cuts():
    rng = random.Random(2)
    for _ in range(200):
        sizes, shards = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert smallest_capacity(sizes, shards) == best
        bounds = [0, *cut_points(sizes, shards), len(sizes)]
        assert bounds == sorted(bounds)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(bounds)) <= best


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 60} " * (i % 7 + 1), "a") for i in range(300)] + ROWS
    got = balanced_shards(table(spark, rows), 5).collect()
    texts = {}
    for i, text, _ in rows:
        texts.setdefault(i, []).append(text or "")
    assert len(got) == len(rows)
    homes = {}
    for r in got:
        text = next(t for t in texts[r.doc_id] if zlib.crc32(t.encode()) == r.text_crc32 and len(t.encode()) + 16 == r.size)
        assert homes.setdefault(text, r.shard) == r.shard
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(table(spark, []), 5).collect() == []


def test_boilerplate_goes_and_copied_pages_stay(spark):
    rows = [(i, f"menu\nstory {i}\n\n menu ", "a") for i in range(10)]
    rows += [(20 + i, "a page\ncopied whole", "b") for i in range(10)]
    rows += [(40, "menu\nother site", "c"), (41, None, "a"), (42, "", None)]
    got = {r.doc_id: r.text for r in drop_boilerplate(table(spark, rows), "source", 0.5, 5).collect()}
    want = {i: (f"story {i}\n" if i < 10 else text) for i, text, _ in rows}
    assert got == want
    assert drop_boilerplate(table(spark, [])).collect() == []


def test_targets_share_what_full_sources_leave():
    got = source_targets({"a": 10, "b": 1000, None: 100}, [3, 1, 2], 1.0, 2.0)
    assert got["a"] == 20 and got[None] == 200 and abs(sum(got.values()) - 1110) < 1e-6
    assert source_targets({}, [1], 1.0, 2.0) == {}


def test_fitted_subset_comes_as_near_as_possible():
    rng = random.Random(4)
    for _ in range(60):
        counts = {rng.randint(2, 30): rng.randint(1, 4) for _ in range(4)}
        budget = rng.randint(0, sum(k * n for k, n in counts.items()))
        taken = fit_subset(counts, budget)
        assert all(0 <= taken[k] <= counts[k] for k in counts)
        assert budget - max(counts) < sum(k * n for k, n in taken.items()) <= budget


@pytest.mark.parametrize("documents", [60, 600])
def test_fitted_subset_takes_short_and_long_documents_alike(documents):
    counts = {100 + 7 * i: 1 for i in range(documents)}
    budget = sum(counts) // 2
    subsets = [fit_subset(counts, budget), *(fit_subset(counts, budget, seed) for seed in range(1, 40))]
    assert all(sum(k * n for k, n in taken.items()) == budget for taken in subsets)
    lengths = sorted(counts)
    for start in range(0, documents, documents // 4):
        part = lengths[start: start + documents // 4]
        assert 0.4 < sum(taken[k] for taken in subsets for k in part) / len(part) / len(subsets) < 0.6
    assert len({tuple(taken[k] for k in lengths) for taken in subsets}) == len(subsets)


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "a", "b", None])) for i in range(600)] + [(900, None, "a")]
    runs = [mix_sources(table(spark, rows), [3, 1, 2], 1.5, 2.0).select("doc_id", "size", "source_size", "target", "taken")
            .orderBy("doc_id").collect() for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    source = {i: s for i, _, s in rows}
    for s in ("a", "b", None):
        own = [r for r in runs[0] if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    word = ["river", "house", "of", "the", "and", "green", "walk", "letter"]
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(word) for _ in range(60)]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words]), "a"))
        labels.append((i, int(good)))
    rows += [(900, None, "a"), (901, "", "a")]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(table(spark, rows), labels).collect()}
    assert len(got) == len(rows)
    tested = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].quality_predicted == int(i % 4 > 0) for i in tested)
    assert 0 <= got[900].quality_score == got[901].quality_score <= 1
    assert score_quality(table(spark, rows[:3]), labels.where(F.lit(False))).count() == 3


@pytest.mark.parametrize(("keep", "best"), [("largest", max), ("smallest", min)])
def test_copies_spread_over_many_runs_are_merged_in_rounds(spark, keep, best):
    """Made-up texts in 70 partitions, so that runs are merged three times."""
    texts = {i: f"text {i * i % 37}" for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(70, "doc_id")
    groups = {t: [i for i, u in texts.items() if u == t] for t in texts.values()}
    found = exact_duplicates(docs, keep).collect()
    assert len(found) == 400
    assert all((r.keep_id, r.group_size) == (best(groups[texts[r.doc_id]]), len(groups[texts[r.doc_id]])) for r in found)
