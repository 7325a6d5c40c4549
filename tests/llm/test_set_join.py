import random

import numpy as np
import pytest

from lakeforge.llm import set_join
from lakeforge.llm.shingles import shingle_sets


def words_of(text):
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    return lowered.split()


def shingles_of(text, width):
    words = words_of(text)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)}


def components(rows, width, percent):
    sets = {i: shingles_of(t, width) for i, t in rows}
    best = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and best[a] != best[b]:
                    best[a] = best[b] = min(best[a], best[b])
                    changed = True
    return {i: (len(sets[i]), best[i]) for i in sets}


def made_up_corpus(seed, copies=12):
    """Made-up texts: random words, edited copies, a shared passage and odd cases."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))

    passage = [word() for _ in range(40)]
    texts = [None, "", "  \n\t", "One", "one", "a b", "A  B", "a b c", "x\x00y z q w", "  nbsp is a word"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(3, 90))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append((" " * rng.randint(1, 2)).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
        texts.append(" ".join(passage + [word() for _ in range(rng.randint(5, 60))]))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_sets_have_the_size_of_word_sets(width):
    rows = made_up_corpus(width)
    found = list(shingle_sets([t for _, t in rows], width))
    assert [len(s) for s in found] == [len(shingles_of(t, width)) for _, t in rows]


def test_overlap_search_finds_every_match():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.choice(60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(150)]
    search = set_join.OverlapSearch(sets)
    for percent in (50, 80, 100):
        for query in sets[:60]:
            want = [i for i, s in enumerate(sets)
                    if 100 * len(np.intersect1d(s, query)) >= percent * len(np.union1d(s, query))]
            assert search.matches(query, percent) == want


def test_small_groups_are_linked_by_overlap_search(monkeypatch):
    asked, matches = [], set_join.OverlapSearch.matches
    monkeypatch.setattr(set_join.OverlapSearch, "matches", lambda self, query, percent: asked.append(len(query)) or matches(self, query, percent))
    sets = [np.arange(n, dtype=np.uint64) for n in (20, 19, 18, 5)]
    assert list(set_join.link_sets([3, 4, 7, 9], sets, 90)) == [(4, 3), (7, 3)]
    assert asked == [20, 19, 18, 5]


@pytest.mark.parametrize("block_sets", [1000, 5])
def test_groups_equal_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(set_join, "PIVOTS", 2)
    monkeypatch.setattr(set_join, "LIST_ROWS", 9)
    rows = made_up_corpus(block_sets)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs, 4, 85).collect()}
    assert got == components(rows, 4, 85)


def test_groups_of_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert set_join.similar_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")]
    got = set_join.similar_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (4, 4), (4, 4), (9, 4)]
