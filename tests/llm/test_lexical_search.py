"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from lakeforge.llm import lexical_search
from lakeforge.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in TERM.findall(text or "")]


def plain(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    total, words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        asked = Counter(terms(text))
        scored = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * total // words if words else 0
            score = sum(r * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, r in asked.items() if bag[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("group_bytes", [4 << 20, 3000])
def test_equals_scoring_every_document(spark, monkeypatch, group_bytes):
    """Invented texts with ties, odd characters, repeated rows and a very long query."""
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", group_bytes)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(400)] + ["Été", "été", "x y", "A-b", "don't", "B", "中文"]
    docs = [(i, rng.choice(["", " ", "\n", ","]).join(["", *rng.choices(words, k=rng.randrange(0, 60))]) if i % 7 else " ".join(rng.choices(words, k=40))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "b " * 5000), (None, "w1 w2 b"), (None, "w1 w2 b"), (5, docs[5][1]), (304, "w1 w2 b"), (305, "w1 w2 b")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "unseen"), (43, " ".join(words * 2)), (44, "W1 w2 B b")]
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain(docs, items, 10)


def test_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(7, "b"), (7, "b"), (None, "a")], "item_id long, text string")
    assert ranked_search(none, items).collect() == []
    assert ranked_search(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in ranked_search(docs, items).collect()) == [(0, 1, 1), (7, 1, 1), (7, 1, 1)]
