"""Repeated passages against a plain version that lists every window."""

import random
import re
from collections import Counter

import pytest

from lakeforge.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile("[^\x20\x09-\x0d]+")


def plain(texts, width):
    words = [WORDS.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i: i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - width + 1) if counts[tuple(w[i: i + width])] > 1 for k in range(width)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts():
    """Invented texts: shared passages, copies, periodic and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["é", "É", "Öl", "a b", "　"]
    passage = [rng.choice(words) for _ in range(30)]
    texts = [None, "", " \t\n", "x", "a " * 700, "a b " * 60, "Ab ab AB " * 3, " ".join(passage), "\r\n".join(passage)]
    for _ in range(60):
        own = [rng.choice(words) for _ in range(rng.randrange(0, 60))]
        cut = rng.randrange(0, 25)
        place = rng.randrange(0, len(own) + 1)
        texts.append("  ".join(own[:place] + (passage[cut: cut + rng.randrange(3, 20)] if rng.random() < 0.6 else []) + own[place:]))
    return texts + texts[20:30] + texts[20:22]


@pytest.mark.parametrize(("width", "crowd"), [(1, 20_000), (4, 20_000), (12, 20_000), (12, 3), (12, 0)])
def test_equals_listing_all_windows(spark, width, crowd):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    rows = sorted(remove_repeated_passages(docs, width, crowd).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == plain(texts, width)
    assert {r.key for r in rows} == {"kept"}


def test_empty_table_and_clashing_columns(spark):
    empty = remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 5)
    assert empty.collect() == [] and empty.columns == ["doc_id", "text", "n_words", "n_removed"]
    odd = spark.createDataFrame([("a b c d", 1, None, "r"), ("a b c x", 2, None, "s")], "text string, n_words int, minimiser string, row string")
    assert sorted(map(tuple, remove_repeated_passages(odd, 3).collect())) == [
        ("d", None, "r", 4, 3), ("x", None, "s", 4, 3)]
    only = spark.createDataFrame([("a b",), ("a b",)], "text string")
    assert [tuple(r) for r in remove_repeated_passages(only, 2).collect()] == [("", 2, 2)] * 2
