"""Spelling variants against a plain version that compares all pairs of words."""

import random
import re
from collections import Counter

import pytest

from lakeforge.llm import spelling
from lakeforge.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, min_letters, min_count, ratio):
    runs = (r.translate({i: i + 32 for i in range(65, 91)}) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in Counter(r for r in runs if len(r) >= min_letters).items() if n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items())


@pytest.mark.parametrize("trie_words", [20_000, 40, 3])
def test_equals_comparing_all_pairs(spark, monkeypatch, trie_words):
    """Made-up words with misspelt copies, accents, chains of forms and a very long word."""
    monkeypatch.setattr(spelling, "TRIE_WORDS", trie_words)
    rng = random.Random(4)
    letters = "abeisé÷Éß"
    texts = [None, "", "12 !", "x" * 5000 + " " + "x" * 4999 + " " + "x" * 4999 + " " + "x" * 5000]
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randrange(3, 9)))
        for count in (rng.choice([1, 3, 60, 250]), 3, 1, 25):
            texts.append(f"{word} {word.upper()}," * count)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.randrange(2):]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = spelling_variants(docs, 4, 2, 3).select("word", "form", "root", "n", "n_near", "form_n")
    assert sorted(map(tuple, found.collect())) == plain(texts, 4, 2, 3)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("short", ), (None, )], "text string")).collect() == []
