"""Spelling variants: words that differ by one letter from a far more frequent word.

Letters are dealt into groups, and a word becomes the list of how often each group occurs
in it.  A trie holds these lists, one count a level.  One inserted, deleted or replaced
letter changes at most one count by plus one and at most one by minus one, so a search
walks down the trie with a budget of one surplus and one deficit.  The words at the leaves
it reaches are then compared letter by letter.

A large vocabulary is split over many tries by the first counts of each word.  A word is
looked up in every trie that its budget can reach, and the partial answers are combined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import Workspace

LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 20
#: Words of one trie.
TRIE_WORDS = 50_000
#: Words looked up at the same time.
STEP = 4_000
#: Higher counts are taken as this one; counts that differ by one then still do, or are equal.
MOST = 14

#: Frequent letters come first, so that the first counts tell most words apart.
_GROUP = np.arange(256) % GROUPS
for _place, _letter in enumerate("etaoinshrdlucmwfgypbvkjxqz"):
    _GROUP[ord(_letter)] = _place % GROUPS


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """(word, n): runs of letters of the texts with A-Z lower-cased, and their occurrences."""
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))).alias("word"))
    return runs.groupBy(F.translate("word", upper, lower).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class WordTable:
    """Words of letters up to U+00FF as one byte array, with their letter-group counts."""

    def __init__(self, words: list[str]):
        data = "".join(words).encode("latin-1")
        self.data = np.frombuffer(data, np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        #: The first and last letters of each word; one edit leaves at least one end as it is.
        size = min(4, max(0, int(self.lengths.min(initial=9)) - 1) // 2)
        places = np.arange(size)
        powers = np.int64(256) ** places
        self.heads = self.data[self.starts[:, None] + places] @ powers
        self.tails = self.data[(self.starts + self.lengths - size)[:, None] + places] @ powers
        at = np.repeat(np.arange(len(words)), self.lengths) * GROUPS + _GROUP[self.data]
        self.counts = np.minimum(np.bincount(at, minlength=len(words) * GROUPS), MOST).reshape(-1, GROUPS).astype(np.int32)

    def _common(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        """How many letters agree from the given places on, going forward or backward."""
        length, open_ = np.zeros(len(one), np.int64), np.arange(len(one))
        step = 0
        while len(open_):
            open_ = open_[limit[open_] > step]
            open_ = open_[self.data[one[open_] + way * step] == self.data[other[open_] + way * step]]
            length[open_] += 1
            step += 1
        return length

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Those pairs of words that differ by one inserted, deleted or replaced letter."""
        able = np.flatnonzero(((self.heads[a] == self.heads[b]) | (self.tails[a] == self.tails[b])) & (a != b))
        a, b = a[able], b[able]
        la, lb = self.lengths[a], self.lengths[b]
        shorter = np.minimum(la, lb)
        head = self._common(self.starts[a], self.starts[b], shorter, 1)
        tail = self._common(self.starts[a] + la - 1, self.starts[b] + lb - 1, shorter, -1)
        return able[(np.abs(la - lb) <= 1) & (head + tail >= np.maximum(la, lb) - 1)]


class CountTrie:
    """Words arranged by successive letter-group counts."""

    def __init__(self, counts: np.ndarray, words: np.ndarray):
        #: For each level, the child of node i with count c at place i * (MOST + 3) + c + 1, or -1.
        self.levels = []
        node, nodes = np.zeros(len(words), np.int64), 1
        for level in range(GROUPS):
            keys, node_below = np.unique(node * (MOST + 3) + counts[words, level] + 1, return_inverse=True)
            children = np.full(nodes * (MOST + 3), -1, np.int32)
            children[keys] = np.arange(len(keys))
            self.levels.append(children)
            node, nodes = node_below, len(keys)
        order = np.argsort(node, kind="stable")
        self.words = words[order]
        self.leaves = np.searchsorted(node[order], np.arange(nodes + 1))

    def reachable(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``counts``, word): all words within one surplus and one deficit."""
        row, node = np.arange(len(counts), dtype=np.int32), np.zeros(len(counts), np.int32)
        spent = np.zeros(len(counts), np.int8)  # 1 for the surplus, 2 for the deficit
        for level, children in enumerate(self.levels):
            at = node * (MOST + 3) + counts[row, level] + 1
            found = []
            for change, price in ((0, 0), (1, 1), (-1, 2)):
                able = np.flatnonzero(spent & price == 0) if price else slice(None)
                child = children[at[able] + change]
                ok = child >= 0
                found.append((row[able][ok], child[ok], spent[able][ok] | price))
            row, node, spent = (np.concatenate(x) for x in zip(*found, strict=True))
        sizes = np.diff(self.leaves)[node]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.leaves[node], sizes)
        return np.repeat(row, sizes), self.words[at]


def _look_up(table: pa.Table) -> pa.Table:
    """(word, n, n_near, form, form_n) for the words of one trie's group, as far as this trie knows."""
    names, n = table["word"].to_pylist(), table["n"].to_numpy()
    words = WordTable(names)
    home = np.flatnonzero(table["home"].to_numpy(zero_copy_only=False))
    near, best = np.zeros(len(names), np.int64), np.full(len(names), -1)
    if len(home):
        trie = CountTrie(words.counts, home)
        place = np.empty(len(names), np.int64)  # the more frequent, then the smaller word comes first
        place[np.lexsort((np.argsort(np.argsort(np.array(names, object))), -n))] = np.arange(len(names))
        for first in range(0, len(names), STEP):
            row, other = trie.reachable(words.counts[first: first + STEP])
            pairs = words.one_edit(row + first, other)
            row, other = row[pairs] + first, other[pairs]
            near += np.bincount(row, minlength=len(names))
            order = np.lexsort((-place[other], row))
            best[row[order]] = other[order]
    found = np.flatnonzero(near)
    return pa.table({"word": table["word"].take(pa.array(found)), "n_near": near[found],
                     "form": table["word"].take(pa.array(best[found])), "form_n": n[best[found]]})


def _changes(depth: int) -> np.ndarray:
    """What one surplus and one deficit can do to ``depth`` counts; no change comes first."""
    one = np.eye(depth, dtype=np.int64)
    return np.concatenate([np.zeros((1, depth), np.int64), one, -one,
                           *[one[i] - np.delete(one, i, 0) for i in range(depth)]])


def _deal(tries: int) -> Callable:
    """(trie, word, n, home): each word at its own trie and at all others that can hold near words."""
    depth = min(GROUPS, math.ceil(math.log2(tries) / 1.5) + 2) if tries > 1 else 0
    factors = np.array([pow(0x5851F42D4C957F2D, k + 1, 1 << 64) for k in range(depth)], np.uint64)

    def trie_of(counts: np.ndarray) -> np.ndarray:
        mixed = (counts.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(tries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = WordTable(batch.column("word").to_pylist()).counts[:, :depth]
            own = trie_of(counts)
            sent = np.sort(np.stack([trie_of(np.maximum(counts + change, 0)) for change in _changes(depth)], 1), axis=1)
            new = np.ones(sent.shape, bool)
            new[:, 1:] = sent[:, 1:] != sent[:, :-1]
            row, at = np.nonzero(new)
            rows = pa.array(row)
            yield pa.record_batch({"trie": sent[row, at].astype(np.int64), "word": batch.column("word").take(rows),
                                   "n": batch.column("n").take(rows), "home": sent[row, at] == own[row]})
    return run


def _roots(words: DataFrame, ratio: float, work: Workspace) -> DataFrame:
    """(word, root) of the words that have a form.  Each pass doubles the steps taken.

    A form is at least ``ratio`` times as frequent, which bounds the number of steps.
    """
    roots = work.store(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most) / math.log(ratio)) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: float = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, at least
    ``min_letters`` long and found ``min_count`` times.  Near words differ by exactly one
    inserted, deleted or replaced letter; ``n_near`` counts them.  ``form`` is the near word
    found most often (of equals, the smallest in code-point order) if it is at least
    ``ratio`` times as frequent, else NULL.  ``root`` follows forms to the last one and is the
    word itself where there is none.  NULL and empty texts have no words; no words give no
    rows; repeated rows count each time; other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    work = Workspace(docs.sparkSession, "spelling")
    words = work.store(count_words(docs, min_letters, min_count), "words")
    tries = words.count() // TRIE_WORDS + 1
    # A number of partitions is given, since small rows that take long to look up would be put into few tasks.
    partial = words.mapInArrow(_deal(tries), "trie long, word string, n long, home boolean").repartition(
        4 * tries, "trie").groupBy("trie").applyInArrow(
        _look_up, "word string, n_near long, form string, form_n long")
    near = partial.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * F.lit(ratio)
    found = work.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "near")
    return found.join(_roots(found, ratio, work), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
