"""Ranked search of a corpus by the words of each query.

Documents are searched in blocks, one Arrow batch each.  For a query, a bitmap per term
says which documents of the block hold it.  Documents that hold the same terms of the
query share a presence mask, and a mask's highest possible score is the sum of its terms'
best scores in the block.  Masks are evaluated from the highest such score down, until no
document of the masks left can enter the ranking.  Blocks then compete for the final ranks.

Queries are taken in groups of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.shingles import span_hashes, text_batches, word_spans

#: Text of the queries that are sent to all tasks at once.
GROUP_BYTES = 4 << 20
#: Documents whose scores are worked out together.
STEP = 64

_OUTSIDE = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, text after text, and the number of terms of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, ends = word_spans(data, _OUTSIDE)
    bounds = np.concatenate(([0], np.cumsum(np.fromiter((len(x) + 1 for x in texts), np.int64, len(texts)))))
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))


class Queries:
    """Some queries as counted terms; a term is known by its place in ``terms``."""

    def __init__(self, texts: list[str | None]):
        hashes = [_terms([(t or "").encode("utf-8", "surrogatepass")])[0] for t in texts]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.counts = [np.unique(np.searchsorted(self.terms, h), return_counts=True) for h in hashes]
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.words = 0


class Postings:
    """Which documents of a block hold which query terms how often, sorted by term and document."""

    def __init__(self, texts: list, terms: np.ndarray):
        lengths, keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.size = len(texts)
        done = 0
        for batch in text_batches(texts):
            hashes, n = _terms(batch)
            doc = np.repeat(np.arange(done, done + len(batch)), n)
            term = np.searchsorted(terms, hashes)
            known = terms[np.minimum(term, len(terms) - 1)] == hashes if len(terms) else np.zeros(len(hashes), bool)
            key, count = np.unique(term[known] * self.size + doc[known], return_counts=True)
            keys.append(key)
            counts.append(count)
            lengths.append(n)
            done += len(batch)
        self.lengths = np.concatenate(lengths)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.counts = keys[order], counts[order]
        self.term, self.doc = np.divmod(self.keys, max(1, self.size))


def _frequencies(queries) -> Callable:
    """(term, documents, words): documents with each query term; term -1 has the totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Postings(batch.column("text").to_pylist(), queries.value.terms)
            term, documents = np.unique(found.term, return_counts=True)
            yield pa.record_batch({
                "term": np.append(term, -1), "documents": np.append(documents, np.count_nonzero(found.lengths)),
                "words": np.append(np.zeros(len(term), np.int64), found.lengths.sum())})
    return run


class Block:
    """Scores and bitmaps of the query terms in a block of documents."""

    def __init__(self, found: Postings, queries: Queries):
        longer = 25 + 75 * found.lengths * queries.documents // queries.words
        self.size, self.keys = found.size, found.keys
        self.scores = queries.weights[found.term] * (1_000_000_000 * found.counts // (1000 * found.counts + 8 * longer[found.doc]))
        self.best = np.zeros(len(queries.terms), np.int64)
        np.maximum.at(self.best, found.term, self.scores)
        self.row = np.cumsum(np.bincount(found.term, minlength=len(queries.terms)) > 0) - 1
        bits = np.zeros((int(self.row[-1]) + 1, self.size), bool)
        bits[self.row[found.term], found.doc] = True
        self.bits = np.packbits(bits, axis=1)

    def rank(self, terms: np.ndarray, repeats: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents of the block by score, then by ``ids``, and their scores."""
        held = self.best[terms] > 0
        terms, repeats = terms[held], repeats[held]
        best = self.best[terms] * repeats
        order = np.argsort(-best, kind="stable")
        terms, repeats, best = terms[order], repeats[order], best[order]
        # The 64 most valuable terms make the mask; any others count as present.
        present = np.unpackbits(self.bits[self.row[terms[:64]]], axis=1, count=self.size)
        packed = np.zeros((8, self.size), np.uint8)
        packed[: (len(present) + 7) // 8] = np.packbits(present, axis=0, bitorder="little")
        masks, member = np.unique(np.ascontiguousarray(packed.T).view("<u8").ravel(), return_inverse=True)
        bits = (masks[:, None] >> np.arange(len(present), dtype=np.uint64)) & np.uint64(1)
        limit = (bits.astype(np.int64) @ best[:64] + best[64:].sum())[member]
        docs = np.argsort(-limit, kind="stable")
        docs = docs[: np.count_nonzero(limit > 0)]
        kept, scores, at, step = docs[:0], np.zeros(0, np.int64), 0, STEP
        while at < len(docs) and (len(kept) < top or limit[docs[at]] >= scores[-1]):
            new = docs[at: at + step]
            key = terms[:, None] * self.size + new
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            exact = (np.where(self.keys[place] == key, self.scores[place], 0) * repeats[:, None]).sum(axis=0)
            kept, scores = np.concatenate((kept, new)), np.concatenate((scores, exact))
            first = np.lexsort((ids[kept], -scores))[:top]
            kept, scores = kept[first], scores[first]
            at, step = at + step, 2 * step
        return kept[scores > 0], scores[scores > 0]


def _rank_blocks(queries, top: int) -> Callable:
    """(query, doc_id, score) of the best documents of each block for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Postings(batch.column("text").to_pylist(), queries.value.terms)
            if not len(found.keys):
                continue
            block = Block(found, queries.value)
            doc_ids = batch.column("doc_id")
            ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            ranked = [block.rank(*terms, ids, top) for terms in queries.value.counts]
            yield pa.record_batch({
                "query": np.repeat(np.arange(len(ranked)), [len(docs) for docs, _ in ranked]).astype(np.int32),
                "doc_id": doc_ids.take(pa.array(np.concatenate([docs for docs, _ in ranked]))),
                "score": np.concatenate([scores for _, scores in ranked])})
    return run


def _weigh(queries: Queries, texts: DataFrame) -> None:
    """Count documents, words and the documents of each term, and weigh rare terms higher."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)
    rows = texts.select("text").mapInArrow(_frequencies(shared), "term long, documents long, words long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    found = {r.term: r for r in rows}
    if -1 in found:
        queries.documents, queries.words = found[-1].documents, found[-1].words
    for i in range(len(queries.terms)):
        holding = found[i].documents if i in found else 0
        queries.weights[i] = math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * holding + 1)))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item, the best first.

    Terms are maximal runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term adds its weight, floor(1000 ln((2N + 2) / (2 df + 1))), times
    10^9 tf div (1000 tf + 8 m), once for each time the item holds it; m is 25 plus 75
    times the document's length over the mean length.  Documents without terms count
    neither in N nor in the mean.

    Equal scores follow doc_id, NULL last; only scores above 0 are ranked.  An item
    without terms (NULL or empty) or without matches has no rows.  Each row of ``items``
    is ranked for itself, also if its id repeats, and so is each row of ``docs``.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ranked = []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).select("item_id", "text").collect()
        queries = Queries([r.text for r in rows])
        _weigh(queries, texts)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = texts.mapInArrow(_rank_blocks(spark.sparkContext.broadcast(queries), top), "query int, doc_id long, score long")
        place = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked.append(best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).join(
            F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
