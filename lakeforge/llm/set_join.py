"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

The search is exact.  Equal sets are merged first.  Two sets that reach the threshold
must share a shingle among the first few of each in any common order, so every set
posts only that prefix, rare shingles first; sets that share a posting form a cluster
of possible links.  Inside a cluster, the search asks for a set which others share at
least the overlap that the threshold demands, until all groups are known: it merges the short posting lists
with a heap and probes the few longest ones by binary search.

A cluster larger than ``BLOCK_SETS`` is searched in blocks.  All blocks share some
pivot sets, which connect most of a large group of near copies at once; sets outside
the cluster's largest component are then searched against every block with sets of a
possible size, so no link is lost and no task holds a whole cluster.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.numbering import number_within
from lakeforge.llm.shingles import shingle_sets
from lakeforge.llm.storage import Workspace

BLOCK_SETS = 1000
PIVOTS = 16
#: Common shingles are posted last.  Only the order of postings depends on them, so their
#: table, which is broadcast, is bounded.
COMMON_SHINGLES = 4_000_000
#: A longer list of postings is read in parts.
LIST_ROWS = 20_000
#: Inverted lists with more entries are probed by binary search where the overlap allows it.
LONG_LIST = 64


def needed_overlap(a: int, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Smallest common count with ``100 * common >= percent * union``."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


class OverlapSearch:
    """Inverted lists over sets of hashes, answering overlap queries.

    Hashes with the same owners, such as those of a passage that many texts quote, share
    one list; a query counts it once, with the number of its hashes as weight.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.keys, starts = np.unique(hashes[order], return_index=True)
        owners, ends = owners[order], np.append(starts[1:], len(hashes))
        numbers: dict[bytes, int] = {}
        self.list_of = np.array([numbers.setdefault(owners[a:b].tobytes(), len(numbers))
                                 for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.int64)
        self.owners = [np.frombuffer(x, np.int64) for x in numbers]

    def lists(self, query: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(weight, owners) of the lists that hold the query's hashes, shortest first."""
        if not len(self.keys):
            return []
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        numbers, weights = np.unique(self.list_of[at[self.keys[at] == query]], return_counts=True)
        return sorted(((w, self.owners[n]) for n, w in zip(numbers.tolist(), weights.tolist(), strict=True)),
                      key=lambda x: len(x[1]))

    def matches(self, query: np.ndarray, percent: int) -> list[int]:
        """Indices of the sets whose similarity with ``query`` reaches ``percent``."""
        merged, size = self.lists(query), len(query)
        least = max(1, -(-percent * size // 100))  # no partner needs less overlap than this
        if sum(w for w, _ in merged) < least:
            return []
        probes, probed = [], 0
        while merged and len(merged[-1][1]) > LONG_LIST and probed + merged[-1][0] < least:
            probes.append(merged.pop())
            probed += probes[-1][0]
        found, last, count = [], -1, 0
        for entry in heapq.merge(*((owners << 32 | weight).tolist() for weight, owners in merged), (len(self.sizes) << 32,)):
            owner, weight = entry >> 32, entry & 0xFFFFFFFF
            if owner == last:
                count += weight
                continue
            if last >= 0 and count >= least - probed:
                found.append((last, count))
            last, count = owner, weight
        if not found:
            return []
        ids, counts = np.array(found, np.int64).T
        needed = needed_overlap(size, self.sizes[ids], percent)
        for weight, owners in probes:
            possible = counts + probed >= needed
            ids, counts, needed = ids[possible], counts[possible], needed[possible]
            at = np.minimum(np.searchsorted(owners, ids), len(owners) - 1)
            counts = counts + weight * (owners[at] == ids)
            probed -= weight
        return ids[counts >= needed].tolist()


class Groups:
    """Disjoint sets of indices."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int, pivots: int = PIVOTS) -> Iterator[tuple[int, int]]:
    """Edges that connect exactly the sets connected by links, at most one per set.

    Partners are searched for the first ``pivots`` sets, then for all others outside the
    largest component found so far.
    """
    groups, search = Groups(len(ids)), OverlapSearch(sets)

    def ask(asked: Iterable[int]) -> None:
        for i in asked:
            for other in search.matches(sets[i], percent):
                groups.join(i, other)

    ask(range(min(pivots, len(ids))))
    roots = np.array([groups.root(i) for i in range(len(ids))])
    ask(i for i in np.flatnonzero(roots != np.bincount(roots).argmax()).tolist() if i >= pivots)
    for i in range(len(ids)):
        if groups.root(i) != i:
            yield ids[i], ids[groups.root(i)]


def _sets_of(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _edge_table(edges: Iterable[tuple[int, int]]) -> pa.Table:
    a, b = zip(*edges, strict=True) if (edges := list(edges)) else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def smallest_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The hashes among which prefixes mostly lie: twice the prefix, smallest first."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                low = [s[: 2 * prefix_length(len(s), percent)]
                       for s in shingle_sets(batch.column(0).slice(start, 500).to_pylist(), width)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low).view(np.int64))], names=["shingle"])

    return docs.select("text").mapInArrow(smallest, "shingle long")


def common_shingles(docs: DataFrame, width: int, percent: int, work: Workspace) -> Broadcast:
    """Hashes and counts of the common shingles, ordered by hash.

    If more than ``COMMON_SHINGLES`` repeat, only those above a higher count are common.
    """
    counts = work.store(smallest_shingles(docs, width, percent).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("count")).where("count > 1"), "common")
    least, held = 2, 0
    for row in sorted(counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        held += row["n"]
        if held > COMMON_SHINGLES:
            least = row["count"] + 1
            break
    rows = counts.where(F.col("count") >= least).toArrow()
    hashes = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return docs.sparkSession.sparkContext.broadcast((hashes[order], rows["count"].to_numpy()[order]))


def document_sets(docs: DataFrame, width: int, percent: int, common: Broadcast) -> DataFrame:
    """Size, digest and posted prefix of every document's shingle set.

    A posting of a very common shingle also names one of several parts of its list, so
    that no list has to be read by one task.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = common.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sizes, digests, prefixes, parts = [], [], [], []
                for doc_id, s in zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist(), width), strict=True):
                    known = np.zeros(len(s), np.int64)
                    if len(hashes) and len(s):
                        at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                        known = np.where(hashes[at] == s, counts[at], 0)
                    order = np.lexsort((s, known))[: prefix_length(len(s), percent)]
                    sizes.append(len(s))
                    digests.append(int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True))
                    prefixes.append(s[order].view(np.int64))
                    lists = known[order] // LIST_ROWS + 1
                    parts.append(np.where(lists > 1, (doc_id or 0) % lists, -1))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "prefix", "parts"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest long, prefix array<long>, parts array<long>")


def candidate_clusters(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """(node, component) of the sets that share a posting with one of similar size.

    A list of postings, in order of size, falls into runs without a gap too wide for a link.
    All of a run are tied to its smallest doc_id, and so are the runs of a list read in parts.
    """
    posted = sets.select("doc_id", "n_shingles", F.explode(F.arrays_zip("prefix", "parts")).alias("p")).select(
        "doc_id", "n_shingles", F.col("p.prefix").alias("shingle"), F.col("p.parts").alias("part"))
    by_size = Window.partitionBy("shingle", "part").orderBy("n_shingles", "doc_id")
    near = work.store(posted.withColumn(
        "gap", F.coalesce(F.col("n_shingles") * percent > F.lag("n_shingles").over(by_size) * 100, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("gap").over(by_size))
        .select("shingle", "part", "doc_id", F.min("doc_id").over(Window.partitionBy("shingle", "part", "run")).alias("other"))
        .where("doc_id != other or part >= 0"), "near")
    heads = near.where("part >= 0 and doc_id = other").select(
        "doc_id", F.min("doc_id").over(Window.partitionBy("shingle")).alias("other"))
    return connected_components(near.where("doc_id != other").select("doc_id", "other").unionByName(heads), work)


def cluster_blocks(clusters: DataFrame, classes: DataFrame, work: Workspace) -> DataFrame:
    """(doc_id, size, cluster, count, block, pivot): where each set is searched.

    A cluster has a block for every ``BLOCK_SETS`` sets, in the order of their size.  Pivot
    sets belong to all blocks.
    """
    turn = Window.partitionBy("cluster").orderBy(F.xxhash64(F.col("doc_id") + 1), "doc_id")
    smaller = Window.partitionBy("cluster").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sized = work.store(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        classes.select("doc_id", F.col("n_shingles").alias("size")), "doc_id"), "sized")
    starts = sized.groupBy("cluster", "size").agg(F.count(F.lit(1)).alias("sets")).select(
        "cluster", "size", F.coalesce(F.sum("sets").over(smaller), F.lit(0)).alias("start"))
    members = work.store(number_within(sized, ["cluster", "size"], [F.col("doc_id")], "place", work, sized.count()).join(
        starts, ["cluster", "size"]).select(
        "doc_id", "size", "cluster", F.floor((F.col("start") + F.col("place")) / BLOCK_SETS).cast("int").alias("block")), "members")
    counts = members.groupBy("cluster").agg((F.max("block") + 1).alias("count"))
    pivots = members.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= PIVOTS).select(
        "doc_id", F.lit(True).alias("chosen"))
    return members.join(counts, "cluster").join(pivots, "doc_id", "left").select(
        "doc_id", "size", "cluster", "count", "block", (F.col("chosen").isNotNull() & (F.col("count") > 1)).alias("pivot"))


def full_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``members`` with the whole shingle set of each document, as packed hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed = pa.array([s.tobytes() for s in shingle_sets(part.column(0).to_pylist(), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], packed], names=[*part.schema.names[1:], "hashes"])

    joined = docs.join(members, "doc_id").select("text", *members.columns)
    schema = ", ".join(f"{n} {t}" for n, t in members.dtypes)
    return joined.mapInArrow(pack, f"{schema}, hashes binary")


def links_in_blocks(sets: DataFrame, percent: int) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "descending"), ("doc_id", "ascending")])
        return _edge_table(link_sets(table["doc_id"].to_pylist(), _sets_of(table["hashes"]), percent))

    placed = sets.withColumn("at", F.explode(F.when(
        F.col("pivot"), F.sequence(F.lit(0), F.col("count") - 1)).otherwise(F.array("block"))))
    return placed.select("cluster", "at", "doc_id", "pivot", "hashes").groupBy("cluster", "at").applyInArrow(
        search, "a long, b long")


def links_across_blocks(sets: DataFrame, groups: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Links of sets outside their cluster's largest group with all of the cluster.

    ``groups`` has the (node, component) found within blocks; only clusters of several
    blocks are searched.
    """
    def search(table: pa.Table) -> pa.Table:
        asked = table.filter(table["outside"])
        others = table.filter(pc.invert(table["outside"]))
        if not asked.num_rows or not others.num_rows:
            return _edge_table([])
        index, ids, edges = OverlapSearch(_sets_of(asked["hashes"])), asked["doc_id"].to_pylist(), []
        for doc_id, query in zip(others["doc_id"].to_pylist(), _sets_of(others["hashes"]), strict=True):
            edges += [(doc_id, ids[m]) for m in index.matches(query, percent) if ids[m] != doc_id]
        return _edge_table(edges)

    large = sets.where("count > 1")
    grouped = work.store(large.drop("hashes").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")), "grouped")
    by_count = Window.partitionBy("cluster").orderBy(F.desc("n"), "component")
    largest = grouped.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "place", F.row_number().over(by_count)).where("place = 1").select("cluster", "component")
    outside = work.store(grouped.join(largest, ["cluster", "component"], "left_anti").select("doc_id", "cluster", "block", "size"), "outside")
    asking = outside.groupBy("cluster", F.col("block").alias("ask")).agg(F.min("size").alias("low"), F.max("size").alias("high"))
    answering = grouped.groupBy("cluster", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    pairs = work.store(asking.join(answering, "cluster").where(
        (F.col("ask") != F.col("block")) & (F.col("low") * percent <= F.col("most") * 100)
        & (F.col("least") * percent <= F.col("high") * 100)).select("cluster", "ask", "block"), "pairs")
    asked = large.select("cluster", "doc_id", "hashes", F.col("block").alias("ask")).join(
        outside.select("doc_id"), "doc_id").join(pairs, ["cluster", "ask"])
    others = large.select("cluster", "doc_id", "hashes", "block").join(pairs, ["cluster", "block"])
    columns = ["cluster", "ask", "block", "doc_id", "hashes"]
    return asked.select(*columns, F.lit(True).alias("outside")).unionByName(
        others.select(*columns, F.lit(False).alias("outside"))).groupBy("cluster", "ask", "block").applyInArrow(
        search, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest doc_id reachable by links, the document itself included.  NULL, empty and
    wordless texts have no shingles and link with nothing, not even with each other.
    Rows that repeat a doc_id share its component.  A NULL doc_id gets a NULL
    component.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "similar-groups")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")
    common = common_shingles(named, width, percent, work)
    described = work.store(document_sets(docs, width, percent, common), "described")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = work.store(filled.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"), F.first("parts").alias("parts")), "classes")
    clusters = work.store(candidate_clusters(classes, percent, work), "clusters")
    sets = work.store(full_sets(named, cluster_blocks(clusters, classes, work), width), "sets")
    links = work.store(links_in_blocks(sets, percent), "links")
    groups = connected_components(links, work)
    across = work.store(links_across_blocks(sets, groups, percent, work), "across")
    groups = connected_components(groups.select("node", "component").unionByName(
        across.select(F.col("a").alias("node"), F.col("b").alias("component"))), work)
    smallest = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    smallest = work.store(smallest, "smallest")
    return described.select("doc_id", "n_shingles", "digest").join(smallest, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
