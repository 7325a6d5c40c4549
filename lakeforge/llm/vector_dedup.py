"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codes is a cell of their
product grid, and every vector is stored in its nearest cell.  A search visits cells in
the order of their distance, as many as it takes to reach the target recall for vectors
at the very edge of similarity, and compares exactly with all vectors found there.

Equal vectors are merged first.  Crowded cells are compared in blocks, and a block
returns counts and a spanning set of links instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.storage import Workspace

#: Vectors that the codebooks are fitted on at most.
SAMPLE = 20_000
#: Mean number of vectors in a cell; the grid grows with the table.
CELL_VECTORS = 64
BLOCK_VECTORS = 2000
RECALL = 0.99


def distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (codes**2).sum(axis=1) - 2 * x @ codes.T


def fit_codes(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``count`` clusters; fewer if there are fewer vectors."""
    codes = x[np.random.default_rng(0).permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        nearest = distances(x, codes).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        codes[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codes


@dataclass
class MultiIndex:
    """Codebooks of the two halves and the number of cells that a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each vector, nearest first.

        A cell can be among the first ``visits`` only if the ranks of its codes, counted
        from 1, have a product of at most ``visits``, so only those pairs are ordered.
        """
        half = x.shape[1] // 2
        near = [distances(x[:, :half], self.first), distances(x[:, half:], self.second)]
        order = [np.argsort(d, axis=1, kind="stable")[:, :visits] for d in near]
        near = [np.take_along_axis(d, o, axis=1) for d, o in zip(near, order, strict=True)]
        a, b = np.indices((order[0].shape[1], order[1].shape[1])).reshape(2, -1)
        possible = (a + 1) * (b + 1) <= visits
        a, b = a[possible], b[possible]
        best = np.argsort(near[0][:, a] + near[1][:, b], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0][:, a] * len(self.second) + order[1][:, b], best, axis=1)

    @classmethod
    def fit(cls, x: np.ndarray, vectors: int, cosine: float, recall: float) -> MultiIndex:
        """An index for a table of so many vectors, fitted on the unit vectors ``x``.

        Visits are counted on partners made for up to 2000 of them, at exactly the least
        similarity and in random directions.
        """
        half, count = x.shape[1] // 2, max(2, isqrt(vectors // CELL_VECTORS))
        index = cls(fit_codes(x[:, :half], count), fit_codes(x[:, half:], count))
        rng = np.random.default_rng(1)
        asked = x[rng.permutation(len(x))[:2000]]
        away = rng.standard_normal(asked.shape)
        away -= (away * asked).sum(axis=1, keepdims=True) * asked
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        partners = cosine * asked + np.sqrt(1 - cosine**2) * away
        own = index.cells(partners, 1)
        ranks = np.concatenate([
            np.where((hit := index.cells(asked[i: i + 100], len(index.first) * len(index.second)) == own[i: i + 100]).any(axis=1),
                     hit.argmax(axis=1), 0) for i in range(0, len(asked), 100)])
        index.visits = int(np.quantile(ranks, recall)) + 1
        return index


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Side:
    """Unit vectors that ask or answer in one block.

    ``cells`` lists cells and ``owners`` the vector that each belongs to: the home cell of one
    that asks, all cells that the search of one that answers visits.
    """

    ids: np.ndarray
    x: np.ndarray
    copies: np.ndarray
    cells: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        cells = table["cells"].combine_chunks()
        return cls(table["id"].to_numpy(), unit_vectors(table["vector"]), table["copies"].to_numpy(),
                   cells.flatten().to_numpy(), np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy()))


def link_block(asked: Side, stored: Side, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges (a, b) that connect the linked vectors of two sides, and the links of each a.

    A link counts for the vector that asks, and for the one that answers only if its own
    search does not visit the other's home cell, so that each end counts it once.
    """
    row, col = np.nonzero((asked.x @ stored.x.T >= cosine) & (asked.ids[:, None] != stored.ids))
    homes, home = np.unique(asked.cells, return_inverse=True)
    visited = np.zeros((len(homes), len(stored.ids)), bool)
    known = np.isin(stored.cells, homes)
    visited[np.searchsorted(homes, stored.cells[known]), stored.owners[known]] = True
    unseen = ~visited[home[row], col]
    links = np.concatenate((
        np.bincount(row, weights=stored.copies[col], minlength=len(asked.ids)),
        np.bincount(col[unseen], weights=asked.copies[row[unseen]], minlength=len(stored.ids)))).astype(np.int64)
    left, right = asked.ids.copy(), stored.ids.copy()
    while True:
        least = np.minimum(left[row], right[col])
        if (left[row] == least).all() and (right[col] == least).all():
            break
        np.minimum.at(left, row, least)
        np.minimum.at(right, col, least)
    return np.concatenate((asked.ids, stored.ids)), np.concatenate((left, right)), links


def linked_vectors(vectors: DataFrame, cosine: float, recall: float, work: Workspace) -> DataFrame:
    """``near_duplicates`` of valid vectors that all have the same length."""
    spark = vectors.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1) + 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["vec_id", "vector"])

    packed = work.store(vectors.mapInArrow(pack, "vec_id long, vector binary"), "packed")
    classes = work.store(packed.groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")
    count = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    index = spark.sparkContext.broadcast(
        MultiIndex.fit(unit_vectors(sample["vector"].combine_chunks()), count, cosine, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                cells = index.value.cells(unit_vectors(part.column(0)), index.value.visits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64()))],
                    names=["vector", "id", "copies", "cells"])

    placed = work.store(classes.mapInArrow(place, "vector binary, id long, copies long, cells array<long>"), "placed")
    blocks = (F.floor(F.col("n") / BLOCK_VECTORS) + 1).cast("int")
    stored = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.count(F.lit(1)).alias("n")).select(
        "cell", blocks.alias("stored"))
    asking = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        "cell", blocks.alias("asking"))
    crowds = work.store(stored.join(asking, "cell"), "crowds")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    questions = placed.select("*", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell")).join(crowds, "cell").select(
        "cell", block("asking").alias("q"), every("stored").alias("s"), "id", "copies", "vector", F.array("home").alias("cells"),
        F.lit(True).alias("asks"))
    answers = placed.withColumn("cell", F.col("cells")[0]).join(crowds, "cell").select(
        "cell", every("asking").alias("q"), block("stored").alias("s"), "id", "copies", "vector", "cells", F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asked, stored = table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))
        if not asked.num_rows or not stored.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        a, b, links = link_block(Side.of(asked), Side.of(stored), cosine)
        some = (a != b) | (links > 0)
        return pa.table({"a": a[some], "b": b[some], "links": links[some]})

    found = work.store(questions.unionByName(answers).groupBy("cell", "q", "s").applyInArrow(
        compare, "a long, b long, links long"), "found")
    groups = connected_components(found.select("a", "b"), work).withColumnRenamed("node", "id")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    summary = work.store(classes.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "summary")
    return packed.join(summary, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors link when their cosine in double precision is at least ``cosine``.  ``n_links``
    counts the other vectors linked directly; ``component_id`` is the smallest vec_id
    reachable by links and ``kept`` marks the vector of that id.  Vectors that are NULL,
    zero, or hold NULL or non-finite values link with nothing, and others only with vectors
    of the same length.  Links reported are exact; about ``recall`` of those at the edge of
    similarity, and more of the closer ones, are found.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "near-duplicates")
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    size = F.size("embedding")
    counts = given.where(valid).groupBy(size.alias("n")).count().where("count > 1").orderBy("n").collect()
    sizes = [r["n"] for r in counts]
    result = given.where(~(valid & size.isin(sizes))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for n in sizes:
        result = result.unionByName(linked_vectors(given.where(valid & (size == n)), cosine, recall, work))
    return result
