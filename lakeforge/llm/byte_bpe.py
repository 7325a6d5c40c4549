"""Byte-level BPE encoding and decoding with published vocabularies.

A piece of text starts as single bytes; the neighbouring pair with the lowest rank,
leftmost first, is merged until no pair has a rank.  A segment tree over the byte
positions holds the rank of the pair that starts at each live part, so the next merge is
at its root and a merge costs a few updates of logarithmic length, however long the piece.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.units import UnitMemo, per_worker

#: The split pattern published with the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys (left id, right id) of all pairs that merge, in order, and the merged ids."""
    pairs = {}
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            left, right = ranks.get(token[:k]), ranks.get(token[k:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(keys)
    return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]


class MergeTrees:
    """Merges many pieces side by side, each with its own segment tree.

    Leaf ``i`` of a tree holds the rank of the pair of parts that starts at byte ``i``,
    followed by ``i`` itself, so the root names the leftmost pair of lowest rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.keys, self.merged = pair_table(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = np.int64(1 << 62)

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of pairs; parts after the end have the id -1."""
        wanted = left << 32 | np.maximum(right, 0)
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = (self.keys[found] == wanted) & (right >= 0)
        return np.where(known, self.merged[found] * width + at, self.none)

    def merge(self, pieces: list[bytes], width: int) -> np.ndarray:
        """Ids of pieces of at most ``width`` bytes, a power of two; -1 where no part starts."""
        count = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        places = np.arange(width)
        parts = np.full((count, width + 1), -1, np.int64)
        parts[:, :width] = np.where(places < lengths[:, None], self.single[data], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), self.none)
        tree[:, width:] = self._leaf(np.maximum(parts[:, :-1], 0), parts[:, 1:], places, width)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low: 2 * low] = np.minimum(tree[:, 2 * low: 4 * low: 2], tree[:, 2 * low + 1: 4 * low: 2])
        rows = np.flatnonzero(tree[:, 1] < self.none)
        while len(rows):
            root = tree[rows, 1]
            at = root % width
            gone = after[rows, at]
            following = after[rows, gone]
            parts[rows, at] = root // width
            parts[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            previous = before[rows, at]
            self._update(tree, rows, gone, np.full(len(rows), self.none), width)
            self._update(tree, rows, at, self._leaf(parts[rows, at], parts[rows, following], at, width), width)
            inner = previous >= 0
            some, left = rows[inner], previous[inner]
            self._update(tree, some, left, self._leaf(parts[some, left], parts[some, at[inner]], left, width), width)
            rows = rows[tree[rows, 1] < self.none]
        return parts[:, :width]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, key: np.ndarray, width: int) -> None:
        """Set one leaf in each tree and the minima above it."""
        node = at + width
        tree[rows, node] = key
        while width > 1:
            key = np.minimum(key, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = key
            width >>= 1


class ByteBpe:
    """Encoder and decoder for one rank table that ranks every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.trees = MergeTrees(ranks)
        self.pieces = regex.compile(pattern).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.memo = UnitMemo(self._encode_units)

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct pieces."""
        found, by_width = {}, {}
        for piece in pieces:
            whole = self.ranks.get(piece)
            if whole is not None:
                found[piece] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for start in range(0, len(group), step):
                some = group[start: start + step]
                ids = self.trees.merge(some, width)
                live = ids >= 0
                packed = ids[live].astype("<u4").tobytes()
                ends = (np.cumsum(live.sum(axis=1)) * 4).tolist()
                found.update(zip(some, map(packed.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        return found

    def _encode_units(self, units: list[str]) -> list[bytes]:
        split = [[p.encode("utf-8") for p in self.pieces(unit)] for unit in units]
        found = self.encode_pieces(list(set().union(*split)))
        return [b"".join(map(found.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL has none."""
        return self.memo.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_file(docs: DataFrame, path: str) -> bytes:
    """A small file by Spark, so that it may lie in any store that Spark reads."""
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``token_ids`` holds the ids of the whole text as little-endian unsigned 32-bit integers;
    the last column is the digest of the bytes that these ids decode to.  NULL and empty
    texts have no ids.  Existing columns of these names are replaced; all rows stay.
    """
    data = read_file(docs, ranks_path)
    key = hashlib.sha256(data).hexdigest()
    ranks = docs.sparkSession.sparkContext.broadcast(parse_ranks(data))
    added = {"token_ids": "binary", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    kept = [c for c in docs.columns if c.lower() not in added]
    at = [c.lower() for c in kept].index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_worker(("byte-bpe", key, pattern), lambda: ByteBpe(ranks.value, pattern))
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = coder.encode(part.column(at).to_pylist())
                columns = [
                    pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in ids])]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    schema = docs.select(*kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.select(*kept).withColumn(kept[at], F.col(kept[at]).cast("string")).mapInArrow(encode, schema)
