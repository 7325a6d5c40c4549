"""Token ids of a corpus in compressed files that answer queries without being unpacked.

Documents are written in ascending doc_id order.  Each row of the Parquet dataset is a
shard: a run of documents whose ids form one wavelet matrix.  The matrix keeps one bit
plane per bit of an id, highest first, each ordered by the bits above it, and counts the
ones before every block.  Reading a position, counting an id before a position and
finding an id's n-th occurrence each take one step per plane.
"""

from __future__ import annotations

import json
import zlib
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeforge.llm.byte_bpe import PATTERN, read_file
from lakeforge.llm.units import per_worker

BLOCK = 64  # bytes of a plane between two stored counts
#: A shard is closed once it holds this many ids; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 18
#: UTF-8 bytes of text that one task writes.
TASK_BYTES = 16 << 20
_IDS = pa.list_(pa.uint32())
_token_id = attrgetter("id")
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
#: A space inside or at the end of white space, whose piece depends on what stands around it.
_UNSAFE_CUT = f"{_SPACE} (?:{_SPACE}|$)"
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of non-negative integers as packed bit planes with rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.length = length
        self.planes = planes
        self.before = ranks  # ones before each block of a plane, then all of its ones
        self.zeros = [length - int(b[-1]) for b in ranks]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            values = np.concatenate((values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))))
        ranks = [np.concatenate(([0], np.cumsum(np.add.reduceat(_ONES[p], np.arange(0, len(p), BLOCK), dtype=np.int64))))
                 .astype("<u4") if len(p) else np.zeros(1, "<u4") for p in planes]
        return cls(len(values), planes, ranks)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | kind(1 << bit)
            out = above
        return out

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        data, block = self.planes[plane], end // (8 * BLOCK)
        whole = data[block * BLOCK: end // 8]
        rest = int(data[end // 8]) >> (8 - end % 8) if end % 8 else 0
        return int(self.before[plane][block]) + int(_ONES[whole].sum()) + rest.bit_count()

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for k, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(k, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the value's occurrences before ``end`` lie below the last plane."""
        start = 0
        for k, zeros in enumerate(self.zeros):
            low, high = self._ones(k, start), self._ones(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often a value occurs before a position."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, end)
        return stop - start

    def _find_bits(self, plane: int, bit: int, ns: np.ndarray) -> np.ndarray:
        """Places of the ``ns``-th ones or zeros of a plane, counted from 0."""
        data, before = self.planes[plane], self.before[plane].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * (8 * BLOCK), self.length) - before
        out = np.empty(len(ns), np.int64)
        for start in range(0, len(ns), 4096):
            some = ns[start: start + 4096]
            block = np.searchsorted(before, some, side="right") - 1
            at = np.minimum(block[:, None] * BLOCK + np.arange(BLOCK), len(data) - 1)
            counts = np.cumsum(np.unpackbits(data[at], axis=1) == bit, axis=1, dtype=np.int16)
            out[start: start + 4096] = block * (8 * BLOCK) + (counts <= (some - before[block])[:, None]).sum(axis=1)
        return out

    def select(self, value: int, ns: np.ndarray | None = None) -> np.ndarray:
        """Positions of the ``ns``-th occurrences of a value, counted from 0; of all by default."""
        start, stop = self._range(value, self.length) if not value >> len(self.planes) else (0, 0)
        at = np.arange(start, stop) if ns is None else start + np.asarray(ns, np.int64)
        if len(at) and not start <= at.min() <= at.max() < stop:
            raise IndexError(f"{value} occurs {stop - start} times")
        for k in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - k) & 1
            at = self._find_bits(k, bit, at - self.zeros[k] if bit else at)
        return at


def _byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Bytes that are characters of the alphabet stand for themselves; the others take the
    alphabet's remaining characters in order.
    """
    alphabet = sorted(ByteLevel.alphabet())
    others = iter(c for c in alphabet if ord(c) > 255)
    return "".join(chr(b) if chr(b) in alphabet else next(others) for b in range(256))


class _Known:
    """A list for each string of earlier batches; those of new strings are made together.

    A string is kept if a batch holds it ``least`` times.  A full table keeps the half that
    it met first.
    """

    def __init__(self, make: Callable[[list[str]], pa.ListArray], limit: int, least: int):
        self.make = make
        self.limit = limit
        self.least = least
        self.keys, self.lists = pa.array([], pa.string()), pa.array([], _IDS)

    def find(self, keys: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Lists, and for each key the place of its own among them."""
        coded = keys.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.keys)
        new = coded.dictionary.filter(at.is_null())
        made = self.make(new.to_pylist())
        places = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        places[places < 0] = len(self.keys) + np.arange(len(new))
        lists = pa.concat_arrays([self.lists, made])
        places = places[coded.indices.to_numpy()]
        often = pa.array(np.bincount(places, minlength=len(lists))[len(self.keys):] >= self.least)
        keep = pc.and_(often, pc.less_equal(pc.binary_length(new), 64))
        self.keys = pa.concat_arrays([self.keys, new.filter(keep)])
        self.lists = pa.concat_arrays([self.lists, made.filter(keep)])
        if len(self.keys) > self.limit:
            self.keys, self.lists = self.keys[: self.limit // 2], self.lists[: self.limit // 2]
        return lists, places


def _join_lists(lists: pa.ListArray, ends: np.ndarray) -> pa.ListArray:
    """Neighbouring lists as one, up to each of the given ends."""
    return pa.ListArray.from_arrays(lists.offsets.take(pa.array(np.append(0, ends))), lists.values)


class LibraryEncoder:
    """Whole-text ids of a byte-level tokenizer file, as the tokenizers library gives them.

    Texts are cut before their spaces, and each distinct word of a batch is looked up once.
    The pieces that the file's split pattern finds in new words go through the library's
    model.  A cut is safe unless the space has white space before it and none but white
    space or the end after it; texts with such a space are not cut.
    """

    def __init__(self, definition: bytes, limit: int = 1_000_000):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space"), spec["normalizer"]) != (
                "ByteLevel", True, False, None):
            raise ValueError("the tokenizer must split texts by the byte-level pattern and change nothing else")
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.largest_id = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.characters = _byte_characters()
        self.pattern = regex.compile(PATTERN)
        self.pieces = _Known(lambda pieces: pa.array(list(map(self._encode_piece, pieces)), _IDS), limit, least=1)
        self.words = _Known(self._encode_words, limit, least=2)

    def _encode_piece(self, piece: str) -> list[int]:
        return list(map(_token_id, self.model.tokenize(charmap_decode(piece.encode("utf-8"), "strict", self.characters)[0])))

    def _encode_pieces(self, found: list[list[str]]) -> pa.ListArray:
        """Ids of each text, given as its pieces."""
        lists, places = self.pieces.find(pa.array(list(chain.from_iterable(found)), pa.string()))
        return _join_lists(lists.take(pa.array(places)), np.cumsum(list(map(len, found)), dtype=np.int64))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Ids of each word with a space before it."""
        split = self.pattern.findall
        return self._encode_pieces([[" " + w] if w.isalpha() else split(" " + w) for w in words])

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL has none."""
        texts = texts.cast(pa.string()).fill_null("")
        special = pa.array(np.zeros(len(texts), bool))
        for string in self.special:
            special = pc.or_(special, pc.match_substring(texts, string))
        whole = pc.or_(special, pc.match_substring_regex(texts, _UNSAFE_CUT))
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, ends = cut.flatten(), cut.offsets.to_numpy()
        lists, places = self.words.find(words)
        # no space stands before a text's first word
        first = pc.if_else(special, "", pc.if_else(whole, texts, words.take(cut.offsets[:-1])))
        by_library = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(special).to_pylist()]
        places[ends[:-1]] = len(lists) + np.arange(len(texts))
        places[ends[:-1][special.to_numpy(zero_copy_only=False)]] = len(lists) + len(texts) + np.arange(len(by_library))
        lists = pa.concat_arrays([
            lists, self._encode_pieces(list(map(self.pattern.findall, first.to_pylist()))), pa.array(by_library, _IDS)])
        return _join_lists(lists.take(pa.array(places)), ends[1:])

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        return self.encode_batch(pa.array([text], pa.string())).flatten().to_numpy().astype("<u4").tobytes()


SHARD_SCHEMA = ("part int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "planes array<binary>, ranks array<binary>")


_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def _bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``TASK_BYTES`` of text, or one longer text."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // TASK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Write the ids of every text, each document followed by ``end_id``, to ``path``.

    NULL texts count as empty.  Rows that repeat a doc_id follow each other; NULL ids come
    first.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_file(docs, tokenizer_path))
    key = sha256(definition.value).hexdigest()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(end_id, LibraryEncoder(definition.value).largest_id).bit_length()
    kind = np.uint16 if bits <= 16 else np.uint32

    def shard(part: int, before: int, ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(tokens), bits)
        return pa.RecordBatch.from_pylist([{
            "part": part, "before": before, "n_tokens": matrix.length, "doc_ids": ids,
            "doc_tokens": [len(t) for t in tokens], "planes": [p.tobytes() for p in matrix.planes],
            "ranks": [r.tobytes() for r in matrix.before]}], schema=_ARROW)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_worker(("library", key), lambda: LibraryEncoder(definition.value))
        part, before, held, ids, tokens = 0, 0, 0, [], []
        for batch in chain.from_iterable(map(_bounded, batches)):
            part = batch.column("part")[0].as_py()
            encoded = coder.encode_batch(batch.column("text"))
            values, ends = encoded.values.to_numpy().astype(kind), encoded.offsets.to_numpy()
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), ends[:-1], ends[1:], strict=True):
                ids.append(doc_id)
                tokens.append(np.append(values[start:end], kind(end_id)))
                held += len(tokens[-1])
                if held >= SHARD_TOKENS:
                    yield shard(part, before, ids, tokens)
                    before, held, ids, tokens = before + held, 0, [], []
        if ids:
            yield shard(part, before, ids, tokens)

    ordered = docs.repartitionByRange(size // TASK_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SHARD_SCHEMA).write.option(
        "compression", "zstd").parquet(path)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    """Every shard's other columns and its matrix, as stored."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
            yield row, WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row.pop("planes")],
                                     [np.frombuffer(r, "<u4") for r in row.pop("ranks")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its written ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its
    ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = {r["part"]: r["n"] for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    parts = sorted(totals)
    first = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0), strict=False))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            counts, ends = row["doc_tokens"], np.cumsum(row["doc_tokens"])
            data = memoryview(matrix.values().astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), counts, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts + row["before"] + first[row["part"]]),
                pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_frequencies(spark: SparkSession, path: str, token_ids: list[int]) -> DataFrame:
    """(token_id, occurrences) of each given id in all documents, without unpacking them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            yield pa.RecordBatch.from_pydict({
                "token_id": pa.array(token_ids, pa.int64()),
                "occurrences": pa.array([matrix.rank(t, row["n_tokens"]) for t in token_ids], pa.int64())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "planes", "ranks")
    return shards.mapInArrow(count, "token_id long, occurrences long").groupBy("token_id").agg(
        F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """(doc_id, position) of every occurrence of an id; positions count from 0 in the document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            at, ends = matrix.select(token_id), np.cumsum(row["doc_tokens"])
            doc = np.searchsorted(ends, at, side="right")
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)),
                "position": pa.array(at - (ends - row["doc_tokens"])[doc], pa.int64())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "doc_ids", "doc_tokens", "planes", "ranks")
    return shards.mapInArrow(find, "doc_id long, position long")


def read_tokens(spark: SparkSession, path: str, doc_id: int, start: int, stop: int) -> DataFrame:
    """(position, token_id) of the ids from ``start`` to before ``stop`` in one document.

    Only these ids are read out of the document's shard.  Rows that repeat the doc_id each
    give theirs.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            first = 0
            for found, length in zip(row["doc_ids"], row["doc_tokens"], strict=True):
                if found == doc_id:
                    places = range(max(0, start), min(stop, length))
                    yield pa.RecordBatch.from_pydict({
                        "position": pa.array(places, pa.int64()),
                        "token_id": pa.array([matrix.access(first + p) for p in places], pa.int64())})
                first += length

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    return shards.select("n_tokens", "doc_ids", "doc_tokens", "planes", "ranks").mapInArrow(
        read, "position long, token_id long")
