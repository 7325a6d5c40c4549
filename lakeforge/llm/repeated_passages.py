"""Removal of passages that occur more than once in a corpus.

A window is a number of consecutive words.  Each window has a minimiser: the least hash
of the shorter word groups in it.  Neighbouring windows mostly share theirs, so they
travel together, as one packed string of normalised text, to the place where all
strings of that minimiser meet.  Sorting the windows there counts them exactly, since
equal windows have equal minimisers.

Two things keep the traffic small and even:

* A window can only be repeated if its minimiser stands at two places.  A first pass
  counts places, and a bit table of fixed size tells the second pass which strings to
  send.  A full table lets needless strings through but never holds one back.
* Strings of a minimiser that very many places share would crowd one task.  Their
  windows are counted one by one instead, in an aggregate that starts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shingles import EXACT_VALUES, U64, mix, span_hashes, text_batches, word_spans
from lakeforge.llm.storage import Workspace

#: Words of the groups whose least hash is the minimiser.
GROUP_WORDS = 10
#: The bit table of repeated minimisers has 2 to this power bits (32 MB).
TABLE_BITS = 28
#: A minimiser on more strings than this (or on a millionth of all, if that is more) is crowded.
CROWD = 20_000
#: Most windows in one packed string.
STRING_WINDOWS = 512

_BASE = 0x9E3779B97F4A7C15 | 3


class WordRun:
    """The words of some texts, one text after another, and their windows."""

    def __init__(self, texts: list[bytes], width: int):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.width = width
        starts, ends = word_spans(data)
        self.words = span_hashes(data, starts, ends, EXACT_VALUES)
        lengths = np.fromiter((len(x) + 1 for x in texts), np.int64, len(texts))
        #: Index of the first word of each text, and the number of all words.
        self.firsts = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        keep = np.zeros(len(data), bool)
        keep[ends] = True
        #: Offset of each word in ``packed``, where one space follows every word.
        self.offsets = np.concatenate(([0], np.cumsum(ends - starts + 1)))
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts] += 1
        edge[ends] -= 1
        keep |= np.cumsum(edge[:-1]).astype(bool)
        self.packed = data[keep]
        self.packed[self.offsets[1:] - 1] = 32
        count = max(0, len(self.words) - width + 1)
        #: Index of the first word of every window, which lies within one text.
        self.windows = np.flatnonzero(self.text_of[:count] == self.text_of[width - 1:][:count])

    def window_hashes(self, base: int = _BASE) -> np.ndarray:
        n = len(self.words)
        steps = np.full((2, n + 1), [[U64(base)], [U64(pow(base, -1, 1 << 64))]])
        steps[:, 0] = 1
        powers, inverse = np.multiply.accumulate(steps, axis=1)
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(self.words * powers[:n])))
        return mix((sums[self.windows + self.width] - sums[self.windows]) * inverse[self.windows])

    def strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Minimiser, first window, number of windows and places of each run of windows that share one."""
        none = np.zeros(0, np.int64)
        if not len(self.windows):
            return none.astype(U64), none, none, none
        group = min(GROUP_WORDS, self.width)
        n = len(self.words) - group + 1
        hashes = np.zeros(n, U64)
        for k in range(group):
            hashes += mix(self.words[k: k + n] + U64(k + 1)) * U64(2 * k + 1)
        hashes = mix(hashes)
        place, covered, groups = np.arange(n), 1, self.width - group + 1
        while covered < groups:  # leftmost least hash among twice as many groups
            step = min(covered, groups - covered)
            left, right = place[:-step], place[step:]
            place = np.where(hashes[left] <= hashes[right], left, right)
            covered += step
        place = place[self.windows]
        least = hashes[place]
        texts = self.text_of[self.windows]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (texts[1:] != texts[:-1])
        new |= (self.windows - self.firsts[texts]) % STRING_WINDOWS == 0
        moved = new.copy()
        moved[1:] |= place[1:] != place[:-1]
        at = np.flatnonzero(new)
        return least[at], at, np.diff(np.append(at, len(least))), np.add.reduceat(moved.astype(np.int64), at)


def _sum_by(values: np.ndarray, *amounts: np.ndarray) -> list[np.ndarray]:
    distinct, at = np.unique(values, return_inverse=True)
    return [distinct, *[np.bincount(at, x, len(distinct)).astype(np.int64) for x in amounts]]


def _places(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_batches(batch.column("text").to_pylist()):
                least, _, _, places = WordRun(texts, width).strings()
                least, places, strings = _sum_by(least, places, np.ones(len(least)))
                yield pa.record_batch({"minimiser": least.view(np.int64), "places": places, "strings": strings})
    return run


class Repeated:
    """Which minimisers stand at two places or more, and which are crowded."""

    def __init__(self, counts: DataFrame, crowd: int):
        self.bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
        slot = F.shiftrightunsigned("minimiser", 64 - TABLE_BITS)
        rows = counts.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(minimiser, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        total = counts.agg(F.sum("strings")).first()[0] or 0
        crowded = counts.where(F.col("strings") > max(crowd, total // 1_000_000)).select("minimiser").toArrow()
        self.crowded = np.sort(crowded["minimiser"].to_numpy().view(U64))

    def __call__(self, minimisers: np.ndarray) -> np.ndarray:
        slot = minimisers >> U64(64 - TABLE_BITS)
        return (self.bits.view(U64)[(slot >> U64(6)).astype(np.int64)] >> (slot & U64(63))) & U64(1) == 1


def _owned(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and texts of a batch, as many at a time as are hashed together."""
    keys, done = batch.column("key").to_pylist(), 0
    for texts in text_batches(batch.column("text").to_pylist()):
        yield keys[done: done + len(texts)], texts
        done += len(texts)


def _send_strings(width: int, repeated) -> Callable:
    """(minimiser, key, start, packed) of the strings that may hold repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in _owned(batch):
                words = WordRun(texts, width)
                least, at, count, _ = words.strings()
                sent = repeated.value(least) & ~np.isin(least, repeated.value.crowded)
                first = words.windows[at[sent]]
                owner = words.text_of[first]
                packed = words.packed.tobytes()
                ends = words.offsets[first + count[sent] + width - 1] - 1
                yield pa.record_batch({
                    "minimiser": least[sent].view(np.int64), "key": pa.array([keys[i] for i in owner.tolist()], pa.binary()),
                    "start": (first - words.firsts[owner]).astype(np.int32),
                    "packed": pa.array([packed[a:b] for a, b in zip(words.offsets[first].tolist(), ends.tolist(), strict=True)], pa.binary())})
    return run


def _send_windows(width: int, repeated) -> Callable:
    """(digest, key, start) of each window whose minimiser is crowded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in _owned(batch):
                words = WordRun(texts, width)
                least, _, count, _ = words.strings()
                sent = np.repeat(np.isin(least, repeated.value.crowded), count)
                first = words.windows[sent]
                owner = words.text_of[first]
                digest = np.stack([words.window_hashes()[sent], words.window_hashes(_BASE + 4)[sent]], 1).tobytes()
                yield pa.record_batch({
                    "digest": pa.array([digest[i: i + 16] for i in range(0, len(digest), 16)], pa.binary()),
                    "key": pa.array([keys[i] for i in owner.tolist()], pa.binary()),
                    "start": (first - words.firsts[owner]).astype(np.int32)})
    return run


def _repeated_runs(strings: pa.Table, width: int) -> pa.RecordBatch:
    """Sort the windows of packed strings and return the runs of those that occur twice."""
    words = WordRun(strings["packed"].to_pylist(), width)
    hashes = words.window_hashes()
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    one, other = words.windows[order[same]], words.windows[order[same + 1]]
    equal = np.ones(len(same), bool)
    for k in range(width):
        equal &= words.words[one + k] == words.words[other + k]
    found = np.zeros(len(hashes) + 1, bool)
    found[order[same[equal]]] = found[order[same[equal] + 1]] = True
    at = np.flatnonzero(found)
    owner = words.text_of[words.windows[at]]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(owner) != 0)
    first = np.flatnonzero(new)
    owner = owner[first]
    start = strings["start"].to_numpy()[owner] + words.windows[at[first]] - words.firsts[owner]
    return pa.record_batch({
        "key": strings["key"].take(pa.array(owner)).combine_chunks(), "start": start.astype(np.int32),
        "windows": np.diff(np.append(first, len(at))).astype(np.int32)})


def _count_windows(width: int) -> Callable:
    """Takes strings sorted by minimiser; those of one minimiser are counted together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            minimisers = held["minimiser"].to_numpy()
            whole = int(np.searchsorted(minimisers, minimisers[-1])) if len(minimisers) else 0
            if whole:
                yield _repeated_runs(held.slice(0, whole), width)
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _repeated_runs(held, width)
    return run


def _cut(width: int) -> Callable:
    """Leaves out the words of the given runs of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, done = batch.drop_columns(["text", "_runs"]), 0
            runs = batch.column("_runs").to_pylist()
            for texts in text_batches(batch.column("text").to_pylist()):
                words = WordRun(texts, width)
                edge = np.zeros(len(words.words) + 1, np.int64)
                for first, found in zip(words.firsts.tolist(), runs[done: done + len(texts)], strict=False):
                    for x in found or ():
                        edge[first + x["start"]] += 1
                        edge[first + x["start"] + x["windows"] + width - 1] -= 1
                removed = np.cumsum(edge[:-1]) > 0
                lengths = np.diff(words.offsets)
                kept = words.packed[np.repeat(~removed, lengths)].tobytes()
                ends = np.concatenate(([0], np.cumsum(np.where(removed, 0, lengths))))[words.firsts].tolist()
                gone = np.concatenate(([0], np.cumsum(removed)))[words.firsts]
                part = rest.slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array([kept[a: max(a, b - 1)] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                    pa.array(np.diff(words.firsts)), pa.array(np.diff(gone))],
                    [*part.schema.names, "text", "n_words", "n_removed"])
                done += len(texts)
    return run


def _text_key(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def repeated_runs(docs: DataFrame, width: int, crowd: int = CROWD) -> DataFrame:
    """(key, runs): the runs of repeated windows in each text that has any, by the text's key.

    A run holds its first word and its number of windows.  Equal texts share one row.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    counts = work.store(texts.mapInArrow(_places(width), "minimiser long, places long, strings long").groupBy("minimiser").agg(
        F.sum("places").alias("places"), F.sum("strings").alias("strings")).where("places > 1"), "minimisers")
    repeated = Repeated(counts, crowd)
    shared = docs.sparkSession.sparkContext.broadcast(repeated)
    keyed = texts.select(_text_key(F.col("text")).alias("key"), "text")
    runs = keyed.mapInArrow(_send_strings(width, shared), "minimiser long, key binary, start int, packed binary").repartition(
        "minimiser").sortWithinPartitions("minimiser").mapInArrow(_count_windows(width), "key binary, start int, windows int")
    if len(repeated.crowded):
        single = work.store(keyed.mapInArrow(_send_windows(width, shared), "digest binary, key binary, start int"), "windows")
        twice = single.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        runs = runs.unionByName(single.join(twice, "digest").select("key", "start", F.lit(1).alias("windows")))
    return work.store(runs.groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("runs")), "runs")


def remove_repeated_passages(docs: DataFrame, width: int, crowd: int = CROWD) -> DataFrame:
    """``docs`` with the words that remain in ``text``, and the columns ``n_words`` and ``n_removed``.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
    carriage return.  A word goes when it lies in a window of ``width`` words that also starts
    anywhere else in the corpus, the same document included; all places of a repeated window
    lose it.  Remaining words are joined by one space.  Words are compared as 64-bit hashes.

    Every row and all other columns stay; columns named like the two counts are replaced.
    A NULL or empty text has no words and becomes the empty text; so does a text made only of
    repeated windows.  Repeated rows repeat each other's windows.  ``crowd`` only sets which
    way windows are counted, never the result.
    """
    if width < 1:
        raise ValueError("width must be positive")
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(row.alias("row"), text.alias("text"), _text_key(text).alias("key"))
    found = rows.join(repeated_runs(docs, width, crowd), "key", "left").select("row", "text", F.col("runs").alias("_runs"))
    kind = found.schema["row"].dataType.simpleString()
    cut = found.mapInArrow(_cut(width), f"row {kind}, text binary, n_words long, n_removed long")
    return cut.select(*[F.col("text").cast("string").alias("text") if c == "text" else F.col("row").getField(c).alias(c)
                        for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
