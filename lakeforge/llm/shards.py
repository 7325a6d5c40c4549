"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in the order of a hash of their text, which makes the
layout independent of how the input is stored.  The smallest shard capacity that
holds the ordered groups in the wanted number of contiguous shards is found by binary
search; each trial fills shards greedily.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.numbering import number_within
from lakeforge.llm.storage import Workspace

#: Neighbouring groups travel in this many bundles at most, so that the sizes fit the
#: driver; the capacity can exceed the best one by one bundle, 1/65536 of the corpus.
BUNDLE_BITS = 16
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Smallest capacity with which contiguous ``sizes`` fit into ``shards`` shards."""
    ends = list(accumulate(sizes))

    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            at = bisect_right(ends, start + capacity)
            if at == len(ends):
                return True
            start = ends[at - 1] if at else 0
        return False

    low, high = max(max(sizes, default=0), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first size of every shard after the first.

    No shard exceeds the smallest capacity.  Within it, each cut comes as close as it can
    to an equal share of what is left, so that no shard stays empty while others are full.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    needed = [0] * (len(sizes) + 1)  # shards that the sizes from here on need
    far = len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while ends[far] - ends[i] > capacity:
            far -= 1
        needed[i] = needed[far] + 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        goal = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        stop = bisect_right(ends, ends[at] + capacity) - 1
        best = min(max(bisect_right(ends, goal) - 1, at), stop)
        if best < stop and ends[best + 1] - goal < goal - ends[best]:
            best += 1
        while needed[best] > left:
            best += 1
        cuts.append(best)
        at = best
    return cuts


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row of ``docs``.

    ``size`` is the UTF-8 length of the text plus ``OVERHEAD``; NULL counts as empty.
    ``slot`` numbers a shard's documents from 0 without gaps.  ``law`` is "bytes": sizes
    decide, so there is no layout for one more shard and ``grown_shard`` is NULL.  Rows
    that repeat a doc_id each get a slot.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    described = work.store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - BUNDLE_BITS).alias("bundle")), "described")
    bundles = described.groupBy("bundle").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    bundles.sort(key=lambda r: r["bundle"])
    firsts = [bundles[i]["bundle"] if i < len(bundles) else 1 << BUNDLE_BITS
              for i in cut_points([r["size"] for r in bundles], shards)]
    shard = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in firsts]), lambda b: b <= F.col("bundle")))
    placed = described.withColumn("shard", shard if firsts else F.lit(0))
    numbered = number_within(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot", work,
                             sum(r["rows"] for r in bundles))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
