"""A mix of sources in given proportions, met by choosing whole documents.

Each source first gives as many full passes over its documents as fit its target.  The
rest is a subset-sum problem over document lengths: of every length, the same share of
documents is taken, seeded draws settle the fractions, and the few words still missing are
fitted by bounded-knapsack dynamic programming over the lengths and the documents left.
Only counts per length leave the executors; which documents of a length are taken is
decided by a seeded hash.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.numbering import number_within
from lakeforge.llm.storage import Workspace

#: Dynamic programming fits the words of so many documents of mean length; more only if
#: fewer do not meet the target.
FITTED_DOCUMENTS = (1, 4, 16, 64)


def source_targets(sizes: dict[str | None, int], weights: list[int], share: float, limit: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, NULL last, have the repeating ``weights`` and divide
    ``share`` times all words.  No target exceeds ``limit`` times its source; what goes
    beyond is divided among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = min(share, limit) * sum(sizes.values())
    free = list(order)
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total >= limit * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = float(limit * sizes[s])
        left = max(0.0, left - sum(targets[s] for s in full))
        free = [s for s in free if s not in full]
    return targets


def take_share(counts: dict[int, int], budget: int, documents: int, draw: random.Random) -> tuple[dict[int, int], int]:
    """Documents to take of each length, with equal chances, and the words still missing.

    Of every length, the same share is taken.  The fractions of documents lost by rounding
    decide, with a random order, which lengths give one more.  At most the words of about
    ``documents`` documents are missing, unless all are taken.
    """
    taken, left = dict.fromkeys(sorted(counts), 0), budget
    while True:
        free = {length: counts[length] - n for length, n in taken.items() if length <= left and n < counts[length]}
        total = sum(length * n for length, n in free.items())
        few = documents * total // max(1, sum(free.values()))
        if left <= few or not free:
            return taken, left
        share = min(left, total)
        due = {length: n * share % total / total for length, n in free.items()}
        for length, n in free.items():
            taken[length] += n * share // total
            left -= n * share // total * length
        for length in sorted(free, key=lambda x: draw.random() / (due[x] + 1e-9)):
            if left <= few:
                break
            if length <= left and taken[length] < counts[length]:
                taken[length] += 1
                left -= length


def fill_up(spare: dict[int, int], left: int) -> dict[int, int]:
    """Documents of each length whose lengths come as near to ``left`` as possible.

    Lengths are tried in the order of ``spare``, until the sum can be met.
    """
    mask = (1 << (left + 1)) - 1
    steps, reached = [], 1  # bit i is set if a sum of i can be reached
    for length, n in spare.items():
        n, part = min(n, left // length), 1
        while n and not reached >> left & 1:
            part = min(part, n)
            grown = reached | reached << (length * part) & mask
            if grown != reached:
                steps.append((length, part, reached))
            reached = grown
            n -= part
            part *= 2
    at, more = reached.bit_length() - 1, dict.fromkeys(spare, 0)
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            more[length] += part
            at -= length * part
    return more


def fit_subset(counts: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum near ``budget``.

    ``counts`` has the documents of each positive length.  The sum never exceeds the budget.
    Short and long documents have about the same chance; ``seed`` decides among them.
    """
    best, least = {}, budget + 1
    for documents in FITTED_DOCUMENTS:
        draw = random.Random(seed)
        taken, left = take_share(counts, budget, documents, draw)
        lengths = draw.sample(list(taken), len(taken))
        more = fill_up({length: counts[length] - taken[length] for length in lengths}, left)
        missing = left - sum(length * n for length, n in more.items())
        if missing < least:
            best, least = {length: n + more[length] for length, n in taken.items()}, missing
        if not missing:
            break
    return best


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.0, limit: float = 2.0, seed: int = 0,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) for each row of ``docs``.

    ``size`` counts the words of the text, 0 for NULL.  ``copies`` is how often the mix takes
    the document and ``taken`` the words that it adds; no document is taken more than
    ``limit`` times, rounded up.  Documents without words are taken once.  Reruns take the
    same documents.  Rows that repeat a doc_id, or have none, are chosen each on its own;
    columns named in ``keys`` are returned too and can tell them apart.  Other columns are
    ignored.
    """
    work = Workspace(docs.sparkSession, "source-mix")
    sized = work.store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("_text"), *keys), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in sources}
    targets = source_targets(sizes, weights, share, limit)

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        source = lengths["source"].iloc[0]
        source = None if pd.isna(source) else source
        passes = int(targets[source] // max(1, sizes[source]))
        counts = dict(zip(lengths["size"].tolist(), lengths["count"].tolist(), strict=True))
        empty = counts.pop(0, 0)
        extra = fit_subset(counts, round(targets[source] - passes * sizes[source]), seed)
        plan = [(k, passes, n) for k, n in extra.items()] + [(0, 0, empty)]
        return pd.DataFrame(plan, columns=["size", "passes", "extra"]).assign(
            source=source, source_size=sizes[source], target=targets[source])

    plan = work.store(sized.groupBy("source", "size").count().groupBy("source").applyInPandas(
        choose, "source string, size long, source_size long, target double, passes long, extra long"), "plan")
    ranked = number_within(sized, ["source", "size"], [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("_text")],
                           "turn", work, sum(r["rows"] for r in sources))
    plan = plan.withColumnsRenamed({"source": "_source", "size": "_size"})
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).withColumn(
        "copies", F.col("passes") + (F.col("turn") < F.col("extra")).cast("long")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", *keys)
