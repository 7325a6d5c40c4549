"""Items whose members overlap most: exact top lists by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of one member that are paired in one place.
PART_ITEMS = 500


def shared_members(members: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """(a, b, shared): members that two items have in common, for all pairs a < b with any.

    ``members`` holds distinct (member, item) rows.  A member of n items adds n^2 / 2 pairs.
    The items of a very active member are dealt into parts, and each two parts meet under
    a key of their own, so no task pairs more than two parts of a member.  Pairs are
    counted before they are shuffled.
    """
    parts = F.ceil(F.count(F.lit(1)) / part_items).alias("parts")
    dealt = members.join(members.groupBy("member").agg(parts), "member").select(
        "member", "item", "parts", F.pmod(F.xxhash64("item"), "parts").alias("part"))
    left = dealt.select("member", F.col("item").alias("one"), F.col("part").alias("own"),
                        F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"))
    right = dealt.select("member", "part", F.col("item").alias("other"))
    pairs = left.join(right, ["member", "part"]).where("own < part or one < other")
    return pairs.groupBy(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"))


def most_similar(rows: DataFrame, member: str, item: str, k: int, part_items: int = PART_ITEMS) -> DataFrame:
    """(item, rank, similar, shared, similarity): the ``k`` items most similar to each item.

    Similarity is the number of shared members over the members of at least one of the
    two; ties go to the smaller item.  Repeated rows count once, and rows without a member
    or item not at all.
    """
    members = rows.select(F.col(member).alias("member"), F.col(item).alias("item")).dropna().distinct()
    sizes = members.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    pairs = shared_members(members, part_items)
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    scored = pairs.join(sizes.select(F.col("item").alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col("item").alias("b"), F.col("size").alias("size_b")), "b").select(
        "a", "b", "shared", similarity.alias("similarity"))
    both = scored.select(F.col("a").alias("item"), F.col("b").alias("similar"), "shared", "similarity").unionByName(
        scored.select(F.col("b").alias("item"), F.col("a").alias("similar"), "shared", "similarity"))
    place = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return both.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        "item", "rank", "similar", "shared", "similarity")
