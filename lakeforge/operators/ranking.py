"""Ranking operators: top-k with a rank column, tiers, running shares, ABC classes.

Top-k plans as ``TakeOrderedAndProject`` (each task keeps its own k best);
the rank is then numbered over at most k rows.  Global ranks and running
totals over a whole table use range-partitioned numbering
(:mod:`lakeforge.operators.keys`), never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.numeric import div_half_up
from lakeforge.operators.keys import number_rows


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
                      *df.columns)


def rank_tiers(rank: Column, cuts=((10, "Top 10"), (50, "Top 50"), (100, "Top 100")),
               rest: str = "Long Tail") -> Column:
    """Tier label from a rank; each cut is inclusive."""
    expr = None
    for limit, label in cuts:
        expr = F.when(rank <= limit, label) if expr is None else expr.when(rank <= limit, label)
    return expr.otherwise(rest)


def running_share(df: DataFrame, measure: str, order: list[Column], rank_name: str,
                  running_name: str, total_name: str) -> DataFrame:
    """Global rank, running total through each row and the grand total."""
    return number_rows(df, order, rank_name, running={running_name: measure},
                       grand_totals={total_name: measure})


def abc_classes(cumulative_pct: Column, cuts=(80, 95)) -> Column:
    """Pareto class from the (already rounded) cumulative share: A, B, else C."""
    a, b = cuts
    return F.when(cumulative_pct <= a, "A").when(cumulative_pct <= b, "B").otherwise("C")


def share_pct(part: Column, whole: Column, scale: int) -> Column:
    """``100 x part / whole`` rounded half up exactly; NULL when ``whole`` is 0."""
    return div_half_up(part * 100, whole, scale)
