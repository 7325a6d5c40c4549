"""Combining one-row results without a cross join.

Each input is a one-row aggregate.  The rows are tagged, unioned and folded
into one row by a global aggregate, so no cartesian product is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combine_one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """One row holding every column of the given one-row DataFrames.

    Columns must have distinct names across the parts.
    """
    names = list(parts)
    all_cols = [(n, c, parts[n].schema[c].dataType) for n in names for c in parts[n].columns]
    tagged = []
    for n in names:
        cols = [F.lit(n).alias("_part")]
        for (pn, c, t) in all_cols:
            cols.append((F.col(c) if pn == n else F.lit(None).cast(t)).alias(c))
        tagged.append(parts[n].select(*cols))
    unioned = tagged[0]
    for t in tagged[1:]:
        unioned = unioned.unionByName(t)
    return unioned.agg(*[F.max(F.when(F.col("_part") == pn, F.col(c))).alias(c)
                         for (pn, c, _) in all_cols])


def labelled_counts(counts: dict[str, DataFrame], label: str = "table_name",
                    value: str = "row_count") -> DataFrame:
    """One ``(label, count)`` row per DataFrame, unioned (UNION ALL)."""
    frames = [df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
              for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def zero_if_null(c: Column, zero=0) -> Column:
    return F.coalesce(c, F.lit(zero))
