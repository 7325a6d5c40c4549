"""Dense surrogate keys and running totals over a global order.

A window with ``orderBy`` and no ``partitionBy`` runs in one task, and
``monotonically_increasing_id`` is neither dense nor stable.  Here the rows
are range-partitioned on the order, sorted inside each range and written
once as Parquet below the shared folder, each with its range and its place
there.  Later steps read only the columns they need.  One small aggregate
gives each range its row count (and sums); their prefix sums are the offsets
added to the place of a row inside its range.  The work is
spread over all ranges and only one row per range reaches the driver.

Rows that tie on the whole order get consecutive numbers in an arbitrary
order, so callers pass a total order unless tied rows are identical.  The
range split also orders by a hash of the whole row, so many distinct rows
sharing one order value spread over several ranges instead of one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import run_dir


def _sort_order(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _offsets(values: list) -> list:
    out, total = [], 0
    for v in values:
        out.append(total)
        total = total + (v or 0)
    return out


def _literal_array(values: list) -> Column:
    if values and isinstance(values[0], Decimal):
        return F.array(*[F.lit(v).cast("decimal(38,6)") for v in values])
    return F.array(*[F.lit(v).cast("long") for v in values])


def _stored_ranges(df: DataFrame, order: list[Column], parts: int) -> DataFrame:
    """``df`` in sorted ranges, stored with ``_range`` and the 0-based ``_place`` in it."""
    part = F.spark_partition_id()
    placed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns({
        "_range": part, "_place": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)})
    path = run_dir(df.sparkSession, "numbered-rows")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def number_rows(df: DataFrame, order_by: list[Column | str], name: str,
                start: int = 1, running: dict[str, str] | None = None,
                grand_totals: dict[str, str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position (plus ``start - 1``) in ``order_by``.

    ``running`` maps output names to numeric columns whose running sum,
    through the current row, is added.  ``grand_totals`` maps output names
    to columns whose total over all rows is added.  Plain column names sort
    ascending with NULL last; pass ``F.col(c).desc()`` and the like otherwise.
    """
    running = running or {}
    grand_totals = grand_totals or {}
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_sort_order(c) for c in order_by] + [F.xxhash64(*df.columns).asc()]
    fixed = _stored_ranges(df, order, parts)
    sums = {**{f"_r{i}": c for i, c in enumerate(running.values())},
            **{f"_g{i}": c for i, c in enumerate(grand_totals.values())}}
    stats = (fixed.groupBy("_range")
             .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(k) for k, c in sums.items()])
             .collect())
    by_pid = {r["_range"]: r for r in stats}
    n_pids = (max(by_pid) + 1) if by_pid else 0
    rows = [by_pid.get(p) for p in range(n_pids)]

    def column_offsets(key: str) -> list:
        return _offsets([r[key] if r is not None else 0 for r in rows])

    pid1 = F.col("_range") + 1
    out = fixed.withColumn(
        name, (F.element_at(_literal_array(column_offsets("_n")), pid1) + F.col("_place") + start)
        .cast("long"))
    if running:
        w = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
        for i, (out_name, c) in enumerate(running.items()):
            offs = column_offsets(f"_r{i}")
            local = F.sum(c).over(w)
            if offs and any(o for o in offs):
                local = local + F.element_at(_literal_array(offs), pid1)
            out = out.withColumn(out_name, local)
    for i, (out_name, c) in enumerate(grand_totals.items()):
        vals = [r[f"_g{i}"] for r in rows if r is not None and r[f"_g{i}"] is not None]
        total = sum(vals) if vals else None
        sum_type = fixed.select(F.sum(c)).schema.fields[0].dataType
        out = out.withColumn(out_name, F.lit(total).cast(sum_type))
    return out.drop("_range", "_place")


def surrogate_keys(df: DataFrame, order_by: list[Column | str], name: str,
                   start: int = 1) -> DataFrame:
    """Increasing integer keys ``start, start + 1, ...`` in ``order_by`` order."""
    return number_rows(df, order_by, name, start=start)
