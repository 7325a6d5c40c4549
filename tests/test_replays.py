"""Loading the same data again, late files, and text that only nearly converts.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.functions.numeric import mean
from lakeforge.operators.history import scd2_apply, scd2_initial
from lakeforge.plans.media.landing import landing_completeness
from lakeforge.sources.csv_io import csv_tolerant_load
from lakeforge.streaming.file_ingest import incremental_file_ingest


def test_applying_an_older_snapshot_again_changes_nothing(spark):
    def snapshot(city):
        return spark.createDataFrame([(1, city), (2, "Lille")], "id long, city string")

    load = dt.datetime(2025, 5, 1)
    dim = scd2_initial(snapshot("Paris"), ["id"], ["city"], dt.date(2025, 1, 1), load)
    for month, city in ((2, "Lyon"), (3, "Nice")):
        dim = scd2_apply(dim, snapshot(city), ["id"], ["city"], ["city"], dt.date(2025, month, 1), load)
    again = scd2_apply(dim, snapshot("Lyon"), ["id"], ["city"], ["city"], dt.date(2025, 2, 1), load)
    assert sorted(map(str, again.collect())) == sorted(map(str, dim.collect()))
    assert dim.count() == 4


def test_late_files_load_once_and_touched_files_do_not_load_again(spark, scratch):
    schema = StructType().add("id", "long")
    landing, target, state = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/state"
    os.makedirs(landing)

    def land(name, value, age_days):
        with open(f"{landing}/{name}", "w") as f:
            f.write(f"id\n{value}\n")
        when = time.time() - age_days * 86400
        os.utime(f"{landing}/{name}", (when, when))

    land("new.csv", 1, 0)
    land("old.csv", 2, 30)
    incremental_file_ingest(spark, landing, target, schema, state)
    land("late.csv", 3, 10)
    os.utime(f"{landing}/old.csv")
    incremental_file_ingest(spark, landing, target, schema, state)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2, 3]


def test_landing_counts_files_of_any_name(spark, scratch):
    day = dt.date(2024, 7, 1)
    os.makedirs(f"{scratch}/users/2024-07-01")
    with open(f"{scratch}/users/2024-07-01/users_20240701.csv", "w") as f:
        f.write("id\n1\n")
    row = landing_completeness(spark, scratch, day, ["users"]).first()
    assert (row.file_count, row.complete) == (1, True)


def test_fields_that_nearly_convert_are_rejected_with_their_line(spark, scratch):
    schema = StructType().add("id", "long").add("day", "date").add("price", "decimal(3,1)").add("note", "string")
    lines = ['1,2024-01-01,8.5,ok', '2.0,2024-01-02,8.50,ok', '3,2024-01-01 junk,8.5,"say ""hi"""', '4,2024,8.5,x',
             '12.0000001,2024-01-01,8.5,x', '6,2024-01-01,8.55,""']
    with open(f"{scratch}/rows.csv", "w") as f:
        f.write("id,day,price,note\n" + "\n".join(lines) + "\n")
    loaded, rejects = csv_tolerant_load(spark, f"{scratch}/rows.csv", schema, "rows", dt.datetime(2024, 7, 1))
    assert sorted(r.id for r in loaded.collect()) == [1, 2]
    raw = {r.raw_line for r in rejects.collect()}
    assert len(raw) == 4 and any('"say ""hi"""' in line for line in raw)
    assert not any("\u0001" in line for line in raw)


def test_mean_of_decimals_is_not_rounded(spark):
    rows = spark.range(7).select((F.col("id") * 11 / 7).cast("decimal(5,2)").alias("x"))
    values = [float(r.x) for r in rows.collect()]
    assert abs(rows.select(mean("x")).first()[0] - sum(values) / 7) < 1e-9
