"""The daily load: files are chosen by name, and only that day's staging rows change."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from lakeforge.plans.media.landing import load_landing_day, stage_tables, staged_table
from lakeforge.sources.csv_io import csv_dated_export
from lakeforge.sources.tables import read_table

DAY = dt.date(2024, 7, 1)
NAMES = ["ratings", "episodes", "users"]


def rows(df):
    return sorted(map(str, df.collect()))


def landing(spark, root, scratch):
    """Ratings under their names, episodes in capitals, users only for another day."""
    tables = {t: read_table(spark, root, t) for t in NAMES}
    for t in NAMES:
        csv_dated_export(tables[t], f"{scratch}/export", t, DAY, files=2)
        os.makedirs(f"{scratch}/landing/{t}/{DAY}")
        for i, part in enumerate(n for n in sorted(os.listdir(f"{scratch}/export/{t}/{DAY}")) if n.endswith(".csv")):
            name = {"ratings": f"ratings_20240701_[{i}].csv", "episodes": f"EPISODES_20240701_{i}.csv", "users": f"users_20240702_{i}.csv"}[t]
            shutil.copy(f"{scratch}/export/{t}/{DAY}/{part}", f"{scratch}/landing/{t}/{DAY}/{name}")
    return tables


def test_only_matching_files_replace_the_day(spark, sf0001, scratch):
    tables = landing(spark, sf0001, scratch)
    stage_tables(tables, f"{scratch}/staging")
    before = {t: rows(staged_table(spark, f"{scratch}/staging", t)) for t in NAMES}
    with open(f"{scratch}/landing/ratings/{DAY}/ratings_20240701_bad.csv", "w") as f:
        f.write("header\n1,2\n")  # a made-up line with too few fields
    result = {r.table_name: r for r in load_landing_day(spark, f"{scratch}/landing", f"{scratch}/staging", DAY, tables=NAMES).collect()}
    ratings = tables["ratings"]
    on_day = F.to_date("_loaded_at") == F.lit(DAY)
    assert tuple(result["ratings"])[2:] == (True, ratings.where(on_day).count(), ratings.count(), 1)
    assert tuple(result["episodes"])[2:] == tuple(result["users"])[2:] == (False, 0, 0, 0)
    staged = staged_table(spark, f"{scratch}/staging", "ratings")
    assert rows(staged.where(F.col("load_date") == DAY).drop("_loaded_at", "load_date")) == rows(ratings.drop("_loaded_at"))
    assert rows(staged.where(~F.col("load_date").eqNullSafe(F.lit(DAY))).drop("load_date")) == rows(
        ratings.where(~on_day | F.col("_loaded_at").isNull()))
    for t in ("episodes", "users"):
        assert rows(staged_table(spark, f"{scratch}/staging", t)) == before[t]
    after = rows(staged)
    again = load_landing_day(spark, f"{scratch}/landing", f"{scratch}/staging", DAY, tables=["ratings"]).first()
    assert again.replaced_rows == again.loaded_rows == ratings.count() and again.rejected_rows == 1
    assert rows(staged_table(spark, f"{scratch}/staging", "ratings")) == after


def test_a_day_of_rejected_lines_empties_the_day_and_new_tables_start_empty(spark, scratch):
    os.makedirs(f"{scratch}/landing/ratings/{DAY}")
    with open(f"{scratch}/landing/ratings/{DAY}/ratings_20240701.csv", "w") as f:
        f.write("header\nno rating\n")  # made up
    row = load_landing_day(spark, f"{scratch}/landing", f"{scratch}/staging", DAY, tables=["ratings"]).first()
    assert tuple(row)[2:] == (True, 0, 0, 1)
    assert staged_table(spark, f"{scratch}/staging", "ratings").count() == 0
