import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.plans.media import landing
from lakeforge.sources.csv_io import csv_dated_export, csv_scan, csv_tolerant_load, csv_tolerant_store
from lakeforge.sources.partitions import partition_count, partition_reload
from lakeforge.sources.schemas import media_schema
from lakeforge.sources.tables import read_table

DAY = dt.date(2024, 7, 1)


def multiset(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_content_round_trip_with_awkward_text(spark, sf001, scratch):
    content = read_table(spark, sf001, "content")
    # Made-up catalogue rows with quotes, commas, line breaks and empty values.
    extra = spark.createDataFrame([
        (900001, 'Say "hi", then\nleave', "movie", "Drama", "", 2001, 90, None, None, None, None,
         None, None, [], None, "line one\r\nline two, \"quoted\"", None),
        (900002, "  padded  ", "movie", "Drama", None, None, 0, "", None, None, None, True,
         None, ["FR", "it's"], ["a,b"], "", dt.datetime(2024, 1, 1, 0, 0, 0, 5))],
        content.schema)
    table = content.unionByName(extra)
    rows, written = csv_dated_export(table, scratch, "content", DAY, files=3)
    assert written and rows == table.count()
    back = csv_scan(spark, f"{scratch}/content/{DAY.isoformat()}", media_schema("content"))
    assert multiset(back) == multiset(table)


def test_empty_table_writes_no_folder(spark, scratch):
    empty = spark.createDataFrame([], media_schema("ratings"))
    assert csv_dated_export(empty, scratch, "ratings", DAY) == (0, False)
    assert not os.path.exists(f"{scratch}/ratings")


def test_tolerant_load_sets_bad_lines_aside(spark, scratch):
    folder = f"{scratch}/episodes/{DAY.isoformat()}"
    os.makedirs(folder)
    header = ("id,tv_show_id,season_number,episode_number,title,duration_minutes,release_date,"
              "director,imdb_rating,description,_loaded_at\n")
    # Made-up lines: good ones, a bad integer, a fractional integer, a short line.
    lines = ["1,5,1,1,Pilot,45,2020-01-01,,8.5,\"a, b\",2024-01-01 00:00:00.000000",
             "2,5,1,2.0,Two,12.0,,,,,",
             "3,5,1,abc,Three,45,,,,,",
             "4,5,1,3,Four,12.5,,,,,",
             "5,5,1"]
    with open(f"{folder}/part-00000.csv", "w") as f:
        f.write(header + "\n".join(lines) + "\n")
    loaded, rejects = csv_tolerant_load(spark, folder, media_schema("episodes"), "episodes",
                                        dt.datetime(2024, 7, 1, 2))
    got = {r.id: r for r in loaded.collect()}
    assert sorted(got) == [1, 2]
    assert got[2].episode_number == 2 and got[2].duration_minutes == 12
    assert got[1].description == "a, b"
    assert all(r._loaded_at == dt.datetime(2024, 7, 1, 2) for r in got.values())
    bad = rejects.collect()
    assert len(bad) == 3 and {r.table_name for r in bad} == {"episodes"}
    assert {r.raw_line for r in bad} == set(lines[2:])


def test_reject_lines_keep_their_text(spark, scratch):
    """Made-up lines with quotes, spaces, line breaks and wrong field counts."""
    schema = StructType.fromDDL("id bigint, day date, note string")
    bad = ['"3",2024-01-01 junk,"x"', 'abc,, y ', '4x,,"two\nlines, ""quoted"""', "5,2024-01-01", "6,,a,", "7,,a,b,c", '"8"," ",']
    with open(f"{scratch}/rows.csv", "w") as f:
        f.write("id,day,note\n" + "\n".join(["1,2024-01-01,fine", *bad, "2,,"]) + "\n")
    loaded, rejects = csv_tolerant_load(spark, f"{scratch}/rows.csv", schema, "rows", dt.datetime(2024, 7, 1))
    assert sorted(r.id for r in loaded.collect()) == [1, 2]
    assert sorted(r.raw_line for r in rejects.collect()) == sorted(bad)


def test_only_files_with_rejected_lines_are_read_again(spark, scratch):
    """Made-up files, one with a bad number and a short line and a name that paths escape."""
    schema = StructType.fromDDL("id bigint, day date, _loaded_at timestamp_ntz")
    os.makedirs(f"{scratch}/in")
    for name, lines in {"a b_[0]%20é.csv": "x,2024-01-01,\n1,,\n2\n", "good.csv": "3,2024-01-01,\n", "none.csv": ""}.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write("id,day,_loaded_at\n" + lines)

    def store(path):
        count, rejects = csv_tolerant_store(spark, path, schema, "rows", dt.datetime(2024, 7, 1), [], f"{scratch}/out")
        assert count == spark.read.parquet(f"{scratch}/out").count()
        found = sorted(r.raw_line for r in rejects.collect())
        leaves = rejects._jdf.queryExecution().executedPlan().collectLeaves()
        files = [leaves.apply(i).metrics().apply("numFiles").value() for i in range(leaves.size())
                 if leaves.apply(i).metrics().contains("numFiles")]
        return count, found, files

    assert store(f"{scratch}/in") == (2, ["2", "x,2024-01-01,"], [1, 1])
    assert store(f"{scratch}/in/good.csv") == (1, [], [])
    assert store(f"{scratch}/in/none.csv") == (0, [], [])


def test_snapshot_load_counts_rows_and_rejects_per_table(spark, scratch, monkeypatch):
    """Made-up files: two tables with bad lines, one with none, the others missing."""
    lines = {"ratings": "1,2,3,4,,,,\n1,2\nx,2,3,4,,,,\n", "episode_viewing": "1,2,3,4,,,,,\n", "subscription_events": "short\n"}
    for name, text in lines.items():
        os.makedirs(f"{scratch}/in/{name}/{DAY}")
        with open(f"{scratch}/in/{name}/{DAY}/part.csv", "w") as f:
            f.write("header\n" + text)
    counted = []
    frame = type(spark.range(0))
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: counted.append(df) or count(df))
    rows = landing.load_snapshot(spark, f"{scratch}/in", f"{scratch}/out", DAY).collect()
    assert not counted  # no table is read again for its number of rows
    found = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in rows}
    assert len(found) == 8 and {t: n for t, n in found.items() if n != (0, 0)} == {
        "ratings": (1, 2), "episode_viewing": (1, 0), "subscription_events": (0, 1)}
    assert spark.read.parquet(f"{scratch}/out/ratings").count() == 1
    assert sorted(r.raw_line for r in spark.read.parquet(f"{scratch}/out/_rejects").collect()) == ["1,2", "short", "x,2,3,4,,,,"]


def test_json_columns_and_single_quoted_arrays(spark, scratch):
    folder = f"{scratch}/search_queries/{DAY.isoformat()}"
    os.makedirs(folder)
    header = ("id,user_id,query_text,search_date,results_count,clicked_content_id,"
              "search_filters,session_id,_loaded_at\n")
    with open(f"{folder}/part-00000.csv", "w") as f:
        f.write(header + '1,,q,,3,,"{""genre"": ""Drama""}",s,\n2,,q,,3,,"{\'genre\': 1}",s,\n'
                         '3,,q,,3,,"{""cut"": ",s,\n')
    loaded, rejects = csv_tolerant_load(spark, folder, media_schema("search_queries"),
                                        "search_queries", dt.datetime(2024, 7, 1), ["search_filters"])
    got = {r.id: r.search_filters for r in loaded.collect()}
    assert got == {1: '{"genre": "Drama"}', 2: None, 3: None}
    assert rejects.count() == 0
    arrays = f"{scratch}/content/{DAY.isoformat()}"
    os.makedirs(arrays)
    with open(f"{arrays}/part-00000.csv", "w") as f:
        f.write("id,title,content_type,genre,subgenre,release_year,duration_minutes,director,"
                "main_actor,imdb_rating,content_rating,is_original,added_date,"
                "available_countries,tags,description,_loaded_at\n"
                "7,T,movie,G,,,90,,,,,,,\"['FR', 'DE']\",[],,\n")
    row = csv_scan(spark, arrays, media_schema("content")).first()
    assert row.available_countries == ["FR", "DE"] and row.tags == []


def test_completeness_reports_missing_tables(spark, sf0001, scratch):
    tables = {t: read_table(spark, sf0001, t) for t in ["users", "content"]}
    landing.export_snapshot(spark, tables, scratch, DAY).collect()
    rows = {r.table_name: r for r in landing.landing_completeness(spark, scratch, DAY).collect()}
    assert rows["users"].complete and rows["content"].file_count >= 1
    assert rows["ratings"].file_count == 0 and not rows["ratings"].complete
    assert len(rows) == 8


def test_partition_reload_replaces_one_day(spark, sf001, scratch):
    sessions = read_table(spark, sf001, "viewing_sessions").where(F.col("_loaded_at").isNotNull())
    staged = sessions.withColumn("load_date", F.to_date("_loaded_at"))
    target = f"{scratch}/staging"
    staged.write.partitionBy("load_date").parquet(target)
    day = dt.date(2024, 3, 15)
    others_before = spark.read.parquet(target).where(F.col("load_date") != day).count()
    day_rows = sessions.where(F.to_date("_loaded_at") == day)
    partition_reload(day_rows, target, "load_date", day)
    partition_reload(day_rows, target, "load_date", day)
    assert partition_count(spark, target, "load_date", day).first().row_count == day_rows.count()
    partition_reload(day_rows.limit(0), target, "load_date", day)
    assert partition_count(spark, target, "load_date", day).first().row_count == 0
    assert spark.read.parquet(target).where(F.col("load_date") != day).count() == others_before


def test_pattern_load_keeps_matching_files(spark, sf0001, scratch):
    from lakeforge.sources.csv_io import csv_pattern_load
    ratings = read_table(spark, sf0001, "ratings")
    csv_dated_export(ratings, scratch, "ratings", DAY, files=2)
    folder = f"{scratch}/ratings/{DAY.isoformat()}"
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    os.rename(f"{folder}/{names[0]}", f"{folder}/other-{names[0]}")
    every = csv_pattern_load(spark, scratch, "ratings", DAY, "*.csv", media_schema("ratings"))
    parts = csv_pattern_load(spark, scratch, "ratings", DAY, "part-*.csv", media_schema("ratings"))
    assert every.count() == ratings.count()
    assert 0 < parts.count() < every.count()


def test_materialize_view_and_table(spark, sf0001, scratch):
    from lakeforge.sources.layers import materialize
    df = read_table(spark, sf0001, "content").select("id", "title")
    view = materialize(df, "staging", "content_titles", kind="view")
    assert view.count() == df.count()
    table = materialize(df, "lakeforge_test_marts", "content_titles", kind="table",
                        location=f"{scratch}/marts/content_titles",
                        database_location=f"{scratch}/marts")
    assert table.count() == df.count() and os.path.exists(f"{scratch}/marts/content_titles")


def test_export_of_an_emptied_table_replaces_the_earlier_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert csv_dated_export(rows, scratch, "emptied", DAY) == (2, True)
    assert csv_dated_export(rows.limit(0), scratch, "emptied", DAY) == (0, False)
    assert csv_scan(spark, f"{scratch}/emptied/{DAY.isoformat()}", rows.schema).count() == 0
