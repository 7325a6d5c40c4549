import datetime as dt
from decimal import Decimal
import os
import time

from lakeforge.sources.schemas import media_schema
from lakeforge.streaming.file_ingest import incremental_file_ingest
from lakeforge.streaming.sessions import (daily_engagement_result, daily_engagement_stream,
                                          dedup_result, dedup_stream)

HEADER = ("id,user_id,content_id,session_start,session_end,duration_seconds,platform,"
          "device_type,quality,completion_rate,buffering_count,avg_bitrate,city,ip_address,"
          "_loaded_at\n")


def schema():
    return media_schema("viewing_sessions")


def session(i, user, start, dur, completion, loaded, city="Lyon"):
    return (i, user, 1, start, None, dur, "web", "desktop", "HD", completion, None, None, city,
            None, loaded)


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


def test_ingest_loads_each_file_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/ckpt"
    # Made-up session lines, one with a quoted comma in the city.
    write_csv(f"{landing}/2024-03-01", "a.csv",
              ['1,1,1,2024-03-01 10:00:00.000000,,60,web,desktop,HD,50.00,,,"Lyon, FR",,2024-03-02 02:00:00.000000'])
    write_csv(f"{landing}/2024-03-02", "b.csv",
              ["2,1,1,2024-03-02 10:00:00.000000,,30,web,desktop,,,,,,,2024-03-03 02:00:00.000000"])
    incremental_file_ingest(spark, f"{landing}/*/*.csv", target, schema(), ckpt)
    assert spark.read.parquet(target).count() == 2
    time.sleep(1)
    os.utime(f"{landing}/2024-03-01/a.csv")
    write_csv(f"{landing}/2024-03-03", "c.csv",
              ["3,2,1,2024-03-03 10:00:00.000000,,45,web,desktop,SD,,,,,,"])
    incremental_file_ingest(spark, f"{landing}/*/*.csv", target, schema(), ckpt)
    rows = {r.id: r for r in spark.read.parquet(target).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].city == "Lyon, FR" and rows[3]._loaded_at is None
    assert rows[1].session_start == dt.datetime(2024, 3, 1, 10)


def _append_batch(spark, source, n, rows):
    spark.createDataFrame(rows, schema()).write.mode("append").parquet(f"{source}/batch={n}")


def test_dedup_keeps_first_loaded_copy_across_batches(spark, scratch):
    source, target, ckpt = f"{scratch}/src", f"{scratch}/tgt", f"{scratch}/ckpt"
    d1, d2 = dt.datetime(2024, 3, 1, 2), dt.datetime(2024, 3, 2, 2)
    start = dt.datetime(2024, 2, 28, 20)
    _append_batch(spark, source, 0, [session(1, 1, start, 10, None, d1),
                                     session(2, 1, start, 10, None, d1),
                                     session(2, 1, start, 10, None, d1),
                                     session(3, 2, start, 10, None, None),
                                     session(3, 2, start, 99, None, d2)])
    dedup_stream(spark, f"{source}/*", schema(), target, ckpt)
    _append_batch(spark, source, 1, [session(1, 1, start, 77, None, d2),
                                     session(4, 3, start, 5, None, d2)])
    dedup_stream(spark, f"{source}/*", schema(), target, ckpt)
    dedup_stream(spark, f"{source}/*", schema(), target, ckpt)
    rows = {r.id: r for r in dedup_result(spark, target, schema()).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].duration_seconds == 10 and rows[3].duration_seconds == 99
    assert dedup_result(spark, target, schema()).count() == 4


def test_stream_engagement_counts_late_rows(spark, scratch):
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    day = dt.datetime(2024, 3, 1, 10)
    _append_batch(spark, source, 0, [session(1, 1, day, 60, Decimal(50), dt.datetime(2024, 3, 2)),
                                     session(2, None, day, 30, None, dt.datetime(2024, 3, 2))])
    daily_engagement_stream(spark, f"{source}/*", schema(), out, ckpt)
    # Arrives three weeks late, from a user already counted and from a new one.
    _append_batch(spark, source, 1, [session(3, 1, day, -5, Decimal(100), dt.datetime(2024, 3, 22)),
                                     session(4, 2, day, 15, None, dt.datetime(2024, 3, 22))])
    daily_engagement_stream(spark, f"{source}/*", schema(), out, ckpt)
    row = daily_engagement_result(spark, out).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.viewing_date, r.daily_active_users, r.total_sessions, r.total_watch_time_seconds) == (
        dt.date(2024, 3, 1), 2, 4, 100)
    assert r.avg_completion_rate == 75.0
