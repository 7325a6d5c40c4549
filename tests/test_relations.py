import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.relations import (conform_schema, delete_cascade, delete_set_null,
                                           purge_invalid_rows)


def test_conform_fills_only_missing_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "key int, label string")
    out = conform_schema(df, "id bigint, label string, source string", renames={"key": "id"},
                         defaults={"label": "dflt", "source": "OLTP"}).collect()
    assert [tuple(r) for r in out] == [(1, None, "OLTP"), (2, "x", "OLTP")]
    with pytest.raises(ValueError):
        conform_schema(df, "id bigint, missing string", renames={"key": "id"})


def test_purge_keeps_null_predicate_and_other_days(spark):
    df = spark.createDataFrame([(1, -1, dt.datetime(2024, 3, 15)), (2, None, dt.datetime(2024, 3, 15)),
                                (3, -1, dt.datetime(2024, 3, 16)), (4, -1, None)],
                               "id int, d int, ts timestamp_ntz")
    kept = purge_invalid_rows(df, F.col("d") <= 0, "ts", dt.date(2024, 3, 15))
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]


def test_cascade_and_set_null(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id int, fk long")
    gone = spark.createDataFrame([(10,), (10,)], "k long")
    assert sorted(r.id for r in delete_cascade(child, gone, "fk").collect()) == [2, 3]
    cleared = {r.id: r.fk for r in delete_set_null(child, gone, "fk").collect()}
    assert cleared == {1: None, 2: 11, 3: None}
