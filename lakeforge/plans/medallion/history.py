"""Type 2 customer history over the dated customer extracts.

The dimension tracks ``email``, ``ville`` and ``segment``; a change of name
alone opens no version.  Each extract is a full copy of the customer source
on its ``extract_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import history as H
from lakeforge.plans.medallion.layers import LOAD_TS
from lakeforge.session import run_dir
from lakeforge.sources.buckets import bucket_of, bucketed_table, changed_buckets, replace_buckets
from lakeforge.sources.tables import read_table

KEYS = ["client_id"]
ATTRIBUTES = ["nom", "prenom", "email", "ville", "segment"]
TRACKED = ["email", "ville", "segment"]
DEFAULT_EXTRACT = dt.date(2025, 4, 1)
DIMENSION = (
    "client_key bigint, client_id bigint, nom string, prenom string, email string, ville string, segment string, "
    "date_debut date, date_fin date, est_courant boolean, version int, date_chargement timestamp_ntz")


def customer_history(extracts: DataFrame, load_ts=LOAD_TS) -> tuple[DataFrame, DataFrame]:
    """``(dimension, rejects)`` after applying every extract in date order."""
    return H.scd2_history(extracts, KEYS, ATTRIBUTES, TRACKED, "extract_date", load_ts)


def history_before(extracts: DataFrame, extract: dt.date, load_ts=LOAD_TS) -> DataFrame:
    return customer_history(extracts.where(F.col("extract_date") < F.lit(extract)), load_ts)[0]


def apply_extract(dim: DataFrame, extracts: DataFrame, extract: dt.date,
                  load_ts=LOAD_TS) -> DataFrame:
    snapshot = extracts.where(F.col("extract_date") == F.lit(extract))
    return H.scd2_apply(dim, snapshot, KEYS, ATTRIBUTES, TRACKED, extract, load_ts)


def classify_extract(dim: DataFrame, extracts: DataFrame, extract: dt.date) -> DataFrame:
    snapshot = extracts.where(F.col("extract_date") == F.lit(extract))
    return H.scd2_classify(dim, snapshot, KEYS, TRACKED)


def load_history_incrementally(spark: SparkSession, extracts: DataFrame, target: str,
                               load_ts=LOAD_TS) -> DataFrame:
    """Apply the extracts one by one, each state written as a new version folder.

    The dimension after extract ``d`` is written to ``<target>/as_of=<d>``; a
    rerun skips extracts already written (their folder exists with a
    success marker), so reapplying changes nothing.  Returns the last state.
    """
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dim = None
    for d in dates:
        path = f"{target.rstrip('/')}/as_of={d.isoformat()}"
        marker = jvm_path(f"{path}/_SUCCESS")
        if marker.getFileSystem(conf).exists(marker):
            dim = spark.read.parquet(path)
            continue
        if dim is None:
            snapshot = extracts.where(F.col("extract_date") == F.lit(d))
            state = H.scd2_initial(snapshot, KEYS, ATTRIBUTES, d, load_ts)
        else:
            state = apply_extract(dim, extracts, d, load_ts)
        state.write.mode("overwrite").parquet(path)
        dim = spark.read.parquet(path)
    return dim


def apply_extract_in_place(spark: SparkSession, target: str, extracts: DataFrame, extract: dt.date,
                           load_ts=LOAD_TS) -> int:
    """Apply one extract to the dimension stored in buckets at ``target``.

    The closed and the opened version of a customer lie in one bucket and are replaced
    together; buckets without changes are not written.  Applying the extract again, also
    after a stop, changes nothing that is done.  Returns the number of buckets written.
    """
    dim = bucketed_table(spark, target, DIMENSION)
    last = dim.agg(F.max("client_key")).first()[0] or 0
    after = apply_extract(dim, extracts, extract, load_ts)
    changed = changed_buckets(after.where(F.col("client_key") > last), KEYS)
    if changed:
        replace_buckets(after.where(bucket_of(KEYS).isin(changed)), target, KEYS)
    return len(changed)


# --- (spark, root) entry points ----------------------------------------------

def customer_history_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dimension and, beside it, the rejected rows; returns the dimension."""
    out = run_dir(spark, "customer-history")
    dimension, rejects = customer_history(read_table(spark, root, "customer_extracts"))
    rejects.write.parquet(f"{out}/rejects")
    dimension.write.parquet(f"{out}/dimension")
    return spark.read.schema(dimension.schema).parquet(f"{out}/dimension")


def scd2_current_job(spark: SparkSession, root: str) -> DataFrame:
    return H.scd2_current(customer_history(read_table(spark, root, "customer_extracts"))[0])


def scd2_initial_job(spark: SparkSession, root: str) -> DataFrame:
    extracts = read_table(spark, root, "customer_extracts")
    first = extracts.select(F.min("extract_date")).first()[0]
    snapshot = extracts.where(F.col("extract_date") == F.lit(first))
    return H.scd2_initial(snapshot, KEYS, ATTRIBUTES, first, LOAD_TS)


def scd2_classify_job(spark: SparkSession, root: str) -> DataFrame:
    extracts = read_table(spark, root, "customer_extracts")
    return classify_extract(history_before(extracts, DEFAULT_EXTRACT), extracts,
                            DEFAULT_EXTRACT)


def scd2_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the history before the default extract, applies the extract there; returns the table."""
    extracts = read_table(spark, root, "customer_extracts")
    target = f"{run_dir(spark, 'customer-history')}/dimension"
    replace_buckets(history_before(extracts, DEFAULT_EXTRACT), target, KEYS)
    apply_extract_in_place(spark, target, extracts, DEFAULT_EXTRACT)
    return bucketed_table(spark, target, DIMENSION).drop("bucket")


def scd2_load_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return H.scd2_load_stats(scd2_classify_job(spark, root))
