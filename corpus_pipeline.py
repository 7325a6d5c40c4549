"""Training corpus from raw documents: filtered, cleaned, deduplicated, mixed and encoded.

Each stage takes all documents that the stage before it kept.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.byte_bpe import encode_documents
from lakeforge.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from lakeforge.llm.line_dedup import drop_boilerplate
from lakeforge.llm.quality_neighbours import score_quality
from lakeforge.llm.set_join import similar_groups
from lakeforge.llm.source_mix import mix_sources
from lakeforge.llm.storage import Workspace
from lakeforge.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly not junk."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("quality_predicted = 1").select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many documents of their source share."""
    return drop_boilerplate(docs, "source")


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc, row): each row of ``docs`` as one column and a unique number.

    A doc_id can be NULL or repeated, and other columns can have any name.  A row is known by its place in its file.  Rows that don't come straight from files are
    stored first.
    """
    try:
        placed = docs.select(F.struct(*docs.columns).alias("doc"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return with_row_keys(spark, Workspace(spark, "corpus-rows").store(docs, "rows"))
    paths = sorted(r.file_path for r in placed.select("file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "file long, file_path string")
    return placed.join(F.broadcast(files), "file_path").select(
        "doc", F.shiftleft("file", 40).bitwiseOR(F.col("row_index")).alias("row"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; 5-word shingles, similarity 0.8.

    Documents follow their doc_id; those without one come last.
    """
    rows = with_row_keys(spark, docs)
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), width=5, percent=80).select(
        F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("doc.doc_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64("doc.text").alias("text"), "row")
    first = rows.select("row", place.alias("place")).join(groups, "row").groupBy("component_id").agg(
        F.min("place").alias("place")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, from never to twice."""
    rows = with_row_keys(spark, docs)
    copies = mix_sources(rows.select("doc.doc_id", "doc.text", "doc.source", "row"), SOURCE_WEIGHTS, share=1.5, limit=2.0,
                         keys=("row",)).where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each stored before the next one starts."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
