"""Stages of the corpus pipeline on documents with NULL and repeated ids; all texts are made up."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar, mix_to_weights, remove_boilerplate

SCHEMA = "doc_id long, text string, source string"
CLASHING = ["row", "_row", "copies", "_site", "lines", "doc"]


def test_one_of_similar_is_kept_by_row(spark):
    copied, other = "a b c d e f g h", "i j k l m n o p"
    rows = [(4, copied, "x"), (4, "only here one two three", "x"), (2, copied, "x"), (None, copied, "y"),
            (None, other, "x"), (None, other, "y"), (7, None, "x"), (7, None, "x")]
    got = keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(
        [(2, copied), (4, "only here one two three"), (None, other), (7, None), (7, None)])


def test_mix_takes_rows_without_own_id(spark):
    rows = [(None if i % 2 else 5, f"t{i} " + "w " * i, "x") for i in range(40)]
    got = Counter(r.text for r in mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert set(got) == {text for _, text, _ in rows} and set(got.values()) == {1, 2}
    words = sum(len(text.split()) for _, text, _ in rows)
    assert sum(len(text.split()) * n for text, n in got.items()) == round(1.5 * words)


def test_stages_keep_columns_of_any_name(spark):
    """Made-up documents whose extra columns are named like those that the stages add."""
    rows = [(i, f"shared line\nown words of text {i} " + "w " * i, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in CLASHING])
    for stage in (remove_boilerplate, keep_one_of_similar, mix_to_weights):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", *CLASHING]
        found = docs.collect()
        assert {r.doc_id for r in found} == set(range(12))
        assert all(r[n] == f"{n}{r.doc_id}" and "shared" not in r.text for r in found for n in CLASHING)
