"""The corpus pipeline on made-up rows: odd values, clashing column names and no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdlabel.llm import lines, quality
from crowdlabel.llm.common import saved

CLASHING = ("_id", "_hash", "copies", "copy", "kept", "grade", "removed", "rest", "id", "a b")


def folder(spark, docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    rated = spark.createDataFrame([(i, i % 2, 0) for i in range(20, 40)], "doc_id long, quality int, toxic int")
    rated.write.parquet(f"{path}/labels.parquet")


@pytest.fixture
def clashing(odd_docs):
    """Rows with the names that the operators use for columns of their own, and rated texts: even ids are junk."""
    spark = odd_docs.sparkSession
    text = F.when(F.col("id") % 2 == 0, "buy now $$$ click here buy buy").otherwise(F.concat(F.lit("the report describes the harvest of the year in detail "), "id"))
    rated = spark.range(20, 40).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"), F.lit("en").alias("lang"),
                                       F.lit("x").alias("kept"), F.lit(1).alias("group"))
    docs = odd_docs.unionByName(rated).withColumn("n_chars", F.length("text").cast("long"))
    return docs.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING if c not in docs.columns))


def test_stages_keep_the_callers_columns(spark, clashing, tmp_path):
    folder(spark, clashing, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    own = {c for c in CLASHING if c != "kept"}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, saved(stage(spark, docs, str(tmp_path)))
        assert docs.schema.names == before.schema.names and 0 < docs.count(), name
        assert docs.where(" or ".join(f"`{c}` <> 'own {c}'" for c in own)).count() == 0, name
        assert docs.where("n_chars <> length(text)").count() == 0, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_no_documents_give_no_sequences(spark, clashing, tmp_path):
    folder(spark, clashing.limit(0), tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_operators_accept_clashing_columns(clashing):
    found = lines.drop_repeated_lines(clashing)
    assert found.count() == clashing.count() and found.where("_id <> 'own _id' or _hash <> 'own _hash'").count() == 0
    ratings = clashing.where("doc_id >= 20").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("grade"))
    graded = quality.grade(clashing, quality.train(clashing, ratings))
    assert graded.count() == clashing.count() and graded.where("grade <> 'own grade'").count() == 0
