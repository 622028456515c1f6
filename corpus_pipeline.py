"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the columns of
``documents``, whatever their names. ``run`` writes what a stage returns to the shared checkpoint folder and reads it back for
the next one. Rows with a null id or text are handled like others, and an empty table gives an empty one.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.llm import lines, mixing, near_duplicates, packing, quality
from crowdlabel.llm.common import read
from crowdlabel.session import checkpoint_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``rest``, where their names can't clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(docs[c] for c in docs.columns if c not in ("doc_id", "text"))).alias("rest"))


def _unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    return docs.select(*(changed[c].alias(c) if c in changed else F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the rated ones, rejects; those without words are among them.

    Without any rated document all stay.
    """
    model = quality.train(docs, quality.graded_ratings(read(spark, data_dir, "labels")))
    return _unpacked(quality.grade(_packed(docs), model).where("kept"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; a document that loses all its words goes."""
    found = lines.drop_repeated_lines(_packed(docs)).where("size(removed) = 0 or text <> ''")
    n_chars = {"n_chars": F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars"))} if "n_chars" in docs.columns else {}
    return _unpacked(found, docs.columns, **n_chars)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; one without words is in no group and stays."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target number of words; rows that share an id are taken equally often."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies"))
    rows = _packed(docs).join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return _unpacked(rows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("MinHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
