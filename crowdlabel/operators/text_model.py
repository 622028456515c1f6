"""Text features and a text classifier that are saved whole, so a later job can score raw sentences with nothing else.

The features are MLlib stages over token lists: term counts, inverse document frequencies, unit length, and the sentence's own
vector in front. Only terms that occur are stored.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.operators import text as X
from crowdlabel.operators.ensemble import SoftVoteEnsemble
from crowdlabel.session import checkpoint_dir

DIM = 32
WORDS_SCHEMA = "kind string, word string, lemma string"


class TextFeatures:
    """Sparse features of sentences (``text`` and ``vector``): the vector's values, then TF-IDF weights in term order.

    ``stop`` words are dropped from the tokens. With ``lemmas``, the text is cleaned before: words of ``stop_as_written`` are
    dropped as they stand, punctuation is stripped and words become their lemmas. All three are small fixed word lists.
    """

    def __init__(self, stages: PipelineModel, stop: list[str], stop_as_written: list[str], lemmas: dict[str, str]):
        self.stages, self.stop, self.stop_as_written, self.lemmas = stages, stop, stop_as_written, lemmas

    @staticmethod
    def tokens(stop: list[str], stop_as_written: list[str], lemmas: dict[str, str]) -> Column:
        text = F.array_join(X.clean_tokens(F.col("text"), stop_as_written, lemmas), " ") if lemmas else F.col("text")
        return X.drop_words(X.letter_tokens(text), stop)

    @classmethod
    def fit(cls, train: DataFrame, stop: list[str], stop_as_written: list[str] = (), lemmas: dict[str, str] | None = None) -> TextFeatures:
        """Learn the vocabulary (at most 5,000 terms) and its document frequencies from training sentences."""
        words = list(stop), list(stop_as_written), lemmas or {}
        # Stored, as Spark would otherwise split the text again for every use of the tokens.
        checkpoint_dir(train.sparkSession)
        docs = train.select("sentence_id", cls.tokens(*words).alias("tokens")).checkpoint()
        counts = docs.select("sentence_id", F.explode("tokens").alias("term")).groupBy("sentence_id", "term").agg(F.count(F.lit(1)).alias("count"))
        terms = X.tfidf_vocabulary(counts, docs.count()).orderBy("index").collect()
        # MLlib needs a term: tokens are never empty, so this one never occurs.
        known, idf = zip(*((r["term"], r["idf"]) for r in terms)) if terms else ([""], [0.0])
        return cls(PipelineModel([
            CountVectorizerModel.from_vocabulary(list(known), inputCol="tokens", outputCol="_counts"),
            ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_weighted"),
            Normalizer(p=2.0, inputCol="_weighted", outputCol="tfidf"),
            VectorAssembler(inputCols=["_vector", "tfidf"], outputCol="features")]), *words)

    def transform(self, docs: DataFrame) -> DataFrame:
        """``docs`` without ``text`` and ``vector``, with ``tfidf`` and ``features``; a missing vector counts as zeros."""
        vector = F.coalesce(F.transform("vector", lambda x: x.cast("double")), F.array_repeat(F.lit(0.0), DIM))
        rows = docs.withColumn("tokens", self.tokens(self.stop, self.stop_as_written, self.lemmas)).withColumn("_vector", array_to_vector(vector))
        return self.stages.transform(rows).drop("text", "vector", "tokens", "_vector", "_counts", "_weighted")

    def save(self, spark: SparkSession, path: str) -> None:
        words = [("stop", w, None) for w in self.stop] + [("as written", w, None) for w in self.stop_as_written] + \
                [("lemma", w, lemma) for w, lemma in self.lemmas.items()]
        spark.createDataFrame(words, WORDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "words"))
        self.stages.write().overwrite().save(os.path.join(path, "stages"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextFeatures:
        words = spark.read.schema(WORDS_SCHEMA).parquet(os.path.join(path, "words")).collect()
        return cls(PipelineModel.load(os.path.join(path, "stages")), [r["word"] for r in words if r["kind"] == "stop"],
                   [r["word"] for r in words if r["kind"] == "as written"], {r["word"]: r["lemma"] for r in words if r["kind"] == "lemma"})


class TextClassifier:
    """Text features with the soft-vote ensemble fitted on them."""

    def __init__(self, features: TextFeatures, ensemble: SoftVoteEnsemble):
        self.features, self.ensemble = features, ensemble

    def scores(self, spark: SparkSession, docs: DataFrame) -> DataFrame:
        """``sentence_id`` and ``scores`` of raw sentences (``sentence_id``, ``text``, ``vector``)."""
        return self.ensemble.scores(spark, self.features.transform(docs.select("sentence_id", "text", "vector")).checkpoint())

    def save(self, spark: SparkSession, path: str) -> None:
        self.features.save(spark, os.path.join(path, "features"))
        self.ensemble.save(spark, os.path.join(path, "ensemble"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        return cls(TextFeatures.load(spark, os.path.join(path, "features")), SoftVoteEnsemble.load(spark, os.path.join(path, "ensemble")))
