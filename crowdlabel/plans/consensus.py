"""Vote-to-consensus jobs over a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.operators import consensus as C
from crowdlabel.operators.validation import (audit_judgements, dedupe_judgements, normalized_labels,
                                             severity_band)
from crowdlabel.sources.tables import Tables


def _tasks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return C.task_votes(Tables(spark, data_dir).judgements, k)


def sentence_consensus(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per master sentence: what the first k valid annotators decided, how sure, and its provenance."""
    t = Tables(spark, data_dir)
    return C.sentence_consensus(t.judgements, t.sentences, k)


def judgement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct judgement with the first vote-form rule it breaks (null when valid)."""
    j = Tables(spark, data_dir).judgements.select("judgement_id", "hit_id", "answer", "severity", "is_stress")
    return audit_judgements(dedupe_judgements(j)).select("judgement_id", "hit_id", "reject_reason")


def answer_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null answer's normalized label list."""
    j = Tables(spark, data_dir).judgements.select("judgement_id", "hit_id", "answer")
    return (dedupe_judgements(j).filter(F.col("answer").isNotNull())
            .select("judgement_id", normalized_labels(F.col("answer")).alias("labels")))


def first_k_judgements(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first k valid judgements of each task in vote order."""
    return (_tasks(spark, data_dir, k).select("hit_id", F.explode("votes").alias("v"))
            .select("hit_id", F.col("v.rank").cast("int").alias("rank"), F.col("v.judgement_id").alias("judgement_id")))


def label_weights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per (task, label) points and weight from the first k valid votes."""
    return C.label_weight_rows(_tasks(spark, data_dir, k))


def top_two_labels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Winner and runner-up label of each task.

    Goes through the staged consensus projection, which computes each
    task's label statistics once and derives both labels from them.
    """
    return C.with_consensus(_tasks(spark, data_dir, k), F.col("votes"), ["hit_id"]).select(
        "hit_id", "top_label", "second_label", "n_ticked")


def flag_majority(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Majority stress and COVID flags per task with the winning side's confidence."""
    st, stc = C.flag_of(F.col("votes"), "is_stress")
    cv, cvc = C.flag_of(F.col("votes"), "is_covid")
    return _tasks(spark, data_dir, k).select("hit_id", st.alias("is_stressor"), stc.alias("is_stressor_conf"),
                                             cv.alias("is_covid"), cvc.alias("is_covid_conf"))


def severity_stats(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean, median and population SD of severity over each task's first k valid votes."""
    v = F.col("votes")
    return _tasks(spark, data_dir, k).select(
        "hit_id", C.severity_mean(v).alias("avg_severity"), C.severity_median(v).alias("median_severity"),
        C.severity_sd(v).alias("sd_severity"))


def plurality_label(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The commonest whole answer per task, with its share."""
    return (_tasks(spark, data_dir, k)
            .select("hit_id", C.plurality(F.col("votes")).alias("p"), F.size("votes").cast("bigint").alias("n_votes"))
            .select("hit_id", "p.answer", "p.n_answer", "n_votes", (F.col("p.n_answer") / F.col("n_votes")).alias("share")))


def label_weight_matrix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each task's weights as one zero-filled column per label."""
    return C.weight_matrix(_tasks(spark, data_dir, k))


def provenance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master id, source, seed flag and author label for each voted text (exact match)."""
    t = Tables(spark, data_dir)
    texts = t.judgements.select("text")
    return (C.provenance(t.sentences).join(texts, "text", "left_semi")
            .select("text", "sentence_id", "source", "is_seed", "original_label", "n_master"))


def vote_budget_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus under vote budgets 1..5 for every sentence with a consensus."""
    t = Tables(spark, data_dir)
    return C.budget_consensus(t.judgements, t.sentences).select(
        F.col("k").cast("int"), "sentence_id", "top_label", "second_label", "n_ticked",
        "is_stressor", "is_stressor_conf", "avg_severity", "sd_severity")


def vote_budget_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per winning label at each vote budget, with the share of that budget's sentences."""
    per = vote_budget_consensus(spark, data_dir)
    counts = per.groupBy("k", "top_label").agg(F.count(F.lit(1)).alias("n_sentences"))
    w = Window.partitionBy("k")
    return counts.select("k", "top_label", "n_sentences",
                         (F.col("n_sentences") / F.sum("n_sentences").over(w)).alias("share"))


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and population SD of the stress and COVID confidences over tasks."""
    f = flag_majority(spark, data_dir)
    long = f.select(F.explode(F.array(
        F.struct(F.lit("is_stressor").alias("flag"), F.col("is_stressor_conf").alias("conf")),
        F.struct(F.lit("is_covid").alias("flag"), F.col("is_covid_conf").alias("conf")))).alias("e")
    ).select("e.*").filter(F.col("conf").isNotNull())
    return long.groupBy("flag").agg(
        F.count(F.lit(1)).alias("n"), F.avg("conf").alias("mean_conf"),
        F.median("conf").cast("double").alias("median_conf"), F.stddev_pop("conf").alias("sd_conf"))


def votes_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct judgements, valid judgements and distinct workers per task."""
    j = Tables(spark, data_dir).judgements.select(
        "judgement_id", "hit_id", "worker_id", "answer", "severity", "is_stress")
    a = audit_judgements(dedupe_judgements(j.repartition("hit_id")))
    return a.groupBy("hit_id").agg(
        F.count(F.lit(1)).alias("n_judgements"),
        F.count_if(F.col("reject_reason").isNull()).alias("n_valid"),
        F.count_distinct("worker_id").alias("n_workers"))


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct judgement's severity band as the vote form shows it."""
    j = Tables(spark, data_dir).judgements.select("judgement_id", "hit_id", "severity")
    return dedupe_judgements(j).select("judgement_id", "severity", severity_band(F.col("severity")).alias("band"))
