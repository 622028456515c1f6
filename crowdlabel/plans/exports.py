"""Writing job results in the layouts downstream users read: sorted tables, CSV exports, JSON per category.

Each ``write_*`` job takes an output folder and overwrites what it owns there,
so a rerun gives the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.labels import NOT_STRESSFUL, STRESS_LABELS, column_suffix
from crowdlabel.operators import consensus as C
from crowdlabel.plans.consensus import sentence_consensus
from crowdlabel.plans.vectors import retrieval_shard_merge
from crowdlabel.sources.sinks import write_csv, write_json
from crowdlabel.sources.tables import Tables

EXPORT_LABELS = STRESS_LABELS + (NOT_STRESSFUL,)


def percent_text(conf: Column) -> Column:
    """A confidence as export text, e.g. 80.0 -> '80.0%'; null stays null."""
    return F.concat(conf.cast("string"), F.lit("%"))


def consensus_export(consensus: DataFrame) -> DataFrame:
    """The consensus table in export layout: one zero-filled weight column per label, confidences as percent text."""
    weights = [F.coalesce(F.try_element_at("weights", F.lit(lab)), F.lit(0.0)).alias("w_" + column_suffix(lab))
               for lab in EXPORT_LABELS]
    keep = [c for c in consensus.columns if c not in ("weights", "is_stressor_conf", "is_covid_conf")]
    return consensus.select(*keep, *weights, percent_text(F.col("is_stressor_conf")).alias("is_stressor_conf"),
                            percent_text(F.col("is_covid_conf")).alias("is_covid_conf"))


def consensus_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship consensus in export layout: one weight column per label, confidences as percent text."""
    return consensus_export(sentence_consensus(spark, data_dir))


def write_consensus(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The consensus table sorted by sentence_id (Parquet) and its CSV export."""
    c = sentence_consensus(spark, data_dir)
    table = os.path.join(out_dir, "consensus")
    export = os.path.join(out_dir, "consensus_csv")
    # A global sort range-partitions by sentence_id: files are ordered and each is sorted.
    c.orderBy("sentence_id").write.mode("overwrite").parquet(table)
    write_csv(consensus_export(spark.read.parquet(table)), export, sort_by=["sentence_id"])
    return {"table": table, "csv": export}


def write_vote_budgets(spark: SparkSession, data_dir: str, out_dir: str, budgets=(1, 2, 3, 4, 5)) -> str:
    """Consensus under each vote budget as CSV, one folder per k, sorted by sentence_id within files."""
    t = Tables(spark, data_dir)
    per = C.budget_consensus(t.judgements, t.sentences, budgets)
    out = os.path.join(out_dir, "vote_budgets")
    write_csv(consensus_export(per.withColumn("k", F.col("k").cast("int"))), out, partition_by=["k"],
              sort_by=["sentence_id"])
    return out


def write_merged_hits(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Merged retrieval hits as JSON lines, one folder per category."""
    out = os.path.join(out_dir, "merged_hits")
    write_json(retrieval_shard_merge(spark, data_dir), out, partition_by=["category"])
    return out
