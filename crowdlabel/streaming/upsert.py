"""Merging vote batches into a stored consensus table keyed by task.

The stored table keeps, per task, its first k valid votes in vote order (a
bounded array) and the greatest batch among its valid votes, so any later
batch can be merged without rereading earlier ones: a merge gathers the new
batch's valid votes per task, full-outer-joins them with the stored rows on
``hit_id``, and re-sorts and cuts each task's small vote array. Consensus
columns are derived from the stored votes by the batch job's expressions.

Each merge writes a new version folder and then appends the batch to a
ledger; the ledger is the commit record. A batch already in the ledger is
skipped, and a merge stopped before its ledger row is simply redone into the
same version folder, so merging is idempotent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.operators.consensus import valid_vote_rows, with_consensus
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.tables import Tables

K = 5
UPSERT_COLUMNS = ("hit_id", "top_label", "second_label", "is_stressor", "avg_severity", "last_batch")
LEDGER_SCHEMA = "batch string, version int, path string"


def _batch_votes(votes: DataFrame, k: int = K) -> DataFrame:
    """Per task of one batch: its first k distinct valid votes (sort keys first) and greatest batch."""
    entry = F.struct("vote_seq", "submitted_at", "judgement_id", "labels", "severity", "is_stress", "is_covid",
                     "batch")
    return valid_vote_rows(votes).groupBy("hit_id").agg(
        F.slice(F.array_distinct(F.sort_array(F.collect_list(entry))), 1, k).alias("votes"),
        F.max("batch").alias("last_batch"))


def merge_votes(stored: DataFrame | None, batch: DataFrame, k: int = K) -> DataFrame:
    """The stored rows with one batch merged: votes re-sorted and cut to k, last batch the greater."""
    new = _batch_votes(batch, k)
    if stored is None:
        return new
    j = stored.alias("o").join(new.alias("n"), "hit_id", "full_outer")
    votes = F.slice(F.array_distinct(F.sort_array(F.concat(
        F.coalesce(F.col("o.votes"), F.array()), F.coalesce(F.col("n.votes"), F.array())))), 1, k)
    return j.select("hit_id", votes.alias("votes"),
                    F.greatest(F.col("o.last_batch"), F.col("n.last_batch")).alias("last_batch"))


def consensus_of(stored: DataFrame) -> DataFrame:
    """Consensus columns of stored rows, by the same expressions as the batch job."""
    ranked = F.transform("votes", lambda v, i: F.struct(
        (i + 1).alias("rank"), v["judgement_id"].alias("judgement_id"), v["labels"].alias("labels"),
        v["severity"].alias("severity"), v["is_stress"].alias("is_stress"), v["is_covid"].alias("is_covid"),
        v["batch"].alias("batch")))
    out = with_consensus(stored, ranked, ["hit_id", "last_batch"])
    return out.select(*UPSERT_COLUMNS)


class ConsensusTable:
    """A stored consensus table under ``root``: version folders plus a ledger of merged batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger_path = os.path.join(root, "_ledger")
        self._ledger = None

    def ledger(self) -> list:
        """(batch, version, path) of every committed merge; one row per merged batch.

        Read once from storage (one small row per merged batch) and kept
        current by ``merge``, which assumes one writer per table.
        """
        if self._ledger is None:
            try:
                self._ledger = [tuple(r) for r in self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
                                .collect()]
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":  # only a missing ledger means no merge yet
                    raise
                self._ledger = []
        return [dict(zip(("batch", "version", "path"), r)) for r in self._ledger]

    def merged_batches(self) -> list[str]:
        return sorted(r["batch"] for r in self.ledger())

    def current(self) -> DataFrame | None:
        """The stored rows of the latest committed version, or None before the first merge."""
        rows = self.ledger()
        if not rows:
            return None
        return self.spark.read.parquet(max(rows, key=lambda r: r["version"])["path"])

    def merge(self, batch_name: str, votes: DataFrame) -> bool:
        """Merge one batch's votes; returns False when the batch was merged before."""
        rows = self.ledger()
        if any(r["batch"] == batch_name for r in rows):
            return False
        version = max((r["version"] for r in rows), default=0) + 1
        path = os.path.join(self.root, f"v={version:06d}")
        stored = self.current()
        merge_votes(stored, votes).write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(batch_name, version, path)], LEDGER_SCHEMA) \
            .write.mode("append").parquet(self.ledger_path)
        self._ledger.append((batch_name, version, path))
        return True

    def table(self) -> DataFrame:
        stored = self.current()
        if stored is None:
            return self.spark.createDataFrame([], "hit_id bigint, top_label string, second_label string, "
                                                  "is_stressor int, avg_severity double, last_batch string")
        return consensus_of(stored)


def merge_batches(spark: SparkSession, judgements: DataFrame, root: str, batches: Sequence[str]) -> ConsensusTable:
    """Merge the named batches of ``judgements`` in ascending name order into the table at ``root``."""
    table = ConsensusTable(spark, root)
    for b in sorted(batches):
        table.merge(b, judgements.filter(F.col("batch") == b))
    return table


def consensus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every vote batch, in ascending batch name, into a fresh stored table; return the final table."""
    j = Tables(spark, data_dir).judgements
    # Batch names are a short list (one per collection round), read from the table's small distinct set.
    names = [r["batch"] for r in j.select("batch").distinct().collect()]
    root = os.path.join(checkpoint_dir(spark), f"consensus-upsert-{uuid.uuid4().hex}")
    return merge_batches(spark, j, root, names).table()
