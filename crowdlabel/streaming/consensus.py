"""Per-task consensus maintained continuously as judgements arrive.

Plan: the vote export is read as an append-only file stream; row-level form
rules run on each micro-batch; one streaming aggregate keyed by task keeps,
per task, the different valid votes seen so far. Its state is bounded by the
task's own judgements (a task is one sentence sent to a handful of judges),
never by the stream. Repeated rows add nothing to the set, however far apart
they arrive; a late vote with an earlier place in vote order displaces a later
one from the first k; nothing is dropped for being late, so no watermark is set.

Each micro-batch's updated tasks go through ``foreachBatch``: the consensus
columns are the same built-in expressions as the batch job, and the rows are
written to ``<sink>/batch_id=<n>`` with overwrite, so a micro-batch replayed
after a restart rewrites its own output instead of adding to it. The current
table is the latest row per task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.operators.consensus import valid_vote_rows, with_consensus
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.tables import SCHEMAS

K = 5
RESULT_COLUMNS = ("hit_id", "top_label", "second_label", "n_ticked", "is_stressor", "n_valid")


def task_updates(judgements: DataFrame) -> DataFrame:
    """Streaming rows (hit_id, votes) for every task touched by a micro-batch: all its different valid votes so far."""
    vote = F.struct("vote_seq", "submitted_at", "judgement_id", "labels", "severity", "is_stress", "is_covid", "batch")
    return valid_vote_rows(judgements).groupBy("hit_id").agg(F.collect_set(vote).alias("votes"))


def consensus_of_updates(updates: DataFrame) -> DataFrame:
    """Consensus columns of the tasks' first K votes, by the same expressions as the batch job."""
    ids = F.transform("votes", lambda v: v["judgement_id"])
    # A judgement that was exported with different contents counts once, with its first place in vote order.
    once = F.filter("votes", lambda v, i: F.array_position("ids", v["judgement_id"]) == i + 1)
    tasks = updates.withColumn("votes", F.array_sort("votes")).withColumn("ids", ids).withColumn("n_valid", F.size(F.array_distinct("ids")).cast("long"))
    tasks = tasks.withColumn("votes", F.slice(F.when(F.col("n_valid") < F.size("votes"), once).otherwise(F.col("votes")), 1, K))
    ranked = F.transform("votes", lambda v, i: F.struct(
        (i + 1).alias("rank"), v["judgement_id"].alias("judgement_id"), v["labels"].alias("labels"),
        v["severity"].alias("severity"), v["is_stress"].alias("is_stress"), v["is_covid"].alias("is_covid"),
        v["batch"].alias("batch")))
    return with_consensus(tasks, ranked, ["hit_id", "n_valid"]).select(*RESULT_COLUMNS)


def _sink_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = consensus_of_updates(batch)
        out.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))
    return write


def start_consensus_stream(spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over ``source`` (a folder or glob of Parquet vote files); returns the StreamingQuery.

    ``checkpoint`` holds offsets and operator state; restarting with the same
    checkpoint resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS["judgements"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    updates = task_updates(reader.parquet(source))
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_sink_writer(sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_consensus(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current table: per task, the row of the latest micro-batch that updated it."""
    rows = spark.read.parquet(sink_dir)
    latest = rows.groupBy("hit_id").agg(F.max_by(F.struct(*RESULT_COLUMNS[1:]), F.col("batch_id")).alias("r"))
    return latest.select("hit_id", *[F.col(f"r.{c}").alias(c) for c in RESULT_COLUMNS[1:]])


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file path, for a stream over a table stored as one file."""
    head, name = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def streaming_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consensus stream over the vote table until caught up, then return the current table."""
    work = os.path.join(checkpoint_dir(spark), f"streaming-consensus-{uuid.uuid4().hex}")
    source = os.path.join(data_dir, "judgements.parquet")
    if not os.path.isdir(source):
        source = single_file_glob(source)
    q = start_consensus_stream(spark, source, os.path.join(work, "sink"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return current_consensus(spark, os.path.join(work, "sink"))
