"""Ingest, streaming and upsert jobs against their reference SQL, plus restart and idempotency checks."""

import os

import pytest
from pyspark.sql import functions as F

from crowdlabel.plans import consensus_sql as CS
from crowdlabel.sources.tables import Tables
from crowdlabel.streaming import consensus as SC
from crowdlabel.streaming import upsert as U
from tests.oracle import assert_same, duck


def folder(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def test_stream_survives_splits_repeats_and_restart(spark, data_root, tmp_path):
    d = folder(data_root, "odd")
    j = Tables(spark, d).judgements
    batches = sorted(r["batch"] for r in j.select("batch").distinct().collect())
    src = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def land(name, df):
        # Write elsewhere, then move the one finished file in, as an uploader would.
        staged = os.path.join(str(tmp_path / "staging"), name)
        df.coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staged, part), os.path.join(src, name + ".parquet"))

    os.makedirs(src)
    # Newest batches arrive first, so arrival order and vote order disagree.
    newest_first = list(reversed(batches))
    half = len(newest_first) // 2
    for i, b in enumerate(newest_first[:half]):
        land(f"part-{i:03d}", j.filter(F.col("batch") == b))
    SC.start_consensus_stream(spark, src, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    # The query stops; more files land, including every row again; it resumes from its checkpoint.
    for i, b in enumerate(newest_first[half:], start=half):
        land(f"part-{i:03d}", j.filter(F.col("batch") == b))
    land("part-999-repeats", j)
    SC.start_consensus_stream(spark, src, sink, ckpt, max_files_per_trigger=3).awaitTermination()
    # A third start finds nothing new and changes nothing.
    SC.start_consensus_stream(spark, src, sink, ckpt).awaitTermination()
    assert_same(SC.current_consensus(spark, sink), duck(d), CS.STREAMING_CONSENSUS_SQL, digits=6)


def test_upsert_is_idempotent(spark, data_root, tmp_path):
    d = folder(data_root, "odd")
    j = Tables(spark, d).judgements
    batches = sorted(r["batch"] for r in j.select("batch").distinct().collect())
    root = str(tmp_path / "table")
    table = U.merge_batches(spark, j, root, batches)
    before = sorted(table.table().collect())
    assert table.merge(batches[0], j.filter(F.col("batch") == batches[0])) is False
    # The same votes merged under a new name change nothing either.
    assert table.merge("again", j.filter(F.col("batch") == batches[-1])) is True
    assert sorted(table.table().collect()) == before
    assert table.merged_batches() == sorted(batches + ["again"])


def test_stream_state_needs_no_python_and_counts_a_judgement_once(spark, sf0001):
    stream = spark.readStream.schema(Tables(spark, sf0001).judgements.schema).parquet(sf0001)
    assert "Pandas" not in SC.task_updates(stream)._jdf.queryExecution().analyzed().toString()
    # Made-up votes: judgement 7 was exported twice with different places in vote order, and a later one disagrees.
    votes = spark.createDataFrame(
        [(1, s, j, "a text", label, 5, 1, 0, "b") for s, j, label in ((3, 7, "Work"), (1, 7, "School"), (2, 8, "Work"), (2, 8, "Work"))],
        "hit_id long, vote_seq int, judgement_id long, text string, answer string, severity int, is_stress int, is_covid int, batch string")
    got = SC.consensus_of_updates(SC.task_updates(votes.withColumn("submitted_at", F.lit("2021-01-01").cast("timestamp")))).first()
    assert (got.hit_id, got.n_valid, got.n_ticked, got.top_label) == (1, 2, 2, "School")
