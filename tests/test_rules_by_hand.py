"""Small rows whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from crowdlabel.operators import curation, evaluation, sampling
from crowdlabel.plans import evaluation as jobs
from crowdlabel.streaming.upsert import ConsensusTable


def test_drift_keeps_the_share_that_exists(spark, tmp_path):
    rows = [("soft-head", 0, k, split, label, [1.0], [1.0]) for k, (split, label) in enumerate(
        [("train", "Work"), ("train", "Work"), ("train", "School"), ("train", "School"), ("test", "Work"), ("test", "Other")])]
    spark.createDataFrame(rows, "run_id string, trial int, sentence_id long, split string, true_label string, "
                          "target_weights array<double>, scores array<double>").write.parquet(str(tmp_path / "model_scores.parquet"))
    found = {r.true_label: (r.train_share, r.test_share, r.drift) for r in jobs.split_drift(spark, str(tmp_path)).collect()}
    assert found == {"Work": (50.0, 50.0, 0.0), "School": (50.0, None, None), "Other": (None, 50.0, None)}


@pytest.mark.parametrize("values, above, flag", [([1 / 9] * 9, 0, 0), ([0.98] * 9, 0, 0), ([1.0] + [0.0] * 8, 1, 0), ([0.5, 0.5] + [0.0] * 7, 2, 1)])
def test_equal_values_are_not_ambiguous(spark, values, above, flag):
    df = evaluation.with_sample_sd(spark.createDataFrame([(values,)], "x array<double>"), "x", "sd")
    _, many, ambiguous = evaluation.ambiguity(F.col("x"), F.col("sd"))
    assert tuple(df.select(many, ambiguous).head()) == (above, flag)


def test_quotas_of_billions_of_rows(spark):
    sizes = spark.createDataFrame([("a", 30_000_000_001), ("b", 60_000_000_000)], "label string, n long")
    total = F.lit(18_000_000_001).cast("decimal(19,0)")
    found = sampling.largest_remainder(sizes, "label", F.col("n").cast("decimal(18,0)") * total, F.lit(90_000_000_001), F.lit(18_000_000_001))
    assert {r.label: r.quota for r in found.collect()} == {"a": 6_000_000_000, "b": 12_000_000_001}  # remainders 0.47 and 0.53


def test_proportional_split_shares_the_test_rows(spark):
    df = spark.createDataFrame([(k, "abc"[(k > 4) + (k > 8)]) for k in range(10)], "sentence_id long, top_label string")
    split = curation.stratified_split(df, 0.3, "proportional").where("split = 'test'").groupBy("top_label").count()
    assert {r.top_label: r["count"] for r in split.collect()} == {"a": 2, "b": 1}  # 1.5, 1.2 and 0.3 of three rows


def test_unreadable_ledger_stops_the_merge(spark, tmp_path):
    assert ConsensusTable(spark, str(tmp_path / "new")).ledger() == []
    folder = tmp_path / "broken" / "_ledger"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_bytes(b"made up: not a parquet file")
    with pytest.raises(Exception):
        ConsensusTable(spark, str(tmp_path / "broken")).ledger()
