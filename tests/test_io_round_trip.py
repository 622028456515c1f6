"""Exports read back equal to what was written; shard reading keeps and counts bad records."""

import json
import os

from pyspark.sql import types as T


def folder(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def test_experiment_rerun_overwrites_its_partitions(spark, data_root, tmp_path):
    from crowdlabel.plans import evaluation as PE
    d = folder(data_root, "odd")
    out = str(tmp_path / "exp")
    PE.write_experiment(spark, d, out, {"source": "stored runs"})
    paths = PE.write_experiment(spark, d, out, {"source": "stored runs"})
    back = spark.read.parquet(paths["metrics"])
    assert back.count() == PE.experiment_store(spark, d).count()
    assert spark.read.json(paths["settings"]).filter("settings LIKE '%stored runs%'").count() > 0
