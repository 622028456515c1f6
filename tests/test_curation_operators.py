"""Row filters and column layout operators on small built rows."""

from crowdlabel.operators import curation as U


def test_training_rows_and_layout(spark):
    df = spark.createDataFrame(
        [(1, "Work", 1, "late again"), (2, None, 1, "x"), (3, "Other", 0, None), (4, "School", 0, None),
         (5, "School", 1, None)],
        "sentence_id long, top_label string, is_stressor int, text string")
    got = U.training_rows(df, excluded=["Other"]).orderBy("sentence_id").collect()
    assert [(r["sentence_id"], r["text"]) for r in got] == [(1, "late again"), (4, ""), (5, "")]
    pos = U.training_rows(df, positive_only=True).collect()
    assert sorted(r["sentence_id"] for r in pos) == [1, 5]
    out = U.conform_columns(df, [("text", "sentence", "string"), ("sentence_id", "id", "bigint"),
                                 ("Input.batch", "batch", "string")])
    assert out.columns == ["sentence", "id", "batch"]
    assert out.filter("batch IS NOT NULL").count() == 0 and out.count() == 5


def test_exclude_keeps_nulls_and_keep_requires_match(spark):
    df = spark.createDataFrame([(1, "crowd"), (2, None), (3, "live")], "id long, source string")
    assert sorted(r["id"] for r in U.exclude_values(df, {"source": ["live"]}).collect()) == [1, 2]
    assert sorted(r["id"] for r in U.keep_values(df, {"source": ["crowd", "live"]}).collect()) == [1, 3]
