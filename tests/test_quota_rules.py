"""Exact test quotas under the three rules, worked out by hand, and independence from partitioning."""

import pytest

from crowdlabel.operators import curation as U


@pytest.fixture(scope="module")
def rows(spark):
    # Strata of 7, 3 and 1 rows; a null label forms its own stratum of 2.
    data = [(i, "A") for i in range(7)] + [(10 + i, "B") for i in range(3)] + [(20, "C")] + [(30, None), (31, None)]
    return spark.createDataFrame(data, "sentence_id long, top_label string")


def test_counts(spark, rows):
    expected = {
        # min(n, floor(0.2 n) + 1)
        "floor_plus_one": {"A": 2, "B": 1, "C": 1, None: 1},
        # min(n, ceil(0.2 n))
        "ceil": {"A": 2, "B": 1, "C": 1, None: 1},
        # T = ceil(0.2 * 13) = 3 shared by largest remainder of n T / N: A 21/13, B 9/13, C 3/13, null 6/13
        "proportional": {"A": 2, "B": 1, "C": 0, None: 0},
    }
    for rule, want in expected.items():
        out = U.stratified_split(rows, 0.2, rule, seed=7)
        got = {r["top_label"]: r["n"] for r in out.filter("split = 'test'").groupBy("top_label").count()
               .withColumnRenamed("count", "n").collect()}
        assert {k: got.get(k, 0) for k in want} == want, rule
        assert out.count() == rows.count()


def test_membership_ignores_partitioning(spark, rows):
    a = U.stratified_split(rows, 0.2, "floor_plus_one", seed=3).collect()
    b = U.stratified_split(rows.repartition(5), 0.2, "floor_plus_one", seed=3).collect()
    assert sorted(a) == sorted(b)
    c = U.stratified_split(rows, 0.2, "floor_plus_one", seed=4).collect()
    assert sorted(r["split"] for r in a) == sorted(r["split"] for r in c)
