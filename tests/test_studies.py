"""Studies of training sets, comparisons of model runs, and votes weighted by reliability."""

from collections import defaultdict

import pytest

from crowdlabel.labels import STRESS_LABELS
from crowdlabel.operators import evaluation as E
from crowdlabel.plans import  studies
from tests.oracle import duck
from tests.test_text_oracle import folder


def test_run_comparison_by_hand(spark):
    # Made-up predictions of two runs for four sentences; the third run shares one of them.
    rows = [("a", i, "Work", "Work") for i in range(4)] + [("b", i, "Work", "Work" if i in (1, 2) else "Other") for i in range(4)] + [("c", 0, "Work", "Work")]
    got = {(r.run_a, r.run_b, r["class"]): r for r in E.compare_runs(spark.createDataFrame(
        rows, "run_id string, sentence_id long, true_label string, predicted_label string")).collect()}
    assert len(got) == 6
    r = got["a", "b", E.ALL_CLASSES]
    assert (r.n_items, r.accuracy_a, r.accuracy_b, r.difference, round(r.low, 4), round(r.high, 4)) == (4, 1.0, 0.5, 0.5, -0.0658, 1.0658)
    assert got["b", "c", "Work"].difference == -1.0 and got["b", "c", "Work"].low is None


def plain_weighted(votes, rounds):
    """The same model with dictionaries, vote by vote."""
    labels, tasks = sorted({v[2] for v in votes}), sorted({v[0] for v in votes})
    p = {t: {c: sum(v[0] == t and v[2] == c for v in votes) / sum(v[0] == t for v in votes) for c in labels} for t in tasks}
    for _ in range(rounds):
        seen, total = defaultdict(float), defaultdict(float)
        for t, w, given in votes:
            for c in labels:
                seen[w, c, given] += p[t][c]
                total[w, c] += p[t][c]
        rate = lambda w, c, given: (1 + seen[w, c, given]) / (len(labels) + total[w, c])
        new = {t: {c: sum(p[x][c] for x in tasks) / len(tasks) for c in labels} for t in tasks}
        for t, w, given in votes:
            for c in labels:
                new[t][c] *= rate(w, c, given)
        p = {t: {c: x / sum(row.values()) for c, x in row.items()} for t, row in new.items()}
    rates = {(w, c, given): rate(w, c, given) for w in {v[1] for v in votes} for c in labels for given in labels}
    return {t: next((c, row[c]) for c in labels if row[c] >= max(row.values()) - 1e-9) for t, row in p.items()}, rates


def test_learning_curve(spark, sf001, tmp_path):
    rows = studies.learning_curve(spark, sf001, str(tmp_path)).collect()
    by = {(r.train_share, r["class"]): r for r in rows}
    assert len(by) == len(rows) == 4 * 13
    for label in STRESS_LABELS:
        n = by[1.0, label].n_train
        assert [by[s, label].n_train for s in studies.TRAIN_SHARES] == [-int(-n * s // 1) for s in studies.TRAIN_SHARES]
        assert len({by[s, label].support for s in studies.TRAIN_SHARES}) == 1
    whole = by[1.0, "accuracy"]
    assert whole.n_train == sum(by[1.0, x].n_train for x in STRESS_LABELS)
    assert whole.recall > max(by[1.0, x].support for x in STRESS_LABELS) / whole.support
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == 4 * whole.support


def test_source_mixes(spark, sf001, tmp_path):
    rows = studies.source_mix_study(spark, sf001, str(tmp_path)).collect()
    by = {(r.mix, r["class"]): r for r in rows}
    mixes = list(studies.SOURCE_MIXES)
    assert len(by) == len(rows) == 3 * 13
    for name in (*STRESS_LABELS, "accuracy"):
        used = [by[m, name].n_train for m in mixes]
        assert used == sorted(used) and len({by[m, name].support for m in mixes}) == 1
    for m in mixes:
        common = max(STRESS_LABELS, key=lambda x: by[m, x].n_train)
        assert by[m, "accuracy"].recall > by[m, common].support / by[m, "accuracy"].support
    sources = {r.mix: r.sources for r in spark.read.json(str(tmp_path / "settings")).collect()}
    assert sources == {m: list(s) for m, s in studies.SOURCE_MIXES.items()}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_corpus_labels_follow_from_scores(spark, data_root, tmp_path, where):
    d = folder(data_root, where)
    rows = studies.corpus_labelling(spark, d, str(tmp_path)).collect()
    vectors = dict(duck(d).execute("SELECT corpus_id, vector IS NOT NULL FROM search_corpus").fetchall())
    assert len(rows) == duck(d).execute("SELECT count(*) FROM search_corpus").fetchone()[0]
    for r in rows:
        if not vectors[r.corpus_id]:
            assert set(r[2:]) == {None}
            continue
        order = sorted(range(9), key=lambda i: (-r.scores[i], i))
        mean = sum(r.scores) / 9
        sd = (sum((x - mean) ** 2 for x in r.scores) / 8) ** 0.5
        above = sum(x > max(r.scores) - 2 * sd for x in r.scores)
        assert (r.top_label, r.second_label) == tuple(STRESS_LABELS[i] for i in order[:2])
        assert (r.n_above, r.ambiguous) == (above, int(above > 1)) and r.sd == pytest.approx(sd)
    export = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(str(tmp_path / "export"))
    assert export.count() == len(rows) and {"sentence_id", "w_work", "is_covid_conf"} <= set(export.columns)
