"""Spelling variants, periodic runs and exact top-k search against plain versions, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdlabel.llm import periodic_runs, spelling, top_search


def plain_runs(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        s = 0
        while s + q < n:
            e = s
            while e + q < n and words[e] == words[e + q]:
                e += 1
            length = e - s + q
            smallest = all(any(words[s + i] != words[s + i + d] for i in range(length - d)) for d in range(1, q))
            if length >= max(6, 4 * q) and smallest:
                found.append((s, length, q))
            s = e + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(4, 60))]
        p, s = rng.randint(1, len(words) // 3), rng.randrange(len(words))
        for i in range(s + p, min(len(words), s + rng.randint(1, 40))):
            words[i] = words[i - p]
        assert periodic_runs.find_runs(np.array(words)) == plain_runs(words), words


def test_runs_collapse_to_their_first_period(spark):
    rows = [(1, "a b a b\ta b\na b c", 1), (2, None, 1), (3, " \n", 1), (4, "x " * 40_000, 1), (4, "x " * 40_000, 1), (None, "no  run", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.run_report(periodic_runs.collapse_runs(docs))
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found.collect())
    long = (4, 1, 0, 40_000, 1, 40_000_000)
    assert got == [(0, 0, None, None, None, None), (1, 1, 0, 8, 2, 4000), (2, 0, None, None, None, None), (3, 0, None, None, None, None), long, long]
    texts = {r.doc_id: r.collapsed for r in periodic_runs.collapse_runs(docs).collect()}
    assert texts == {1: "a b c", 2: "", 3: "", 4: "x", None: "no  run"}


def test_runs_of_odd_and_no_rows(odd_docs, no_docs):
    assert periodic_runs.collapse_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.run_report(periodic_runs.collapse_runs(no_docs)).count() == 0


def differ_once(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    letters = "aàbÿz÷"
    words = Counter({"".join(rng.choice(letters) for _ in range(rng.randint(3, 5))): rng.choice([1, 5, 6, 30, 160]) for _ in range(400)})
    words["aab"], words["ab"] = 7, 900
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string"), min_length=2).collect()
    known = {w: n for w, n in words.items() if n >= 5}
    near = {w: [v for v in known if differ_once(v, w)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert any(form.get(v) for v in form.values()), "no chain of forms to follow"
    assert {r.word: tuple(r)[1:] for r in got} == {w: (form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w))) for w in known}


def test_words_of_odd_and_no_rows(odd_docs, no_docs):
    words = [r.word for r in spelling.corpus_words(odd_docs.where("doc_id in (3, 4, 5, 9)")).collect()]
    assert words == ["é", "ü"]
    assert {r.word: r.n for r in spelling.spelling_variants(spelling.corpus_words(odd_docs.where("doc_id < 3")), 5, 3).collect()} == {
        w: 3 for w in ("quick", "brown", "jumps", "while", "sleeps")}
    assert spelling.spelling_variants(spelling.corpus_words(no_docs)).count() == 0


def plain_top(vectors, queries, k):
    rows = []
    for q in queries:
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return rows


@pytest.mark.parametrize("k, parts", [(3, 2), (7, 3), (500, 2)])
def test_top_search_equals_brute_force(spark, monkeypatch, k, parts):
    monkeypatch.setattr(top_search, "BLOCK", 100)
    rng = random.Random(k)
    vectors = {i: [rng.randint(-3, 3) for _ in range(5)] for i in range(300)}
    vectors |= {i: [2, 0, -1, 1, 3] for i in range(300, 400)}  # one vector held by a quarter of the rows
    vectors |= {400: [0] * 5, 401: [2 ** 40] * 5, 402: [1, 2]}
    rows = [(i, v, 0) for i, v in vectors.items()] + [(500, None, 0), (None, [1, 2, 3, 4, 5], 0), (0, vectors[0], 0)]
    found = top_search.top_inner_products(spark.createDataFrame(rows, "id long, vector array<long>, score int"), F.col("id") % 20 == 0, k, parts)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(vectors, range(0, 401, 20), k)


def test_top_search_without_rows(spark):
    assert top_search.top_inner_products(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") >= 0).count() == 0


def test_integer_vectors_leave_out_unusable_ones(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [1.0, None]), (3, [float("nan"), 0.0]), (4, [float("-inf")]), (5, [1e30]), (6, [])]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    got = {r.id: r.x for r in df.select("id", top_search.integer_vectors(df, "v").alias("x")).collect()}
    assert got == {0: [32, -1], 1: None, 2: None, 3: None, 4: None, 5: None, 6: []}
