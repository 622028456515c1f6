"""Phrase merging, shared token budgets and pair encoding against plain versions."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crowdlabel.operators import phrases, sequences
from crowdlabel.plans import text as TX
from tests.test_text_oracle import folder


def merge(tokens, pairs):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in pairs:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


def mined(lists, min_count=5, threshold=10.0):
    single = Counter(t for x in lists for t in x)
    double = Counter(p for x in lists for p in zip(x, x[1:]))
    size = len(single) + len(double)
    return {(a, b) for (a, b), n in double.items() if n >= min_count and (n - min_count) * size / (single[a] * single[b]) > threshold}


def test_phrases_merge_from_left_to_right(spark):
    pairs = [("new", "york"), ("a", "b"), ("b", "c"), ("x", "x")]
    lists = ["new york city new", "a b c", "b c a b", "x x x", "x x x x", "a", "", "c b a", "a b c"]
    docs = spark.createDataFrame([(1, x.split()) for x in lists] + [(1, None)], "id int, tokens array<string>")
    got = phrases.merge_phrases(docs, spark.createDataFrame(pairs, "token_a string, token_b string")).collect()
    assert sorted((r.tokens for r in got), key=str) == sorted([merge(x.split(), set(pairs)) for x in lists] + [None], key=str)
    second = phrases.merge_phrases(docs.limit(1).withColumn("tokens", F.array(*map(F.lit, ["new_york", "city", "new"]))),
                                   spark.createDataFrame([("new_york", "city")], "token_a string, token_b string"))
    assert second.first().tokens == ["new_york_city", "new"]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_phrase_corpus_equals_plain_mining(spark, data_root, where):
    d = folder(data_root, where)
    plain = TX.tokenize_corpus(spark, d).collect()
    learned = [r.t for r in TX.Tables(spark, d).sentences.select(TX.tokens_column(spark, d, True).alias("t")).collect()]
    first = mined(learned)
    second = mined([merge(x, first) for x in learned])
    want = sorted((r.sentence_id, merge(merge(r.tokens, first), second)) for r in plain)
    got = sorted((r.sentence_id, r.tokens) for r in TX.phrase_corpus(spark, d).collect())
    assert first and second and got == want
    assert sorted((i, [w for t in x for w in t.split("_")]) for i, x in got) == sorted((r.sentence_id, r.tokens) for r in plain)


def cut(a, b, room):
    a, b = list(a), list(b)
    while len(a) + len(b) > room:
        (a if len(a) > len(b) else b).pop()
    return a, b


def test_pairs_share_their_room(spark):
    sizes = [(a, b) for a in range(0, 40, 3) for b in range(0, 40)] + [(15, 15), (16, 14), (14, 15), (29, 0), (0, 30)]
    rows = spark.createDataFrame([(list(range(a)), list(range(b))) for a, b in sizes], "a array<int>, b array<int>")
    for room in (28, 29):
        got = rows.select("a", "b", *(c.alias(n) for c, n in zip(sequences.cut_pair(F.col("a"), F.col("b"), room), "xy"))).collect()
        assert all((r.x, r.y) == cut(r.a, r.b, room) for r in got)


TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_pairs_encode_as_defined(spark, data_root, where, tmp_path):
    d = folder(data_root, where)
    best = {}
    for r in TX.Tables(spark, d).retrieval_hits.where("text is not null").collect():
        value = re.fullmatch(r"[-+0-9.eE]+", (r.similarity or "").strip())
        best.setdefault((r.query, r.text), []).extend([float(value[0])] if value else [])
    got = TX.sentence_pair_encoding(spark, d, str(tmp_path / "pairs")).collect()
    assert sorted((r.query, r.text) for r in got) == sorted(best)
    ids = {}
    for r in got:
        a, b = cut(TOKEN.findall(r.query.lower()), TOKEN.findall(r.text.lower()), 29)
        tokens = ["[CLS]", *a, "[SEP]", *b, *(["[SEP]"] if b else [])]
        n = len(tokens)
        assert r.tokens == tokens, (r.query, r.text)
        assert r.target == max(best[r.query, r.text], default=None)
        assert r.input_mask == [1] * n + [0] * (32 - n) and len(r.input_ids) == 32 and not any(r.input_ids[n:])
        assert r.segment_ids == [0] * (len(a) + 2) + [1] * (n - len(a) - 2) + [0] * (32 - n)
        for t, i in zip(tokens, r.input_ids):
            assert i > 0 and ids.setdefault(t, i) == i
    assert len(set(ids.values())) == len(ids)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 200), min_size=1, max_size=30))
def test_terms_are_numbered_by_frequency(spark, counts):
    # Made up: single-letter and accented terms with chosen frequencies.
    terms = {chr(97 + i % 26) + "é" * (i // 26) + "x" * (i % 3): n for i, n in enumerate(counts)}
    rows = spark.createDataFrame(list(terms.items()), "term string, n int").select(F.explode(F.array_repeat("term", F.col("n"))).alias("term"))
    got = {r.term: r.id for r in sequences.number_terms(rows).collect()}
    order = sorted(terms, key=lambda t: (-terms[t], t))
    assert got == {t: i for i, t in enumerate(order, 1)}
