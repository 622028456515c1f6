"""Mixing, chat formatting, near duplicates and neighbour search, against plain versions of each rule."""

import json
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlabel.llm import chat, mixing, near_duplicates, neighbours


def test_mixing_meets_targets(spark, odd_docs, no_docs):
    r = random.Random(5)
    rows = [(k, " ".join("w" * r.randrange(1, 3) for _ in range(int(r.paretovariate(1.1) * 9) % 900)), r.choice(["hot", "hot", "b", "c", None])) for k in range(1500)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {x.doc_id: x.size for x in found} == {k: len(t.split()) for k, t, _ in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for x in found:
        assert 0 <= x.copies <= 2
        size[x.source] += x.size
        taken[x.source] += x.size * x.copies
        target[x.source] = x.target
    weights, left, want = dict(zip(["b", "c", "hot", None], [5, 2, 1, 5])), 1.5 * sum(size.values()), {}
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * size[s]]:
        for s in over:
            want[s] = 2 * size[s]
            del weights[s]
        left = 1.5 * sum(size.values()) - sum(want.values())
    want |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    for s in size:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) < 0.01 * want[s]
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count() and mixing.mix_sources(no_docs).count() == 0


# Made-up turns of control strings, their parts and escapes.
PARTS = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "/s>", "|im_end|>", "x", "\n", "<SYS>>", "|"])).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb", "\\n"]), PARTS), max_size=4))
def test_chat_template_reads_back(conversation):
    text, spans = chat.render(conversation)
    assert chat.parse(text) == conversation and text.count(chat.END) == len(conversation) and "</s>" not in text
    assert [chat.unescape(text[s["start"]:s["end"]]) for s in spans] == [t for r, t in conversation if r == "assistant"]


def test_layouts_give_the_same_turns(spark):
    # Made-up records of one conversation in several layouts, and some that can't be read.
    records = [{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
               {"prompt": "q", "completion": "a"}, {"instruction": "q", "output": "a"}]
    odd = [None, "", "no json", "[1]", json.dumps({"what": 1}), json.dumps({"messages": []})]
    rows = [(k, json.dumps(r)) for k, r in enumerate(records)] + [(k + 10, r) for k, r in enumerate(odd)]
    found = {r.conv_id: r.formatted for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert {tuple(chat.parse(found[k])) for k in range(4)} == {(("user", "q"), ("assistant", "a"))}
    assert all(found[k + 10] is None for k in range(len(odd)))
    both = chat.format_chats(spark.createDataFrame([(1, json.dumps({"instruction": "q", "input": "i", "output": None}))], "conv_id long, record string")).head()
    assert chat.parse(both.formatted) == [("user", "q\ni"), ("assistant", "")]


def test_groups_equal_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # so that buckets and clusters are cut into parts
    r = random.Random(4)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(300)]
    texts = []
    for k in range(150):  # copies with ever more edits of one text, and chains of edits
        words = list(base if k % 3 else texts[-1].split() if texts else base)
        for _ in range(r.randrange(9)):
            words[r.randrange(300)] = f"e{r.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(296)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(group)) and len(set(group)) > 3
    odd = {x.doc_id: (x.component_id, x.kept) for x in near_duplicates.near_duplicates(odd_docs).collect()}
    assert odd == {1: (1, True), 2: (1, False), None: (None, True), 7: (7, True), 8: (7, False)} | {k: (k, True) for k in (3, 4, 5, 6, 9)}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 16))
    x[100:400] = x[100]  # one common vector
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, []), (None, x[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", rounds=1).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near, hit = defaultdict(list), 0
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near[r.query_id].append(r.vec_id)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9
    assert set(near) == set(range(0, 2000, 50)) and near[200] == [100, 101, 102, 103, 104]
    for q, ids in near.items():
        s = np.round(unit @ unit[q], 12)
        s[q] = -2
        hit += len(set(ids) & set(np.lexsort((np.arange(2000), -s))[:5]))
    assert hit / len(near) / 5 >= 0.9
    empty = spark.createDataFrame([(0, None)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(empty, "vec_id % 50 = 0").count() == 0
