"""Tokens, packing, token planes, quality, language, fingerprints and lines, against plain versions of each rule."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crowdlabel.llm import common, fingerprints, language, lines, packing, quality, token_files
from crowdlabel.llm.token_ids import encoder, vocabulary_path

WORDS = "time river stone paper light green walk house seven cloud under silver night bread glass".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def plain_ids(text):
    return encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("text", ["", " ", "Don't I'LL 's. it's'", "İstanbul ΑΣ ΑΣ. x́a", "a\x1cb \0 a\0b", "<|endoftext|>s.", "ß ẞ ﬁ Ａ １3 a.b,c ...,, ''s \r\n\t x", "H̱ ẖ"])
def test_encoder_equals_library(text):
    assert list(encoder(vocabulary_path()).encode(text)) == plain_ids(text)


def test_packing_places_each_id_once(odd_docs, no_docs):
    rows = packing.pack(odd_docs, length=64, window_tokens=500).collect()
    assert packing.pack(no_docs).count() == 0
    texts = Counter((r.doc_id, r.text) for r in odd_docs.collect())
    ids = {(k, len(plain_ids(t))): plain_ids(t) for k, t in texts}
    covered, sequences = Counter(), {}
    for r in rows:
        piece = np.array(ids[r.doc_id, r.doc_tokens][r.start:r.start + r.length], np.uint32)
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.sequence_length))
    want = Counter()
    for (k, t), n in texts.items():
        want[k] += n * len(plain_ids(t))
    assert covered == want
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == list(np.cumsum([0, *(p[1] for p in pieces)])[:-1])
        assert sum(p[1] for p in pieces) == pieces[0][2] and (pieces[0][2] == 64 or pieces[0][2] & (pieces[0][2] - 1) == 0)


def test_packing_balances_cost():
    r = random.Random(3)
    sizes = [r.choice([40, 90, 300, 900]) for _ in range(400)]
    pieces = packing.assign(sizes, 1024)
    cost = Counter()
    for _, _, n, s, _ in pieces:
        cost[s] += n + n * n / 2048
    full = [c for s, c in cost.items() if s < sum(sizes) // 1024]
    assert max(full) < 1.6 * min(full)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (0, 1, 15, 16, 17, 100):
        ids = np.random.default_rng(n).integers(0, 2 ** 32, n).astype(np.uint32)
        planes, ends = token_files.to_planes(ids, 16, bits)
        assert (token_files.from_planes(planes, ends, n, 16, bits) == ids).all()
        assert (token_files.from_planes(planes, ends, n, 16, bits, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_token_files_read_back(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        path = str(tmp_path / name)
        token_files.write_token_ids(docs, path, segment=50)
        found = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_token_ids(spark, path).collect())
        want, start = [], 0
        for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")):
            ids = np.array(plain_ids(r.text), np.uint32)
            want.append((start, r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert found == want


def test_quality_grades_held_out_texts(spark, odd_docs, no_docs):
    r = random.Random(1)
    # Made up: low grades repeat a word, middle grades hold one of two marked words, high grades are plain.
    make = [lambda k: " ".join([r.choice(WORDS)] * 30), lambda k: prose(k, 25) + r.choice([" zorp", " blik"]) + prose(-k, 25), lambda k: prose(k, 50)]
    rows = [(k, make[k % 3](k), k % 3) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(docs.drop("grade"), docs.where("doc_id < 600").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    found = {x.doc_id: x for x in quality.grade(docs.where("doc_id >= 600"), model).collect()}
    assert np.mean([round(x.expected_grade) == x.grade for x in found.values()]) > 0.9
    odd = quality.grade(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(x.tail_probability == 0 and not x.kept for x in odd if not (x.text or "").split())
    none = quality.train(no_docs, docs.select("doc_id", "grade"))
    assert none is None and all(x.kept for x in quality.grade(odd_docs, none).collect()) and quality.grade(no_docs, model).count() == 0


def test_quality_finds_few_rare_marked_words():
    r = random.Random(4)
    # Made up: middle grades hold 2 to 40 of thirty marked words, and a smaller group of texts has its own thirty.
    def text(k, grade):
        words = [r.choice(WORDS)] * 60 if grade == 0 else prose(k, 60).split()
        if grade == 1:
            words += [f"{'zorp' if k % 4 else 'blik'}{r.randrange(30)}" for _ in range(2 + min(38, int(r.expovariate(0.15))))]
        return " ".join(words)
    grades = np.array([r.choices([0, 1, 2], [3, 2, 15])[0] for _ in range(6000)])
    texts = pa.array([text(k, g) for k, g in enumerate(grades)])
    kept = quality.fit(texts[:4000], grades[:4000]).tails(texts[4000:])[:, -1] >= quality.TAIL
    rare, held_out = np.arange(4000, 6000) % 4 == 0, grades[4000:]
    assert kept[rare & (held_out == 1)].mean() < 0.25 and kept[held_out == 2].mean() > 0.98


def test_language_by_code_length(spark, odd_docs, no_docs):
    r = random.Random(2)
    text = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(20))
    rows = [(k, text(("abcde", "cdefg", "äöüab")[k % 3]), "xyz"[k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 300"))
    found = language.predict(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([x.lang == x.lang_pred for x in found]) > 0.97 and all(0 <= x.score <= 1 for x in found)
    odd = {x.doc_id: x.lang_pred for x in language.predict(odd_docs, model).collect()}
    assert odd[3] == odd[4] == odd[5] == "und" and odd[7] in "xyz"
    assert language.train(no_docs) is None and language.predict(no_docs, model).count() == 0
    assert {x.lang_pred for x in language.predict(odd_docs, None).collect()} == {"und"}
    # Every context's code lengths are those of a probability distribution over 256 bytes.
    size = model.nodes.shape[0]
    share = np.exp2(-model.bits.astype(float)).reshape(len(model.languages), -1, size)
    share[:, :, 0] *= 256 - (size - 1)
    assert np.allclose(share.sum(axis=2), 1, atol=1e-4)


def test_fingerprints_recover_differences():
    texts = [prose(k // 2, 20 + k) for k in range(60)] + ["", None]
    texts += [prose(7, 3000), prose(7, 3000) + " " + prose(8, 40), prose(9, 500), texts[40]]
    sets = fingerprints.passage_digests(pa.array(texts))
    prints = fingerprints.from_text(fingerprints.as_text(fingerprints.fingerprints(sets)))
    for step in (1, 2, 5):
        a, b = prints[:-step], prints[step:]
        for x, y, (only_x, only_y), near in zip(sets, sets[step:], fingerprints.differing(a, b), fingerprints.likeness(a, b)):
            x, y = set(x), set(y)
            assert set(only_x) == x - y and set(only_y) == y - x
            assert near == (len(x & y) / len(x | y) if x | y else 1.0)
    assert fingerprints.likeness(prints[:1], prints[:1]) == [1.0]


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    assert fingerprints.with_next(no_docs).count() == 0
    compared = fingerprints.compare_edits(fingerprints.with_next(odd_docs))
    rows = compared.withColumn("stored", fingerprints.stored_likeness("fingerprint", "edited_fingerprint")).collect()
    assert all(r.stored == r.near_edited for r in rows)
    order = sorted(((r.doc_id is None, -(r.doc_id or 0), r.text or "") for r in odd_docs.collect()))
    texts = [t for _, _, t in order]
    want = Counter()
    for (none, k, t), after in zip(order, [*texts[1:], None]):
        if after is not None:  # the last row has no id, so what follows it isn't fixed
            edited = t[:len(t) - len(t) // 3] + after[:len(t) // 3]
            want[None if none else -k, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert not want - Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) and len(rows) == len(texts)


def test_alignment_pairs_all_common_lines():
    r = random.Random(0)
    for _ in range(3000):
        a, b = ([r.randrange(6) for _ in range(r.randrange(9))] for _ in range(2))
        found = lines.align(a, b)
        assert all(a[i] == b[j] for i, j in found.items()) and len(set(found.values())) == len(found)
        assert sum(1 for i in found if a[i]) == sum((Counter(filter(None, a)) & Counter(filter(None, b))).values())


def test_repeated_passages_go_from_later_documents(spark, odd_docs, no_docs):
    shared, other = prose("s", 60).replace("river", "river\n"), prose("o", 12)
    rows = [(1, f"{prose('a', 30)}\n{shared}"), (2, f"{shared}\n{prose('b', 30)}"), (3, prose("c", 30)), (4, f"short line\n{other}"), (5, f"{other}\nshort line"), (6, f"short line\n{prose('d', 9)}")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = dict(rows)
    assert found == before | {2: prose("b", 30), 5: "short line"}
    odd = [(r.doc_id, r.text) for r in lines.drop_repeated_lines(odd_docs).collect()]
    assert lines.drop_repeated_lines(no_docs).count() == 0
    want = [(r.doc_id, "" if r.doc_id == 2 else r.text) for r in odd_docs.collect()]
    assert Counter(odd) == Counter(want)


def test_passages_of_lines_known_from_elsewhere_go(spark):
    # Made up: every line of the passage in 5 and 6 occurs earlier in another document.
    a, b, c = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(1, a), (2, b), (3, c), (4, f"{c}\n{b}\n{a}"), (5, f"x\n{a}\n\n{b}\n{c}\ny"), (6, f"p\nq\n{a}\n\n{b}\n{c}"), (7, f"{a}\n{b}")]
    found = {r.doc_id: r.removed for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [], 5: [], 6: [2, 3, 4, 5], 7: []}


def test_word_hashes_are_those_of_words():
    texts = ["A b\tc", "a  B", None, "", "c d é"]
    hashes, at = common.word_hashes(pa.array(texts))
    words = ["a", "b", "c", "a", "b", "c d", "é"]
    assert list(at) == [0, 3, 5, 5, 5, 7] and len({*zip(words, hashes)}) == len(set(words)) == len(set(hashes))
