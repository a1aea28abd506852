import random
from collections import Counter, defaultdict

import numpy as np

from feastline.llm import near_duplicates as nd


def shingles(text):
    w = (text or "").split()
    return [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))]


def jaccard(a, b):
    x, y = set(shingles(a)), set(shingles(b))
    return len(x & y) / len(x | y)


def edited(words, edits, rng):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.random()}"
    return " ".join(out)


def made_up_documents():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(120, 400))] for _ in range(30)]
    texts = [" ".join(b) for b in base]
    for b in base[:12]:
        texts += [edited(b, 1, rng) for _ in range(4)] + [" ".join(b)]
    for b in base[12:20]:
        texts.append(" ".join(b[len(b) // 2 :] + b[: len(b) // 2][: len(b) // 3]))
    return texts


def test_groups_equal_components_of_all_similar_pairs(spark):
    texts = made_up_documents()
    # The last eight hold the same runs of words as others, but in another order.
    moved = len(texts) - 8
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sketch string")
    got = {r.doc_id: r.group_id for r in nd.group_documents(docs).collect()}
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(moved):
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert got == {i: root(i) for i in range(len(texts))}


def test_copies_within_a_family_on_one_template(spark):
    # Any two texts share the template, which alone is not enough; copies share a little more.
    rng = random.Random(6)
    new = lambda n: [f"w{rng.random()}" for _ in range(n)]
    template = new(440)
    texts = []
    for _ in range(400):
        common = new(16)
        texts += [" ".join(template + common + new(44)) for _ in range(2)]
    assert jaccard(texts[0], texts[1]) >= 0.8 > jaccard(texts[0], texts[2])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in nd.group_documents(docs).collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, " \n"), (1, "a b"), (2, "a  b"), (4, "a b c"), (None, "a b c"), (7, "x " * 30_000), (7, "x " * 30_000), (8, "own words of no other text")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, group_id int")
    got = defaultdict(set)
    result = nd.group_documents(docs).collect()
    assert len(result) == len(rows)
    for r in result:
        got[r.group_id].add(r.doc_id)
    assert got == {3: {3, 5, 9}, 1: {1, 2}, 4: {4, None}, 7: {7}, 8: {8}}
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7, 8]


def test_moved_passages_lower_the_similarity():
    words = [f"w{i}" for i in range(1000)]
    a, b = nd.labelled_runs(" ".join(words)), nd.labelled_runs(" ".join(words[500:] + words[:500]))
    assert nd.similarity(a, a) == 1.0 and nd.similarity(a, b) < 0.5
    assert len(np.unique(nd.labelled_runs("a b c d e " * 50))) == 246


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.group_documents(docs).count() == 0 and nd.keep_one_of_each(docs).count() == 0


def test_links_are_joined_alike_however_many_a_task_holds(spark, monkeypatch):
    rng = random.Random(8)
    pairs = [(n, n + 1) for n in range(100, 140)] + [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(250)]
    links = spark.createDataFrame([*pairs, *pairs[:9], (5, 5)], "a long, b long")
    once = sorted(map(tuple, nd.connected(links).collect()))
    monkeypatch.setattr(nd, "LINKS_AT_ONCE", 7)
    assert once == sorted(map(tuple, nd.connected(links.repartition(9)).collect()))
    root = dict(once)
    assert all(root[a] == root[b] <= min(a, b) for a, b in pairs if a != b) and root[140] == 100 and 5 not in root


def test_each_member_of_a_bucket_meets_one_leader(spark):
    # All 300 texts share bucket 1, and text 7 meets most others elsewhere.
    rows = [(n, 1, 900 if n == 7 else 300) for n in range(300)] + [(7, 2, 900), (8, 2, 300)]
    led = nd.led_by_one(spark.createDataFrame(rows, "node long, value long, meets long")).collect()
    assert len(led) == 300 and {r.leader for r in led} == {7} and 7 not in {r.node for r in led}


def test_marks_never_differ_more_than_the_runs():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        b = np.concatenate([a[size // 5 :], rng.integers(0, 1 << 32, size // 7, dtype=np.uint32)])
        differing = sum(int(x).bit_count() for x in (nd.marks(a) ^ nd.marks(b)).view(np.uint64))
        assert len(nd.marks(a)) == nd.MARKS // 64 and differing <= size // 5 + size // 7


def test_runs_are_stored_for_wanted_texts_alone(spark, monkeypatch):
    # With so few bits, many texts look wanted that are not.
    monkeypatch.setattr(nd, "KEY_BITS", 64)
    texts = [" ".join(f"w{i * j}" for j in range(9 + i)) for i in range(200)]
    rows = spark.createDataFrame([(i, t, t.encode()) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, text_key binary")
    wanted = rows.where("doc_id in (3, 50, 64)").selectExpr("text_key", "doc_id as node")
    got = {r.node: r for r in nd.runs_of(rows, wanted).collect()}
    assert sorted(got) == [3, 50, 64]
    for node, r in got.items():
        assert r.size == len(texts[node].split()) - 4 and len(r.runs) == 4 * r.size
        assert r.marks == nd.marks(np.frombuffer(r.runs, np.uint32)).tolist()


def test_sketches_do_not_hold_the_runs(spark):
    rows = spark.createDataFrame([(1, "a b " * 5000, b"key")], "doc_id long, text string, text_key binary")
    assert nd.sketched(rows).columns == ["doc_id", "text_key", "sketch", "node"]


def test_documents_that_stay_are_not_moved(spark):
    docs = spark.createDataFrame([(i, f"own words of text {i}") for i in range(50)], "doc_id long, text string")
    kept = nd.keep_one_of_each(docs)
    above, _, below = kept._jdf.queryExecution().executedPlan().toString().partition("LeftAnti")
    assert below and "Exchange hashpartitioning" not in above
    assert kept.count() == 50


def test_one_row_stays_of_each_group_when_the_bits_tell_little(spark, monkeypatch):
    # With so few bits, nearly every row is in doubt.
    monkeypatch.setattr(nd, "KEY_BITS", 64)
    rows = [(i, f"own words of text {i % 150}", i) for i in range(200)] + [(3, "own words of text 3", -1), (None, "no id", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word long")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(150), None])
