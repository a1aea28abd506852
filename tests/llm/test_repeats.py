import random

from feastline.llm import repeats


def expected(rows, window=20):
    """Windows in order of (id, start); each word covered by a window seen before goes."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            w = tuple(words[i : i + window])
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_equal_to_a_plain_search(spark):
    rng = random.Random(1)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (19, 20, 21, 33, 50, 80, 200)]
    rows = []
    for i in range(120):
        text = fresh(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 3 + 1)
            text += p[cut:] + fresh(rng.randrange(30))
        rows.append((i * 3 % 121 + 1, " ".join(text)))
    rows += [(500, rows[5][1]), (501, "again and " * 4000), (502, None), (503, ""), (504, "x " * 19), (505, "x " * 25)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(4, text), (4, text), (None, "a " + text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(-1, 0), (4, 40), (4, 40), (9, 40)]


def test_whole_table(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeats.texts_without_repeats(spark, sf_small).collect()}
    want = expected([(d, t and " ".join(w.decode() for w in t.encode().split())) for d, t in rows])
    assert got == {d: w[:2] for d, w in want.items()}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
