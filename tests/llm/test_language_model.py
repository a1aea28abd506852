import math
from collections import Counter

import numpy as np

from feastline.llm import language_model as lm


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()


def test_counts_and_held_out_gain(spark, sf_mid):
    docs = {r.doc_id: lower(r.text).split() + [b"\n"] for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    got = lm.text_scores(spark, sf_mid).collect()
    assert len(got) == len(docs)
    counts = Counter(w for r in got if not r.held_out for w in docs[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    for r in got:
        words = docs[r.doc_id]
        assert r.train_tokens == n and r.n_tokens == len(words) and r.n_known == sum(w in counts for w in words)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.1


def test_probabilities_sum_to_one_over_classes():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(lm.OFFSETS[-1], lm.CLASSES)).astype(np.float32)
    hashes, endings = lm.tokens_of("Some words, and more words\tof a text")
    rows = lm.context_rows(hashes, np.zeros(len(hashes), np.int16))
    assert len(hashes) == 9 and endings[0] == ord("m") * 256 + ord("e")
    assert np.allclose(np.exp(lm.class_log_probabilities(weights, rows)).sum(axis=1), 1, atol=1e-5)


def test_classes_come_from_all_texts(spark):
    # Whichever text has the lower hash, its copies alone would fill a sample by hash.
    texts = ["walking talking", "houses trees"]
    classes = lm.word_classes(spark.createDataFrame([(t,) for t in texts * 1100], "text string"))
    endings = np.concatenate([lm.tokens_of(t)[1][:-1] for t in texts])
    assert (classes[endings] < lm.CLASSES - 2).all()


def test_pairs_of_endings_stay_within_a_text(spark):
    texts = spark.createDataFrame([("xa xb xa",), ("xb",), ("",)], "text string").coalesce(1)
    top = lm.endings_of(b"xa xb")
    assert lm.ending_pairs(texts, top).tolist() == [[1, 1], [1, 0]]


def test_rare_words_are_joined(spark, monkeypatch):
    texts = ["a b c d", "a b c", "a b", "a", "", "x y z"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r for r in lm.score_texts(docs, lm.train(docs)).collect()}
    monkeypatch.setattr(lm, "COMMON_WORDS", 3)
    some = {r.doc_id: r for r in lm.score_texts(docs, lm.train(docs)).collect()}
    assert all(math.isclose(whole[i].score, some[i].score) and whole[i].n_known == some[i].n_known for i in whole)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "new words", 0), (3, "w " * 70_000, 0)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, text string")
    got = lm.score_texts(docs, lm.train(none)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 70_001] and all(r.n_known == 0 and np.isfinite(r.score) for r in got)
    assert lm.score_texts(none, lm.train(docs.where("text is not null"))).count() == 0
