import numpy as np

from feastline.llm import toxicity as tx


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(0)
    terms = [np.sort(rng.choice(40, rng.integers(0, 6), replace=False)).astype(np.uint64) for _ in range(900)]
    times = [rng.integers(1, 4, len(t)) for t in terms]
    examples = tx.Examples(np.arange(900), rng.integers(0, 2, 900), terms, times)
    dense = np.zeros((900, 40))
    for place, n in enumerate(examples.ids):
        t = np.searchsorted(examples.hashes, terms[n])
        dense[place, t] = examples.vector(t, times[n])
    for query in range(200):
        if len(terms[query]):
            t = np.searchsorted(examples.hashes, terms[query])
            w = examples.vector(t, times[query])
            places, cosines = examples.nearest(t, w)
            assert np.allclose(cosines, np.sort(dense[:, t] @ w)[::-1][: len(cosines)])
            assert np.allclose(dense[places][:, t] @ w, cosines) and len(cosines) == tx.NEIGHBOURS


def test_accuracy_on_held_out_documents(spark, sf_mid):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    got = [r for r in tx.toxicity_scores(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in got if labels[r.doc_id]]
    clean = [r.predicted for r in got if not labels[r.doc_id]]
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.03


def test_scores_are_the_observed_shares_of_toxic_texts(spark, sf_large):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_large}/labels.parquet").collect()}
    rows = [r for r in tx.toxicity_scores(spark, sf_large).collect() if r.held_out and r.doc_id in labels]
    scores, toxic = np.array([r.score for r in rows]), np.array([labels[r.doc_id] for r in rows])
    assert toxic[scores >= 0.3].mean() > 0.8 and (scores[toxic == 1] >= 0.3).mean() > 0.8
    for low, high in ((0, 0.1), (0.1, 0.8), (0.8, 1.01)):
        inside = (scores >= low) & (scores < high)
        error = 3 * np.sqrt(0.25 / inside.sum())
        assert abs(scores[inside].mean() - toxic[inside].mean()) < error


def test_texts_without_toxic_terms_have_evidence(spark):
    texts = ["you fool and scoundrel", "such a fool here"] * 5 + ["kind words of a friend", "more kind things"] * 20
    docs = spark.createDataFrame([(i, f"{t} {i}") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(len(texts))], "doc_id long, toxic int")
    new = spark.createDataFrame([(1, "a friend with kind words")], "doc_id long, text string")
    (got,) = tx.score_texts(new, tx.learn(docs, labels)).collect()
    assert got.score < 0.1 and len(got.evidence) == 3 and not any(e.toxic for e in got.evidence)


def test_odd_rows(spark):
    texts = ["you fool and scoundrel", "a fool again", "such a fool here", "fool of a man"] * 3 + ["kind words", "more kind things", None, ""] * 10
    docs = spark.createDataFrame([(i, f"{t} {i}" if t else t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(52)] + [(None, 1), (3, None), (999, 1)], "doc_id long, toxic int")
    scored = tx.score_texts(docs, tx.learn(docs, labels), prefix="new_")
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(texts) and scored.columns == ["doc_id", "text", "score", "new_score", "new_evidence"]
    assert all(0 <= r.new_score <= 1 for r in got.values())
    assert min(got[i].new_score for i in range(12)) > 0.5 > max(got[i].new_score for i in range(12, 52))
    assert got[0].new_evidence[0].toxic == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tx.score_texts(docs, tx.learn(docs, labels)).count() == 0
