"""Operators that return documents keep columns whose names they use themselves."""

from feastline.llm import contamination, near_duplicates, secrets, toxicity

NAMES = ["kept", "_kept", "found", "scored", "row", "ranks", "key", "doc", "id"]


def test_columns_stay_as_they_are(spark):
    # Made-up texts.
    texts = ["a kind word for all who read this text", None, "what a fool you are, said the fool", "a kind word for all who read this text"]
    rows = [(i, t, *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES))
    labels = spark.createDataFrame([(i, int(i == 2)) for i in range(4)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "what a fool you are, said the fool")], "item_id long, text string")
    want = {r[0]: r[2:] for r in rows}
    for out, left in (
        (near_duplicates.keep_one_of_each(docs), {0, 1, 2}),
        (contamination.drop_contaminated(docs, items), {0, 1, 3}),
        (secrets.mask_column(docs), {0, 1, 2, 3}),
        (toxicity.score_texts(docs, toxicity.learn(docs, labels), prefix="new_"), {0, 1, 2, 3}),
    ):
        got = {r.doc_id: tuple(r[n] for n in NAMES) for r in out.collect()}
        assert got == {i: want[i] for i in left}
