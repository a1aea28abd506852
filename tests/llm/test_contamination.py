import random
from itertools import combinations

from feastline.llm import contamination as ct

RNG = random.Random(5)


def words(n):
    return [f"w{RNG.randrange(3000)}" for _ in range(n)]


def test_passages_with_replaced_words(spark):
    items = [words(n) for n in (16, 24, 60, 12, 5)]
    replaced = items[2][:]
    for i in (3, 11, 19, 27, 40, 52):
        replaced[i] = "other"
    texts = {
        1: words(50) + items[0] + words(50),
        2: words(9) + replaced,
        3: [w.upper() + "," for w in items[1]] + words(5),
        4: words(300),
        5: words(40) + items[2][:12] + words(40),  # too short a part of a longer item
        6: items[2][30:] + words(20),
        7: items[0] + items[1] + items[3],
        8: items[4] + words(30),
    }
    rows = [(i, " ".join(t), 1) for i, t in texts.items()] + [(9, None, 1), (10, "", 1), (1, " ".join(texts[1]), 1), (None, " ".join(texts[1]), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(0, " ".join(items[0])), (77, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in ct.find_passages(docs, bench).collect()}
    assert set(got) == {(1, 0), (None, 0), (2, 2), (3, 1), (6, 2), (7, 0), (7, 1), (7, 3), (8, 4)}
    assert got[1, 0].place == 50 and got[6, 2].place == -30 and got[1, 0].equal == 1.0
    kept = ct.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 9, 10]


def test_some_mask_fits_wherever_tokens_were_replaced():
    for length in range(1, ct.STRETCH + 1):
        masks = ct.SEEDS[max(n for n in ct.SEEDS if n <= length)]
        placed = [{p + i for i, c in enumerate(m) if c == "1"} for m in masks for p in range(length - len(m) + 1)]
        most = max(n for n in range(length) if (length - n) / length >= ct.LEAST_EQUAL)
        assert all(any(marked.isdisjoint(replaced) for marked in placed) for replaced in combinations(range(length), most)), length


def test_every_fifth_word_replaced_and_short_items(spark):
    items = [words(n) for n in (60, 1, 2, 3, 4, 7)]
    texts = [[w if i % 5 else "other" for i, w in enumerate(items[0])], *items[1:5], [*items[5][:3], "other", *items[5][4:]]]
    docs = spark.createDataFrame([(i, f"({' '.join(words(9) + t + words(9))}.)") for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, f"{' '.join(t)}?") for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.place for r in ct.find_passages(docs, bench).collect()}
    assert all(got[i, i] == 9 for i in range(len(items)))


def test_whole_table_equals_a_plain_search(spark, sf_mid):
    import re

    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    items = {r.item_id: " ".join(split(r.text)) for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()}
    docs = {r.doc_id: f" {' '.join(split(r.text))} " for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    exact = {(d, i) for d, t in docs.items() for i, item in items.items() if f" {item} " in t}
    got = {(r.doc_id, r.item_id) for r in ct.leaked_passages(spark, sf_mid).collect()}
    assert exact and exact <= got and len(got) <= 1.2 * len(exact)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert ct.find_passages(docs, bench).count() == 0 and ct.find_passages(bench.withColumnRenamed("item_id", "doc_id"), none).count() == 0
