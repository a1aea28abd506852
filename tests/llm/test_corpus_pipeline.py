import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, found string, scored string"


def write_tables(spark, folder, docs):
    """Documents with columns that clash with names the stages use, a benchmark item and labels."""
    rows = [(i, t, "en", None, None if t is None else len(t), "k", "f", None) for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    item = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 0, int(t is not None and "scoundrel" in t)) for i, t in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return item


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("bak", "lor", "min", "sta", "ver") for b in ("en", "ig", "om", "ust", "ard", "el", "ira")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, prose(60)) for i in range(60)]
    docs += [(i, f"{prose(10)} you scoundrel {prose(5)} scoundrel") for i in range(100, 115)]
    leak = " ".join(f"question{i}" for i in range(30))
    # The password is made up for this test.
    docs += [(200, docs[5][1]), (201, f"{prose(30)} {leak} {prose(30)}"), (202, f"{prose(40)} password=hunter2hunter2"), (203, None), (204, "")]
    assert write_tables(spark, tmp_path, docs) == leak
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) | {202} <= set(got)
    assert not set(got) & ({200, 201} | set(range(100, 115)))
    assert got[7].decoded == docs[7][1]
    assert got[202].decoded == dict(docs)[202].replace("password=hunter2hunter2", "[assign]")
    # A null text and an empty one are copies of each other; few labels are toxic, so no words means not toxic.
    assert got[203].decoded == "" and 204 not in got


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
