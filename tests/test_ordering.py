"""The skew-safe rank and running sum agree with plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feastline.operators.ordering import dense_keys, ordered_scan


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of the rows; keys repeat on purpose.
        g = 1 if rnd.random() < 0.34 else rnd.randint(2, 60)
        rows.append((i, g, rnd.randint(0, 50), rnd.randint(-5, 100)))
    return rows


def test_grouped_rank_and_running_sum_match_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g long, t int, amount int")
    got = ordered_scan(
        df, [F.col("t").desc(), F.col("id").desc()], group=["g"], sums={"run": F.col("amount")}, partitions=7
    )
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("id").desc())
    want = df.select(
        "*",
        F.row_number().over(w).alias("position"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
    )
    cols = ["id", "g", "t", "amount", "position", "run"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_global_rank_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g long, t int, amount int")
    got = ordered_scan(df, [F.col("t"), F.col("id")], partitions=5)
    want = df.select("*", F.row_number().over(Window.orderBy("t", "id")).alias("position"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_dense_keys_are_dense_and_start_above(spark):
    df = spark.createDataFrame([(s,) for s in [40, 3, 17, 99, 5]], "seq long")
    out = dense_keys(df, [F.col("seq")], 1000, "k", partitions=3).orderBy("seq").collect()
    assert [r.k for r in out] == [1001, 1002, 1003, 1004, 1005]
    assert [r.seq for r in out] == [3, 5, 17, 40, 99]


def test_dense_keys_across_many_buckets_match_row_number(spark):
    rnd = random.Random(3)
    seqs = rnd.sample(range(1, 200000), 2000)
    rows = [(s, p) for s in seqs for p in range(1, rnd.randint(1, 3) + 1)]
    df = spark.createDataFrame(rows, "seq long, pos int")
    got = dense_keys(df, [F.col("seq"), F.col("pos")], 7, "k", bucket_width=64)
    want = df.select("*", (F.row_number().over(Window.orderBy("seq", "pos")) + 7).cast("bigint").alias("k"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, g long")
    assert ordered_scan(df, [F.col("id")], group=["g"]).count() == 0


def test_no_task_gathers_several_partitions(spark):
    got = ordered_scan(spark.range(8000), [F.col("id")], partitions=16)
    sizes = [r["count"] for r in got.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 2 * 8000 / 16
