import os

from pyspark.sql import functions as F

from feastline.sources.json_out import to_documents, write_documents


def test_documents_are_stored_compressed_and_read_back_alike(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("booking_id"), F.lit(None).cast("string").alias("a_long_field_name"), F.lit("é").alias("x"))
    docs = to_documents(rows, "booking_id")
    path = str(tmp_path / "documents")
    write_documents(docs, path)
    want = sorted(r.json for r in docs.collect())
    assert sorted(r.value for r in spark.read.text(path).collect()) == want
    stored = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert stored < sum(map(len, want)) / 4
