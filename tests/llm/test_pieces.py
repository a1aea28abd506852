import os

import pytest
import sentencepiece

from feastline.llm import pieces

TEXTS = [
    None, "", " ", "  ", "a", "  a b ", "\n", "\n\n a", "a\n", "a \n b", "\t\tx", "▁x ▁", "naïve 漢字 😀 \x00 é",
    "<s> </s> <unk>", "    def f(x):\n        return 1\n", "a   ", "\r\n \r\n", "é" * 5000, "abcdefghij" * 3000, "x " * 20000,
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equal_to_the_library(spark, model, sf_small):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, "again", 1), (None, "no id", 1), (3, "again", 1)]
    rows += [(r.doc_id + 1000, r.text, 1) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.encode_texts(docs, model).collect()
    assert len(got) == len(rows) and all(r.agrees for r in got)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = [(i, lib.encode(t or ""), lib.decode(lib.encode(t or ""))) for i, t, _ in rows]
    assert sorted([(r.doc_id, r.ids, r.decoded) for r in got], key=key) == sorted(want, key=key)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_texts(docs, model).count() == 0
