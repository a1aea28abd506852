"""Prepare a document table for language-model training, one stage after another.

Documents that read as toxic go, one of each group of near copies stays,
documents with benchmark passages go, secrets are masked, and what is left is
encoded as token ids. Each stage is written as Parquet, and the next one starts
from what was written.

Null and empty texts are one group of copies, so one of them stays. Extra columns,
whatever their names, stay up to the last stage. Empty tables give an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feastline.llm import contamination, near_duplicates, pieces, secrets, toxicity
from feastline.llm.common import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    scored = toxicity.score_texts(docs, toxicity.learn_from(spark, sf_dir), prefix="_toxicity_")
    return scored.where(F.col("_toxicity_score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.mask_column(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
