"""Nested results as JSON documents, keeping null fields and empty arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def to_documents(df: DataFrame, key: str) -> DataFrame:
    """(key, json): one JSON object per row with every field, nulls written as null."""
    fields = [c for c in df.columns]
    return df.select(F.col(key), F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per line; the text is written as it was made, in gzip files.

    Field names repeat in every document, so the files take a fraction of the text's size.
    """
    docs.select("json").write.mode("errorifexists").text(path, compression="gzip")
