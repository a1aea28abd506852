"""Text and batch helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feastline.session import run_dir


# Pairs that come to the driver as one row.
SLICE = 1 << 12


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write a frame below the shared folder and read it back.

    Later steps then start from stored rows, which every executor can reread,
    instead of recomputing what produced them.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold_of(id_column: str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of an id written as text (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def split_words(text: str | None) -> list[bytes]:
    """Words in UTF-8: runs of anything but space, tab, line feed, vertical tab, form feed, carriage return."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, equal on every worker of a session.

    Spark starts all its Python workers with the same PYTHONHASHSEED, so the
    built-in hash of bytes agrees between them; it is mixed once more since
    rolling sums below need all its bits.
    """
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return mix(h)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes (empty if there are fewer)."""
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += h[i : i + n]
    return mix(out)


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of Arrow batches, one at a time, a few hundred converted at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)


def pairs_at_driver(rows: DataFrame, first: str, second: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of integers, brought to the driver as packed bytes rather than row by row.

    ``most`` is the number of rows that there can be, which callers keep within a
    fixed bound. The pairs come in no particular order.
    """

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        packed = [pa.array([part.column(c).to_numpy().tobytes()], pa.binary()) for c in ("first", "second")]
        return pa.table(packed, ["first", "second"])

    pairs = rows.select(F.col(first).cast("bigint").alias("first"), F.col(second).cast("bigint").alias("second"))
    slices = pairs.groupBy(F.pmod(F.col("first"), F.lit(-(-most // SLICE)))).applyInArrow(pack, "first binary, second binary")
    held = slices.collect()
    return tuple(np.frombuffer(b"".join(r[c] for r in held), np.int64) for c in ("first", "second"))
