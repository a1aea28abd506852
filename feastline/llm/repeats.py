"""Remove word passages that stand earlier in the corpus.

The texts are cut into blocks of ten words, one after another, and the blocks'
hashes are noted in an index of fixed size. Every run of ten words in every text
then probes the index: a passage of twenty words that stands elsewhere holds at
least one whole block of the other text, wherever that text's blocks begin.
Around each hit the runs are extended to passages of twenty words, and only these
are compared by their own hashes to find where each stands first.

The index may name passages that stand nowhere else; the comparison clears them.
As it fills up with a growing corpus, it spares less work, and results stay the
same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import rows_of, split_words, table, window_hashes, word_hashes

WINDOW, BLOCK = 20, 10
# 64-bit cells of the index: 32 MB for blocks met at all, 8 MB for those met twice.
CELLS = (1 << 22, 1 << 20)
# Cells that come to the driver as one value.
SLICE = 1 << 12
BITS = 4
NO_ID = -(1 << 63)
# Hashes gathered before a task sends them on.
GATHERED = 1_000_000


def marks(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, its cell in an index of so many cells and the bits it sets there."""
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) % np.uint64(cells)).astype(np.int64), bits


def known(index: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells, bits = marks(hashes, len(index))
    return (index[cells] & bits) == bits


def block_index(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits of all blocks, and of the blocks that occur more than once. ``docs`` has a column ``text``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times > 1)], ["block", "again"])

        for (text,) in rows_of(batches, "text"):
            held.append(window_hashes(word_hashes(split_words(text)), BLOCK)[::BLOCK])
            size += len(held[-1])
            if size > GATHERED:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("block").to_numpy().view(np.uint64)
            again = batch.column("again").to_numpy(zero_copy_only=False)
            for part, own in enumerate((found, found[again])):
                cells, bits = marks(own, CELLS[part])
                columns = [pa.array(np.full(len(own), part, np.int32)), pa.array(cells.astype(np.int32)), pa.array(bits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "cell", "bits"])

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        cells = np.zeros(SLICE, np.int64)
        cells[rows.column("cell").to_numpy() % SLICE] = rows.column("bits").to_numpy()
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "slice": pa.array([key[1].as_py()], pa.int32()), "cells": [cells.tobytes()]})

    found = docs.select("text").mapInArrow(blocks, "block bigint, again boolean")
    distinct = found.groupBy("block").agg(((F.count("*") > 1) | F.bool_or("again")).alias("again"))
    cells = distinct.mapInArrow(marked, "part int, cell int, bits bigint").groupBy("part", "cell").agg(F.bit_or("bits").alias("bits"))
    slices = cells.withColumn("slice", F.floor(F.col("cell") / SLICE).cast("int")).groupBy("part", "slice")
    index = tuple(np.zeros(n, np.uint64) for n in CELLS)
    # The index has a fixed size, whatever the corpus.
    for r in slices.applyInArrow(packed, "part int, slice int, cells binary").collect():
        index[r["part"]][r["slice"] * SLICE : (r["slice"] + 1) * SLICE] = np.frombuffer(r["cells"], np.uint64)
    return index


def candidates(words: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Starts of the windows around which the index knows a block of another place."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    runs = window_hashes(words, BLOCK)
    hit = known(index[0], runs)
    # A text's own blocks are in the index, so there a hit counts only if the block occurs twice.
    hit[::BLOCK] = known(index[1], runs[::BLOCK])
    sums = np.concatenate([[0], np.cumsum(hit)])
    inside = WINDOW - BLOCK + 1
    return np.flatnonzero(sums[inside:] > sums[:-inside])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words covered by a window of 20 words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; all
    windows are judged on the texts as given. Returns the id column, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by one space. Null texts have
    no words. One row comes back for each row given: rows without an id come first
    in order; rows with one id are ordered by start and then by a hash of their
    texts, and fully equal rows do not count as earlier than each other. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    index = spark.sparkContext.broadcast(block_index(rows))
    tag = F.xxhash64("text").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("tag")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def least() -> pa.RecordBatch:
            """Each window gathered here, where it starts first."""
            h, ids, places = (np.concatenate(c) for c in zip(*held, strict=True))
            order = np.lexsort((places, ids, h))
            h, ids, places = h[order], ids[order], places[order]
            new = np.append(True, h[1:] != h[:-1])
            return pa.RecordBatch.from_arrays([pa.array(h[new].view(np.int64)), pa.array(ids[new]), pa.array(places[new])], ["window", "id", "place"])

        for doc, own, text in rows_of(batches, "id", "tag", "text"):
            words = word_hashes(split_words(text))
            starts = candidates(words, index.value)
            if len(starts):
                held.append((window_hashes(words, WINDOW)[starts], np.full(len(starts), doc), (starts << 31) | own))
                size += len(starts)
            if size > GATHERED:
                yield least()
                held, size = [], 0
        if held:
            yield least()

    found = rows.select("id", tag, "text").mapInArrow(windows, "window bigint, id bigint, place bigint")
    first = found.groupBy("window").agg(F.min(F.struct("id", "place")).alias("first")).select("first.*")
    owned = first.groupBy("id", F.col("place").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("tag")).agg(
        F.collect_list(F.shiftright("place", 31).cast("int")).alias("first")
    )
    # As many numbers for a document as it has windows that stand nowhere earlier.
    judged = rows.select("id", tag, "text").join(owned, ["id", "tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                out = []
                for doc, text, own in rows_of([batch.slice(start, 256)], "id", "text", "first"):
                    words = split_words(text)
                    starts = candidates(word_hashes(words), index.value)
                    repeated = np.setdiff1d(starts, own or [], assume_unique=True).astype(np.int64)
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[repeated] += 1
                    edges[repeated + WINDOW] -= 1
                    keep = np.cumsum(edges)[:-1] == 0
                    kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k] if len(repeated) else words)
                    out.append((None if doc == NO_ID else doc, len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "surrogatepass")))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return judged.mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_column)


def texts_without_repeats(spark, folder: str) -> DataFrame:
    """Per document: its word count, how many words repeat earlier passages, and a digest of the rest."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
