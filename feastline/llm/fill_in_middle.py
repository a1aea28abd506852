"""Texts rearranged for fill-in-the-middle training: a middle part moves to the end.

A text is cut twice between units, where a unit is a word of ASCII letters or any
other single character. To find the cuts, the text is divided into blocks of fixed
size, and a Fenwick tree over the blocks holds how many units and code points start
in each. A descent by powers of two leads to a cut's block, and only that block is
searched for the place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import rows_of, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes in a block.
BLOCK = 1 << 12
# Texts in a hundred that stay as they are, and rearranged ones in a hundred whose suffix comes first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20


class Fenwick:
    """Running totals over blocks, for two counts at once."""

    def __init__(self, counts: np.ndarray):
        self.sums = np.zeros((len(counts) + 1, 2), np.int64)
        self.sums[1:] = counts
        for i in range(1, len(counts) + 1):
            if (above := i + (i & -i)) <= len(counts):
                self.sums[above] += self.sums[i]

    def block_of(self, unit: int) -> tuple[int, int, int]:
        """The block in which unit number ``unit`` (from 0) starts, and the units and code points before that block."""
        block = units = points = 0
        step = 1 << (len(self.sums).bit_length() - 1)
        while step:
            if block + step < len(self.sums) and units + self.sums[block + step, 0] <= unit:
                block += step
                units += int(self.sums[block, 0])
                points += int(self.sums[block, 1])
            step >>= 1
        return block, units, points


class Units:
    """Where the units of a text in UTF-8 start."""

    def __init__(self, text: bytes, size: int = BLOCK):
        self.size, self.end = size, len(text)
        raw = np.frombuffer(text, np.uint8)
        letter = ((raw | 32) - np.uint8(97)) < 26
        self.points = (raw & 0xC0) != 0x80
        self.starts = self.points.copy()
        self.starts[1:] &= ~(letter[1:] & letter[:-1])
        edges = np.arange(0, len(raw), size)
        counts = [np.add.reduceat(x, edges, dtype=np.int64) for x in (self.starts, self.points)] if len(raw) else [edges, edges]
        self.tree = Fenwick(np.stack(counts, axis=1))
        self.count, self.length = (int(c.sum()) for c in counts)

    def place(self, unit: int) -> tuple[int, int]:
        """The byte and the code point at which a unit starts; both ends of the text for the unit after the last."""
        if unit == self.count:
            return self.end, self.length
        block, units, points = self.tree.block_of(unit)
        first = block * self.size
        at = int(np.flatnonzero(self.starts[first : first + self.size])[unit - units])
        return first + at, points + int(np.count_nonzero(self.points[first : first + at]))


def draws(key: str, seed: int) -> list[int]:
    """Four numbers below 2^32 that follow from a text's key."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: bytes, numbers: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the text in its new order."""
    units = Units(text)
    n = units.count
    marked = any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or numbers[2] % 100 >= 100 - PLAIN_SHARE:
        return n, "plain", None, None, text
    (a, a_points), (b, b_points) = (units.place(cut) for cut in sorted((numbers[0] % (n + 1), numbers[1] % (n + 1))))
    prefix, middle, suffix = PREFIX.encode() + text[:a], MIDDLE.encode() + text[a:b], SUFFIX.encode() + text[b:]
    suffix_first = numbers[3] % 100 < SUFFIX_FIRST_SHARE
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return n, "spm" if suffix_first else "psm", a_points, b_points - a_points, b"".join(parts)


REARRANGED = "key string, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rearranged_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Each text's ``output`` for training, with its ``form``: psm, spm (suffix first) or plain.

    Returns one row per document: the id, ``n`` units, form, the code points of
    prefix and middle (null if plain) and the output. Cuts and forms follow from
    the id as text, so repeated ids are cut by the same numbers. A null text is
    empty, a null id counts as ''. Empty texts and texts that hold a marker stay
    plain. Other columns are ignored, and an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("key", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
            ("middle_chars", pa.int64()), ("output", pa.string()),
        ])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = [rearrange(text, draws(key or "", seed)) for key, text in rows_of([part], "key", "text")]
                columns = list(zip(*made, strict=True))
                arrays = [part.column("key"), *(pa.array(c, f.type) for c, f in zip(columns[:-1], list(schema)[1:-1], strict=True))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary()).cast(pa.string())], schema=schema)

    key = F.col(id_column).cast("string").alias("key")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    made = docs.select(key, text).mapInArrow(run, REARRANGED)
    return made.select(F.col("key").cast(docs.schema[id_column].dataType).alias(id_column), *made.columns[1:])


def restored(output: Column, form: Column) -> Column:
    """The text as it was before ``rearranged_texts``."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        # Texts with markers of their own stay plain, so each marker stands once.
        body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
        rest = F.substring_index(body, second, -1)
        return F.substring_index(body, second, 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    moved_suffix, moved_prefix, moved_middle = parts(PREFIX)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(prefix, middle, suffix))
        .otherwise(F.concat(moved_prefix, moved_middle, moved_suffix))
    )


def rearranged_digests(spark, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the output and of what it restores to."""
    made = rearranged_texts(table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
