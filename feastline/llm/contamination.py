"""Find benchmark passages in documents, also where some words were replaced.

Spaced seeds: a mask slides over a text's tokens and hashes only the positions it
marks, so a replaced token in an unmarked place changes nothing. Hashes of the
benchmark items are joined with those of the documents. Each hit fixes how an
item would lie in the document; along that line, the tokens are compared, and the
passage counts if a stretch of them agrees closely enough.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import free_name, table, written

# Masks for items of so many tokens or more, up to the next entry. Wherever the replaced tokens
# of a passage that still counts lie, one of its masks fits between them.
SEEDS = {
    10: ("110111", "111000101", "11010011"),
    5: ("1111", "10111", "11011", "11101"),
    4: ("1111",),
    3: ("111",),
    2: ("11",),
    1: ("1",),
}
# A passage is a stretch of so many tokens (or a whole shorter item) with this share of them equal.
STRETCH, LEAST_EQUAL = 20, 0.8
# Benchmark hashes sent to every task; more than that are joined by a shuffle.
MOST_SENT = 2_000_000


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def token_hashes(text: Column) -> Column:
    """A hash of each run of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    # Texts that begin or end with other characters have an empty word there.
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def seed_hashes(tokens: Column, masks: Sequence[str]) -> Column:
    """For every mask and every place where it fits into a token list: a hash of the marked tokens, and the place."""

    def hashed(mask: str) -> Column:
        marked = [i for i, c in enumerate(mask) if c == "1"]
        places = F.sequence(F.lit(0), F.size(tokens) - len(mask))
        found = F.transform(places, lambda p: F.struct(F.xxhash64(F.lit(mask), *[F.get(tokens, p + i) for i in marked]).alias("seed"), p.alias("place")))
        return F.when(F.size(tokens) >= len(mask), found).otherwise(F.array().cast("array<struct<seed:bigint,place:int>>"))

    return F.concat(*map(hashed, masks))


def seeds(rows: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """Rows (key, seed, place) for each place of each mask in the text in ``text``."""
    return rows.select(key, F.inline(given(token_hashes(F.col("text")), lambda tokens: seed_hashes(tokens, masks))))


def running_equal(own: Column, item: Column) -> Column:
    """How many of the first 0, 1, 2, ... tokens of two aligned lists are equal."""
    equal = F.zip_with(own, item, lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(equal, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items whose passages stand in documents.

    Returns one row for each document row and item: the id column, the item
    column, ``place`` (the document's token at which the item would begin, which
    may lie before its start), ``equal`` (the share of equal tokens in the best
    stretch) and ``key``, a hash of the id and text. Null and empty texts hold
    nothing; repeated document rows count as one, repeated items too. Items may be
    of any length: one of fewer than five tokens is found where all of them stand.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).distinct()
    items = items.withColumn("item_key", F.xxhash64("item", "text")).withColumn("tokens", token_hashes(F.col("text")))
    items = items.withColumn("least", F.array_max(F.filter(F.array(*map(F.lit, SEEDS)), lambda n: n <= F.size("tokens"))))
    items = written(items.where("least is not null"), docs.sparkSession, "benchmark-tokens")
    # Masks for short items are tried only if there are such items.
    sizes = {r["least"]: r["n"] for r in items.groupBy("least").agg(F.sum(F.size("tokens")).alias("n")).collect()}
    if not sizes:
        sizes = {max(SEEDS): 0}
    wanted = reduce(DataFrame.union, [seeds(items.where(F.col("least") == n), "item_key", SEEDS[n]) for n in sizes])
    wanted = wanted.withColumnRenamed("place", "item_place")
    if sum(tokens * len(SEEDS[n]) for n, tokens in sizes.items()) <= MOST_SENT:
        wanted = F.broadcast(wanted)
    hits = seeds(rows, "key", list(dict.fromkeys(mask for n in sizes for mask in SEEDS[n]))).join(wanted, "seed")
    # Hits on one line through a document and an item are one candidate.
    lines = hits.select("key", "item_key", (F.col("place") - F.col("item_place")).alias("line")).distinct()
    lines = lines.join(items.select("item_key", F.size("tokens").alias("length")), "item_key")
    by_document = lines.groupBy("key").agg(F.collect_set(F.struct("item_key", "line", "length")).alias("lines"))

    def cuts_of(tokens: Column) -> Column:
        """The part of a document's tokens that each line lays beside an item."""

        def cut(x: Column) -> Column:
            begin = F.greatest(x["line"], F.lit(0))
            length = F.least(x["line"] + x["length"], F.size(tokens)) - begin
            return F.struct(x["item_key"].alias("item_key"), x["line"].alias("line"), F.slice(tokens, begin + 1, length).alias("own"))

        return F.transform("lines", cut)

    cuts = rows.join(by_document, "key").select("key", "id", F.inline(given(token_hashes(F.col("text")), cuts_of)))
    aligned = cuts.join(items.select("item_key", "item", "tokens"), "item_key")
    theirs = F.slice("tokens", F.greatest(-F.col("line"), F.lit(0)) + 1, F.size("own"))
    stretch = F.least(F.lit(STRETCH), F.size("tokens"))

    def best_share(sums: Column) -> Column:
        """Running counts of equal tokens give the count in any stretch by a difference."""
        starts = F.sequence(F.lit(0), F.size("own") - stretch)
        return F.array_max(F.transform(starts, lambda i: F.get(sums, i + stretch) - F.get(sums, i))) / stretch

    share = F.when(F.size("own") >= stretch, given(running_equal(F.col("own"), theirs), best_share))
    found = aligned.select("key", "id", "item", "line", share.alias("equal")).where(F.col("equal") >= LEAST_EQUAL)
    best = found.groupBy("key", "id", "item").agg(F.max(F.struct("equal", (-F.col("line")).alias("back"))).alias("best"))
    return best.select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.back")).alias("place"), F.col("best.equal").alias("equal"), "key"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    leaked = free_name(docs, "found")
    found = find_passages(docs, benchmark, id_column, text_column).select(F.col("key").alias(leaked)).distinct()
    key = F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    return docs.join(found, key == F.col(leaked), "left_anti")


def leaked_passages(spark, folder: str) -> DataFrame:
    """Each document that holds a passage of the benchmark, with the item it comes from."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "place", "equal")
