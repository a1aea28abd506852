"""Score texts with a hashed maximum-entropy language model.

A token's probability is that of its class in context, times its share of the
class. Classes group words by their endings. A softmax over the classes adds up
the weights of hashed features of the tokens before: the last word and the one
before it, the last two classes, and pairs of classes with a gap. Within a class,
a softmax with one bias for each word has its best weights in closed form, the
logarithms of the words' counts, so every word of the corpus takes part.

The class weights are trained by distributed gradient updates: each round, tasks
sum the gradient over another part of the corpus, and its sum moves the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import fold_of, pairs_at_driver, rows_of, table, word_hashes, written

CLASSES = 40
# Endings that get a class by clustering, and how far apart two endings are counted as a pair.
ENDINGS, GAPS = 400, (1, 2, 3)
HASHED_WORDS = 2048
ROUNDS = 3
# Word types whose counts every task holds; those of rarer words are joined.
COMMON_WORDS = 1_000_000
TOKENS_AT_ONCE = 65_536
# The end of a text is a token of its own; no word holds a line feed.
END = b"\n"
FEATURES = [HASHED_WORDS, HASHED_WORDS, CLASSES**2, CLASSES**2, CLASSES**2]
OFFSETS = np.cumsum([1, *FEATURES])
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def endings_of(data: bytes) -> np.ndarray:
    """The last two bytes of each word as a number; a word of one byte has a blank before it."""
    raw = np.frombuffer(b" " + data + b" ", np.uint8)
    blank = BLANKS[raw]
    last = np.flatnonzero(~blank[:-1] & blank[1:])
    return raw[last - 1].astype(np.int64) * 256 + raw[last]


def tokens_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and endings (the last two bytes) of a text's words in lower case, then of its end."""
    data = text.encode("utf-8", "surrogatepass").lower()
    return word_hashes([*data.split(), END]), np.append(endings_of(data), 0)


def joined_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Endings of many texts at once; zeros after each text keep its words from pairing with the next one's."""
    held, size = [], 0
    for (text,) in rows_of(batches, "text"):
        held += [endings_of(text.encode("utf-8", "surrogatepass").lower()), np.zeros(max(GAPS), np.int64)]
        size += len(held[-2])
        if size >= 1_000_000:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def frequent_endings(texts: DataFrame) -> np.ndarray:
    """The ``ENDINGS`` most frequent endings of all texts that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for endings in joined_endings(batches):
            total += np.bincount(endings, minlength=65536)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["ending", "n"])

    counted = texts.select("text").mapInArrow(count, "ending bigint, n bigint").where("ending != 0")
    best = counted.groupBy("ending").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "ending").limit(ENDINGS)
    return np.array([r["ending"] for r in best.collect()], np.int64)


def ending_pairs(texts: DataFrame, top: np.ndarray) -> np.ndarray:
    """How often each ending of ``top`` (row) follows each other one (column) in all texts, up to the largest gap."""
    size = len(top)
    number = np.full(65536, -1)
    number[top] = np.arange(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for endings in joined_endings(batches):
            n = number[endings]
            for gap in GAPS:
                known = (n[gap:] >= 0) & (n[:-gap] >= 0)
                total += np.bincount(n[gap:][known] * size + n[:-gap][known], minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    # As many rows as there are pairs of the endings chosen, whatever the texts.
    counted = texts.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    found, times = pairs_at_driver(counted, "pair", "n", size * size)
    pairs = np.zeros(size * size)
    pairs[found] = times
    return pairs.reshape(size, size)


def word_classes(texts: DataFrame) -> np.ndarray:
    """A class for each two-byte ending: endings followed by like endings share one.

    Learned from all texts. Endings that are rare there share the last class but
    one; the end of a text has the last to itself.
    """
    top = frequent_endings(texts)
    classes = np.full(65536, CLASSES - 2)
    if len(top) > CLASSES:
        pairs = ending_pairs(texts, top) + 0.01
        points = np.sqrt(pairs / pairs.sum(axis=1, keepdims=True))
        rng = np.random.default_rng(0)
        centres = points[: CLASSES - 2].copy()
        for _ in range(15):
            nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            for k in range(len(centres)):
                own = nearest == k
                centres[k] = points[own].mean(axis=0) if own.any() else points[rng.integers(len(points))]
        classes[top] = nearest
    else:
        classes[top] = np.arange(len(top)) % (CLASSES - 2)
    classes[0] = CLASSES - 1
    return classes.astype(np.int16)


def context_rows(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each token, the weight rows that its context switches on: a bias and five hashed features."""
    start = np.uint64(0)
    word1 = np.concatenate([[start], hashes[:-1]]) % np.uint64(HASHED_WORDS)
    word2 = np.concatenate([[start, start], hashes[:-2]])[: len(hashes)] % np.uint64(HASHED_WORDS)
    before = np.concatenate([np.full(4, CLASSES - 1), classes])
    c1, c2, c3, c4 = (before[4 - i : 4 - i + len(classes)].astype(np.int64) for i in (1, 2, 3, 4))
    rows = [word1.astype(np.int64), word2.astype(np.int64), c1 * CLASSES + c2, c1 * CLASSES + c3, c2 * CLASSES + c4]
    return np.stack([np.zeros(len(hashes), np.int64), *(r + o for r, o in zip(rows, OFFSETS, strict=False))])


def class_log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows[0]]
    for r in rows[1:]:
        scores += weights[r]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass
class Model:
    """What scoring needs: the classes, their weights, and how many training tokens and types each class has."""

    classes: np.ndarray
    weights: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    rare: DataFrame

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def types(self) -> int:
        return int(self.class_types.sum())


def count_words(texts: DataFrame, classes: np.ndarray) -> DataFrame:
    """Rows (token, class, n) for every token of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            hashes, kinds = (np.concatenate(c) for c in zip(*held, strict=True))
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kinds[first]), pa.array(n)], ["token", "class", "n"])

        for (text,) in rows_of(batches, "text"):
            hashes, endings = tokens_of(text)
            held.append((hashes, classes[endings]))
            size += len(hashes)
            if size > 2_000_000:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    counted = texts.select("text").mapInArrow(run, "token bigint, class smallint, n bigint")
    return counted.groupBy("token").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def summed_gradient(texts: DataFrame, classes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each weight row, the gradient of the log-likelihood and how often the row was used."""
    shipped = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        gradient, used = np.zeros(weights.shape, np.float32), np.zeros(len(weights))
        for rows, kinds in chunks_of(batches, classes):
            error = -np.exp(class_log_probabilities(weights, rows))
            error[np.arange(len(kinds)), kinds] += 1
            for r in rows:
                order = np.argsort(r, kind="stable")
                starts = np.flatnonzero(np.append(True, r[order][1:] != r[order][:-1]))
                at = r[order][starts]
                gradient[at] += np.add.reduceat(error[order], starts, axis=0)
                used[at] += np.diff(np.append(starts, len(r)))
        touched = np.flatnonzero(used)
        values = pa.array([g.tobytes() for g in gradient[touched]], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(touched), values, pa.array(used[touched])], ["row", "gradient", "used"])

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        total = np.zeros(CLASSES)
        for g in parts.column("gradient").to_pylist():
            total += np.frombuffer(g, np.float32)
        return pa.table({"row": [key[0].as_py()], "gradient": [total.tobytes()], "used": [float(np.sum(parts.column("used").to_numpy()))]})

    parts = texts.select("text").mapInArrow(run, "row bigint, gradient binary, used double")
    # One row for each weight row comes back: their number is fixed.
    gradient, used = np.zeros(weights.shape), np.zeros(len(weights))
    for r in parts.groupBy("row").applyInArrow(add, "row bigint, gradient binary, used double").collect():
        gradient[r["row"]], used[r["row"]] = np.frombuffer(r["gradient"]), r["used"]
    return gradient, used


def chunks_of(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Context rows and classes of the tokens of many texts at once."""
    held, size = [], 0
    for (text,) in rows_of(batches, "text"):
        hashes, endings = tokens_of(text)
        kinds = classes[endings]
        held.append((context_rows(hashes, kinds), kinds))
        size += len(kinds)
        if size >= TOKENS_AT_ONCE:
            yield from cut(held)
            held, size = [], 0
    if held:
        yield from cut(held)


def cut(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows, kinds = np.concatenate([r for r, _ in held], axis=1), np.concatenate([k for _, k in held])
    for i in range(0, len(kinds), TOKENS_AT_ONCE):
        yield rows[:, i : i + TOKENS_AT_ONCE], kinds[i : i + TOKENS_AT_ONCE]


def train(texts: DataFrame) -> Model:
    """Learn from all rows of ``texts`` (column ``text``, not null)."""
    spark = texts.sparkSession
    classes = word_classes(texts)
    words = written(count_words(texts, classes), spark, "word-counts")
    class_tokens, class_types = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        class_tokens[r["class"]], class_types[r["class"]] = r["n"], r["types"]
    weights = np.zeros((OFFSETS[-1], CLASSES), np.float32)
    share = (class_tokens + 1) / (class_tokens + 1).sum()
    weights[0] = np.log(share)
    for turn in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        gradient, used = summed_gradient(part, classes, weights)
        # Each row's curvature is about its use times the class's variance; the rows of a token share its error.
        step = gradient / (used[:, None] * (share * (1 - share)) ** 0.75 + 5) / 3
        step[0] = 0
        weights = (weights + np.clip(step, -3, 3)).astype(np.float32)
    # How many types have counts of each power of two: at most 64 rows.
    sizes = {int(r.size): r["count"] for r in words.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= COMMON_WORDS:
        least -= 1
        held += sizes.get(least, 0)
    common, counts = pairs_at_driver(words.where(F.col("n") >= 2**least), "token", "n", COMMON_WORDS)
    order = np.argsort(common)
    rare = words.where(F.col("n") < 2**least).select("token", "n")
    return Model(classes, weights, class_tokens, class_types, common[order], counts[order], rare)


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text; null texts count as empty and consist of their end alone.

    Returns the id column, ``n_tokens``, ``n_known`` (tokens met in training),
    ``base_score`` (the log10 probability by smoothed word counts alone) and
    ``score`` (by the model). Tokens not met in training share the probability of
    one unknown word in each class. One row comes back for each row given; other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shipped = spark.sparkContext.broadcast((model.classes, model.weights, model.common, np.log10(model.common_counts + 0.5)))
    within = np.log10(model.class_tokens + 0.5 * (model.class_types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, weights, common, logs = shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                out = []
                for (text,) in rows_of([part], "text"):
                    hashes, endings = tokens_of(text)
                    kinds = classes[endings]
                    context = 0.0
                    for r, k in cut([(context_rows(hashes, kinds), kinds)]):
                        context += float(class_log_probabilities(weights, r)[np.arange(len(k)), k].sum(dtype=np.float64)) / np.log(10)
                    own = hashes.view(np.int64)
                    at = np.minimum(np.searchsorted(common, own), max(0, len(common) - 1))
                    known = common[at] == own if len(common) else np.zeros(len(own), bool)
                    out.append((len(own), int(known.sum()), float(logs[at[known]].sum()), context - float(within[kinds].sum()), own[~known]))
                n, known, counts, context, others = zip(*out, strict=True)
                ends = pa.array(np.cumsum([0, *map(len, others)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(others)))
                columns = [part.column("id"), *map(pa.array, (n, known, counts, context)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "known", "counts", "context", "others"])

    kinds = f"id {id_type}, n bigint, known bigint, counts double, context double, others array<bigint>"
    scored = written(rows.mapInArrow(run, kinds).withColumn("row", F.monotonically_increasing_id()), spark, "text-scores")
    # Rarer words are counted once for each text before they meet their counts.
    others = scored.select("row", F.explode("others").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    counted = others.join(model.rare, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"),
    )
    whole = scored.join(counted, "row", "left").withColumn("all", F.col("counts") + F.coalesce("rare_counts", F.lit(0.0)))
    norm = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    return whole.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("all") - F.col("n") * norm).alias("base_score"),
        (F.col("all") + F.col("context")).alias("score"),
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Rows kept out of training, by a hash of their id."""
    return fold_of(id_column, 5) == 1


def text_scores(spark, folder: str) -> DataFrame:
    """Per document: its log probability by the model and by word counts, learned from those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = train(docs.where(~held_out()))
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
