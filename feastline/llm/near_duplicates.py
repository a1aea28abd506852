"""Group documents that are copies of each other up to small edits.

Order MinHash: a text is the sequence of its five-word runs, each labelled with
how often it has occurred before. Under each of several random orders, the few
least runs are taken and kept in the order in which they stand in the text. Two
texts agree in such a sample more often the fewer edits lie between them, and
moved passages count as edits, too.

Texts that share a sample are candidates. In each bucket of candidates the text
that meets most others leads and is compared with the rest, so a bucket of any
size costs one comparison for each member. Members that do not join their leader
choose another among themselves, while that still joins many texts. What is left
apart in such buckets is searched by prefixes: texts as similar as copies must
share one of the runs that are rarest in them, so every pair that does is
compared, however many texts hold the same frequent runs. Candidates are verified
by aligning their labelled runs in a band around the diagonal; pairs that a few
bits of each text already show to be too different are left out before.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import free_name, mix, pairs_at_driver, rows_of, split_words, table, window_hashes, word_hashes, written
from feastline.operators.duplicates import connected_groups

SHINGLE = 5
LEAST_SIMILARITY = 0.8
# Samples for each text, and runs in each. Two texts with similarity 0.8 miss each other in
# all of them about once in 50,000 times.
SAMPLES, RUNS = 16, 3
# How far apart two texts' positions of a run may lie, besides their difference in length.
BAND = 64
_rng = np.random.default_rng(11)
ORDERS = _rng.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Links that a pass must find for each pair of text and leader to be followed by another pass.
LEAST_FOUND = 0.01
# Cells of the table that tells frequent runs from rare ones.
FREQUENCIES = 1 << 20
# Links that a task joins into groups at once.
LINKS_AT_ONCE = 1_000_000
# Bits that tell most pairs of different texts apart before their runs are fetched; a multiple of 64.
MARKS = 512
# Bits of a table that tells which rows may have one of many keys; a multiple of 64.
KEY_BITS = 1 << 26


def labelled_runs(text: str | None) -> np.ndarray:
    """A number for each run of five words, different for each repetition; a shorter text is one run."""
    h = word_hashes(split_words(text))
    runs = window_hashes(h, min(SHINGLE, max(1, len(h))))
    order = np.argsort(runs, kind="stable")
    new = np.ones(len(runs), bool)
    new[1:] = runs[order[1:]] != runs[order[:-1]]
    starts = np.flatnonzero(new)
    times = np.empty(len(runs), np.uint64)
    times[order] = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    return mix(runs + times * np.uint64(0x9E3779B97F4A7C15))


def sketch(runs: np.ndarray) -> np.ndarray:
    """For each random order, a hash of its least runs in text order."""
    if len(runs) <= RUNS:
        return np.full(SAMPLES, window_hashes(runs, len(runs))[0] if len(runs) else 0, np.uint64).view(np.int64)
    out = np.zeros(SAMPLES, np.uint64)
    # Very long texts are ordered a few times at once, to bound memory.
    at_once = max(1, 4_000_000 // len(runs))
    for s in range(0, SAMPLES, at_once):
        ranks = runs[None, :] * ORDERS[s : s + at_once, None]
        least = np.sort(np.argpartition(ranks, RUNS, axis=1)[:, :RUNS], axis=1)
        for i in range(RUNS):
            out[s : s + at_once] = mix(out[s : s + at_once] * np.uint64(31) + runs[least[:, i]])
    return out.view(np.int64)


def marks(runs: np.ndarray) -> np.ndarray:
    """``MARKS`` bits, each telling whether an odd number of the runs fall on it.

    A run that two texts share changes no bit between them, so they differ in at
    most as many bits as there are runs without a match.
    """
    return np.packbits(np.bincount(runs % MARKS, minlength=MARKS) & 1 == 1).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two texts' runs that an alignment within the band matches in order.

    Labelled runs are unique in their text, so the best alignment is the longest
    rising chain of the places where the first text's runs stand in the second.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < LEAST_SIMILARITY * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    inside = np.abs(at_a - at_b) <= BAND + abs(len(a) - len(b)) + max(len(a), len(b)) // 8
    places = at_b[inside][np.argsort(at_a[inside])]
    if len(places) < 2 or (places[1:] > places[:-1]).all():
        matched = len(places)
    else:
        chain: list[int] = []
        for p in places.tolist():
            i = bisect_left(chain, p)
            chain[i : i + 1] = [p]
        matched = len(chain)
    return matched / (len(a) + len(b) - matched)


def as_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of equal length as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(rows[0])), pa.array(np.concatenate(rows)))


def sketched(rows: DataFrame) -> DataFrame:
    """One stored row per document of ``rows`` (doc_id, text, text_key), numbered: its sketch without its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sketches = as_lists([sketch(labelled_runs(text)) for (text,) in rows_of([part], "text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), sketches], ["doc_id", "text_key", "sketch"])

    made = rows.mapInArrow(run, "doc_id bigint, text_key binary, sketch array<bigint>")
    return written(made.withColumn("node", F.monotonically_increasing_id()), rows.sparkSession, "sketches")


def key_table(keys: DataFrame) -> DataFrame:
    """The one column of ``keys`` as a table of bits, stored as words of 64: each key sets the bit that its hash names.

    It has at most ``KEY_BITS`` / 64 rows for any number of keys, so it fits every
    executor, and large rows can be told apart by it where they are read.
    """
    cell = F.pmod(F.xxhash64(keys.columns[0]), F.lit(KEY_BITS))
    bit = F.expr("shiftleft(1L, cast(cell % 64 as int))")
    words = keys.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return F.broadcast(written(words, keys.sparkSession, "key-bits"))


def may_be_in(key: Column, words: DataFrame) -> Column:
    """Condition to join rows with a ``key_table``: true for all keys in it, and for few others while it has room."""
    cell = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    return (F.floor(cell / 64) == words["word"]) & (F.getbit(words["bits"], (cell % 64).cast("int")) == 1)


def runs_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (text_key and more) with the texts' runs as 32-bit numbers, their count ``size`` and their marks, stored.

    Runs take as much room as the texts, and most texts have no candidates. So the
    runs are made from the texts again, for those that are wanted. A table of bits
    by hashed keys leaves out nearly all others where they are read, and the keys
    themselves decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                runs = [(labelled_runs(text) >> np.uint64(32)).astype(np.uint32) for (text,) in rows_of([part], "text")]
                columns = [part.column("text_key"), pa.array([len(r) for r in runs], pa.int64()), as_lists([marks(r) for r in runs])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([r.tobytes() for r in runs], pa.binary())], ["text_key", "size", "marks", "runs"])

    words = key_table(wanted.select("text_key"))
    likely = rows.join(words, may_be_in(rows["text_key"], words), "left_semi").select("text_key", "text")
    made = likely.mapInArrow(run, "text_key binary, size bigint, marks array<bigint>, runs binary")
    # Equal texts have equal runs.
    once = made.groupBy("text_key").agg(*[F.first(c).alias(c) for c in ("size", "marks", "runs")])
    return written(once.join(wanted, "text_key").drop("text_key"), rows.sparkSession, "candidate-runs")


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that the links ``a``-``b`` name, and the least node that each can reach."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def connected(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, root); roots are listed, too.

    Each task first joins the links that it holds, so that what is left is at most
    one link for each node and task. If that is no more than a task holds at once,
    it is joined at once; otherwise by passes over all tasks.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
            size += batch.num_rows
            if size >= LINKS_AT_ONCE:
                # What is joined so far goes on as fewer links.
                nodes, roots = least_reachable(*(np.concatenate(side) for side in zip(*held, strict=True)))
                held, size = [(nodes, roots)], 0
        if held:
            nodes, roots = least_reachable(*(np.concatenate(side) for side in zip(*held, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["a", "b"])

    left = written(links.select("a", "b").mapInArrow(reduce, "a bigint, b bigint").where("a != b"), links.sparkSession, "links")
    if left.count() <= LINKS_AT_ONCE:
        return left.coalesce(1).mapInArrow(reduce, "a bigint, b bigint").toDF("node", "root")
    groups = connected_groups(left)
    least = groups.groupBy("root").agg(F.min("node").alias("least"))
    return groups.join(least, "root").select("node", F.col("least").alias("root"))


def rarest_runs(texts: DataFrame) -> DataFrame:
    """For each text of (node, root, runs): those of its rarest runs of which a similar text must share one.

    Any order of the runs would do, as long as it is the same for all texts; with
    rare runs first, few texts meet. Returns (run, node, root, size, place,
    short): ``place`` is the run's rank in its text and ``size`` how many the text
    has; where a text meets one of its size or longer, its runs that are ``short``
    are enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES, np.int64)
        for (runs,) in rows_of(batches, "runs"):
            np.add.at(total, np.unique(np.frombuffer(runs, np.uint32)) % FREQUENCIES, 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counted = texts.select("runs").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    cells, times = pairs_at_driver(counted, "cell", "n", FREQUENCIES)
    frequency = np.zeros(FREQUENCIES, np.int64)
    frequency[cells] = times
    shipped = texts.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, packed in rows_of([batch], "node", "root", "runs"):
                runs = np.unique(np.frombuffer(packed, np.uint32))
                size = len(runs)
                # Rounded down, so that no run is left out by a rounding error.
                most, short = (size - int(share * size - 1e-6) for share in (LEAST_SIMILARITY, 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)))
                places = np.arange(min(size, most))
                picked = runs[np.lexsort((runs, shipped.value[runs % FREQUENCIES]))[: len(places)]].astype(np.int64)
                columns = [picked, *(np.full(len(places), x) for x in (node, root, size)), places, places < short]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "node", "root", "size", "place", "short"])

    return texts.mapInArrow(pick, "run bigint, node bigint, root bigint, size bigint, place bigint, short boolean")


def possible_pairs(members: DataFrame, runs: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts of different groups that may be similar, among those in buckets with several groups."""
    spark = members.sparkSession
    # In a bucket of two, both have been compared.
    apart = members.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    apart = apart.where("low != high and n > 2").select("value")
    texts = written(members.join(apart, "value", "left_semi").select("node", "root").distinct(), spark, "nodes-apart")
    rare = written(rarest_runs(written(texts.join(runs, "node"), spark, "texts-apart")), spark, "rare-runs")
    # Most runs are held by one group alone, and go before anything is joined.
    common = rare.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("run")
    rare = written(rare.join(written(common, spark, "common-runs"), "run", "left_semi"), spark, "shared-runs")
    # One side leaves out the largest group of each run, whose members need not meet each other.
    largest = rare.groupBy("run", "root").count().groupBy("run").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    x = rare.join(largest, "run").where("root != largest").drop("largest").alias("x")
    y = rare.alias("y")
    least = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
    met = x.join(
        y,
        F.expr(
            "x.run = y.run and x.root != y.root and if(x.size <= y.size, x.short, y.short)"
            # Of the first run that two texts share, no more than what follows it can be shared.
            f" and least(x.size - x.place, y.size - y.place) >= {least} * (x.size + y.size) - 1e-6"
        ),
    )
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar, stored."""
    spark = pairs.sparkSession
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("marks").alias(f"marks_{side}")), side)
    # Similar texts have this share of their runs, at most, without a match, and differ in no more marks.
    unmatched = (1 - LEAST_SIMILARITY) / (1 + LEAST_SIMILARITY)
    differing = F.aggregate(F.zip_with("marks_a", "marks_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)
    near = (F.abs(F.col("size_a") - F.col("size_b")) <= unmatched * (F.col("size_a") + F.col("size_b")) + 1e-6) & (
        differing <= unmatched * (F.col("size_a") + F.col("size_b")) + 1e-6
    )
    pairs = written(pairs.where(near).select("a", "b"), spark, "pairs")

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(a, b, strict=True)], dtype=float)

    # Each side fetches its runs by itself, so that only texts in pairs are moved while pairs are few.
    first, second = (pairs.join(runs.select(F.col("node").alias(side), F.col("runs").alias(f"runs_{side}")), side) for side in "ab")
    compared = first.join(second, ["a", "b"]).select("a", "b", compare("runs_a", "runs_b").alias("similarity"))
    return written(compared.where(F.col("similarity") >= LEAST_SIMILARITY).select("a", "b"), spark, "similar-pairs")


def joined(roots: DataFrame | None, found: DataFrame) -> DataFrame:
    """The groups ``roots`` (node, root) once the links ``found`` are added."""
    spark = found.sparkSession
    if roots is None:
        return written(connected(found), spark, "groups")
    # Later links join whole groups, so only their roots need to be connected.
    root_of = {side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab"}
    between = found.join(root_of["a"], "a", "left").join(root_of["b"], "b", "left")
    between = between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    higher = written(connected(between), spark, "joined-groups").select(F.col("node").alias("root"), F.col("root").alias("top"))
    raised = roots.join(higher, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    added = higher.join(roots, higher["root"] == roots["node"], "left_anti").select(F.col("root").alias("node"), F.col("top").alias("root"))
    return written(raised.union(added), spark, "groups")


def led_by_one(members: DataFrame) -> DataFrame:
    """Each member of a bucket but its leader, with that ``leader``: the text that meets most others in all its buckets."""
    leaders = members.groupBy("value").agg(F.max_by("node", F.struct("meets", "node")).alias("leader"))
    return members.join(leaders, "value").where("node != leader")


def find_links(rows: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Roots of all texts linked to others, from ``texts`` (node, text_key, sketch) and the documents ``rows``."""
    spark = rows.sparkSession
    entries = texts.select("node", F.explode(F.array_distinct("sketch")).alias("value"))
    # Most samples belong to one text alone, so the list of the others is short.
    crowded = written(entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), spark, "buckets")
    entries = written(entries.join(crowded, "value"), spark, "candidates")
    meets = written(entries.groupBy("node").agg(F.sum("n").alias("meets")), spark, "meetings")
    runs = runs_of(rows, written(texts.select("node", "text_key").join(meets, "node"), spark, "candidate-keys"))
    nodes = written(runs.drop("runs"), spark, "candidate-nodes")

    members = entries.select("node", "value").join(meets, "node")
    tried = roots = None
    while True:
        led = written(led_by_one(members), spark, "led")
        pairs = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = written(pairs, spark, "leader-pairs")
        found = similar_pairs(pairs, nodes, runs)
        n_found = found.count()
        tried = pairs if tried is None else tried.union(pairs)
        if n_found:
            roots = joined(roots, found)
        if n_found <= LEAST_FOUND * pairs.count():
            break
        # Who has not come into the leader's group goes on with the others left in the bucket.
        own, top = (roots.select(F.col("node").alias(n), F.col("root").alias(r)) for n, r in (("node", "own"), ("leader", "top")))
        placed = led.join(own, "node", "left").join(top, "leader", "left")
        members = placed.where(F.coalesce("own", "node") != F.coalesce("top", "leader")).select("node", "value", "meets")
    grouped = entries.select("node", "value")
    if roots is None:
        grouped = grouped.withColumn("root", F.col("node"))
    else:
        grouped = grouped.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    possible = possible_pairs(grouped, runs.select("node", "runs")).join(tried, ["a", "b"], "left_anti")
    found = similar_pairs(possible, nodes, runs)
    return roots if found.isEmpty() else joined(roots, found)


def group_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document given: its id, ``text_key`` (MD5 of its text), and its group.

    ``group_id`` is the least id in the group, which for a document without
    copies is its own; ``keeper`` marks the text that stands for the group. Equal
    texts, null and empty ones included, are one group; so are texts without any
    word. Texts of fewer than five words are grouped only if their words are
    equal. An id may be null or repeat; other columns are ignored. The documents are read twice.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    rows = sketched(texts)
    # Equal texts are joined first, so thousands of copies enter the search once.
    equal = rows.groupBy("text_key").agg(F.min("node").alias("node"), F.min("doc_id").alias("least"), F.first("sketch").alias("sketch"))
    equal = written(equal, docs.sparkSession, "texts")
    roots = find_links(texts, equal)
    equal = equal.drop("sketch")
    if roots is None:
        grouped = equal.withColumn("root", F.col("node"))
    else:
        grouped = equal.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.struct(F.col("least").isNull().alias("unnamed"), "least", "text_key")
    heads = grouped.groupBy("root").agg(F.min(first).alias("head"))
    keys = grouped.join(heads, "root").select(
        "text_key", F.col("head.least").alias("group_id"), (F.col("text_key") == F.col("head.text_key")).alias("keeper")
    )
    found = rows.select(F.col("doc_id").alias(id_column), "text_key").join(keys, "text_key")
    return found.select(id_column, "text_key", "group_id", "keeper")


def row_key(text_key: Column, doc_id: Column) -> Column:
    """A text and an id as one key, which is never null."""
    return F.concat_ws(" ", F.hex(text_key), doc_id.cast("bigint"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that stand for their groups: the one with the least id of each.

    Documents are large and most of them stay, so they are not moved to be told
    apart. Those whose key is surely not among the others' stay where they are
    read; only the few that a table of bits leaves in doubt, and rows that repeat
    both text and id, are joined with the keys that stay.
    """
    spark = docs.sparkSession
    stays = F.col("keeper") & F.col(id_column).eqNullSafe(F.col("group_id"))
    keys = group_documents(docs, id_column, text_column).select(row_key(F.col("text_key"), F.col(id_column)).alias("key"), stays.alias("stays"))
    keys = written(keys.groupBy("key").agg(F.first("stays").alias("stays"), F.count("*").alias("n")), spark, "document-keys")
    others = key_table(keys.where("not stays or n > 1").select("key"))
    doubtful = written(keys.where("stays").join(others, may_be_in(keys["key"], others), "left_semi").select("key"), spark, "doubtful-keys")
    likely = key_table(doubtful)

    own = row_key(F.unhex(F.md5(F.coalesce(docs[text_column], F.lit("")))), docs[id_column])
    sure = docs.join(others, may_be_in(own, others), "left_anti")
    name = free_name(docs, "kept")
    held = docs.join(likely, may_be_in(own, likely), "left_semi").withColumn(name, own)
    checked = held.join(doubtful.toDF(name), name).dropDuplicates([name]).select(*docs.columns)
    return sure.union(checked)


def duplicate_groups(spark, folder: str) -> DataFrame:
    """Per document: the least doc_id among its near copies, itself included."""
    return group_documents(table(spark, folder, "documents")).select("doc_id", "group_id")
