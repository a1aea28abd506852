"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. Terms are the
first four and the first eight letters of each word, so that inflected and
compound forms of a word meet. The examples lie in an inverted index, in blocks
of similar ones, which also holds the largest weight of each term in each block.
These bound the cosine of all examples in a block, and blocks that cannot hold
one of the nearest are passed over.

The nearest examples vote. A vote weighs as much as the terms shared with the
example count for one of the labels, so a shared insult weighs more than a shared
topic. How often votes like these were right on the examples themselves, each
judged by the others, turns them into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import fold_of, free_name, table, written

# Labelled examples to learn from, at most about; a larger set is thinned by hash.
MOST_EXAMPLES = 2000
TERM_LETTERS = (4, 8)
NEIGHBOURS = 25
THRESHOLD = 0.3
# Examples in a block of the index, and blocks searched before the others are judged by their bounds.
BLOCK, FIRST_BLOCKS = 64, 4
# Weight of the share of toxic examples against the votes.
PRIOR_WEIGHT = 0.002
# Words whose terms a task remembers.
REMEMBERED = 100_000
EVIDENCE = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])
WORDS = re.compile(r"[^\W\d_]+").findall


def terms_of(word: str) -> set[int]:
    """A word's terms as numbers that are the same everywhere."""
    return {xxhash.xxh3_64_intdigest(word[:n].encode("utf-8", "surrogatepass")) for n in TERM_LETTERS}


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges given by their starts and sizes, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def bounds_of(numbers: np.ndarray, size: int) -> np.ndarray:
    """Where the runs of 0, 1, ... start in sorted numbers below ``size``, and their end."""
    return np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=size))])


class Examples:
    """Labelled examples as unit TF-IDF vectors in a block-max inverted index."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, hashes: list[np.ndarray], times: list[np.ndarray]):
        n, sizes = len(ids), np.array([len(h) for h in hashes], np.int64)
        self.hashes, terms = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_inverse=True)
        df = np.bincount(terms, minlength=len(self.hashes))
        # Examples whose most frequent terms are the same are alike in language; they come to lie together.
        often = [tuple(own[np.lexsort((own, -df[own]))][:6]) for own in np.split(terms, np.cumsum(sizes)[:-1])] if n else []
        order = np.array(sorted(range(n), key=lambda i: often[i]), np.int64)
        self.ids, self.toxic = ids[order], toxic[order].astype(np.float64)
        at = ranges((np.cumsum(sizes) - sizes)[order], sizes[order])
        self.terms, self.times = terms[at].astype(np.int32), np.concatenate([np.empty(0), *times])[at].astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        self.build()

    def __getstate__(self) -> dict:
        """Only what the index is built from travels to the tasks; each worker builds it once."""
        return {name: getattr(self, name) for name in ("ids", "toxic", "hashes", "terms", "times", "starts", "curve")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.build()

    def build(self) -> None:
        """The weights of terms and vectors, and the index."""
        n, terms, times = len(self.ids), self.terms.astype(np.int64), self.times
        df = np.bincount(terms, minlength=len(self.hashes))
        places = np.repeat(np.arange(n), np.diff(self.starts))
        self.share = (self.toxic.sum() + 0.5) / (n + 5)
        self.weights = np.log((1 + n) / (1 + df)) + 1
        bad, n_bad = np.bincount(terms, self.toxic[places], len(df)), self.toxic.sum()
        # How much of the labels a term explains, from 0 to 1: their squared correlation.
        apart = bad * (n - n_bad) - (df - bad) * n_bad
        self.lean = apart**2 / (max(1.0, n_bad) * max(1.0, n - n_bad) * df * np.maximum(1, n - df))

        parts = (1 + np.log(times)) * self.weights[terms]
        parts /= np.sqrt(np.bincount(places, parts**2, n))[places]
        # Postings are sorted by term; each block of examples that holds the term has an entry.
        entry, at = np.unique(terms * (n // BLOCK + 1) + places // BLOCK, return_inverse=True)
        term, block = np.divmod(entry, n // BLOCK + 1)
        self.entries = bounds_of(term, len(df))
        # Entries of frequent terms are stored side by side, since most texts read them.
        stored = np.argsort(-df[term], kind="stable")
        self.row = np.empty(len(entry), np.int64)
        self.row[stored] = np.arange(len(entry))
        self.block = block[stored].astype(np.int16)
        # An entry's postings, with a zero for each example of the block that lacks the term.
        self.held = np.zeros((len(entry), BLOCK), np.float32)
        self.held[self.row[at], places % BLOCK] = parts
        self.block_most = self.held.max(axis=1, initial=0)

        # Terms that tell no more of the labels than chance would have no part in the votes.
        tells = (n * self.lean >= 1)[terms]
        self.vote_terms, self.vote_parts = terms[tells], parts[tells]
        self.vote_starts = bounds_of(places[tells], n)
        # What each term of the text in hand tells of its label; 0 between texts.
        self.telling = np.zeros(len(df))

    def vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The unit TF-IDF weights of a text's terms."""
        weights = (1 + np.log(times)) * self.weights[terms]
        return weights / (np.sqrt((weights**2).sum()) or 1)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first; ``but`` is left out."""
        sizes = self.entries[terms + 1] - self.entries[terms]
        entries, own = self.row[ranges(self.entries[terms], sizes)], np.repeat(weights, sizes).astype(np.float32)
        blocks = self.block[entries]
        most = np.bincount(blocks, own * self.block_most[entries], len(self.ids) // BLOCK + 1)
        by_block = np.argsort(blocks, kind="stable")
        entries, own = entries[by_block], own[by_block]
        starts = bounds_of(blocks, len(most)).tolist()
        scores = np.zeros((len(most), BLOCK), np.float32)

        def search(chosen: np.ndarray) -> None:
            for block in chosen.nonzero()[0].tolist():
                inside = slice(starts[block], starts[block + 1])
                scores[block] = own[inside] @ self.held.take(entries[inside], axis=0)
            if but >= 0:
                scores[but // BLOCK, but % BLOCK] = 0

        done = np.zeros(len(most), bool)
        done[np.argsort(-most, kind="stable")[:FIRST_BLOCKS]] = True
        search(done)
        least = np.partition(scores, -k, axis=None)[-k] if scores.size > k else 0.0
        # A bound may fall below a cosine by a rounding error.
        rest = ~done & (most > 0) & (most >= least * (1 - 1e-5))
        if rest.any():
            search(rest)
        scores = scores.ravel()
        hit = np.flatnonzero(scores)
        if len(hit) > k:
            hit = hit[scores[hit] >= np.partition(scores[hit], -k)[-k]]
        top = hit[np.argsort(-scores[hit], kind="stable")[:k]]
        return top, scores[top]

    def vote(self, terms: np.ndarray, times: np.ndarray, but: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes, and the examples that voted with their cosines."""
        weights = self.vector(terms, times)
        places, cosines = self.nearest(terms, weights, but=but)
        if not len(places):
            return self.share, places, cosines
        telling = self.telling
        telling[terms] = weights * self.lean[terms]
        sizes = self.vote_starts[places + 1] - self.vote_starts[places]
        at = ranges(self.vote_starts[places], sizes)
        own = np.repeat(np.arange(len(places)), sizes)
        votes = np.bincount(own, telling[self.vote_terms[at]] * self.vote_parts[at], len(places))
        telling[terms] = 0
        return (votes @ self.toxic[places] + PRIOR_WEIGHT * self.share) / (votes.sum() + PRIOR_WEIGHT), places, cosines

    def own_vote(self, place: int) -> float:
        """The vote on an example by the others."""
        inside = slice(self.starts[place], self.starts[place + 1])
        terms = self.terms[inside]
        return self.vote(terms, self.times[inside], but=place)[0]

    def score(self, terms: np.ndarray, times: np.ndarray) -> tuple[float, list[tuple]]:
        """The probability that a text is toxic, and the nearest three examples as evidence."""
        vote, places, cosines = self.vote(terms, times)
        evidence = [(int(self.ids[p]), float(c), int(self.toxic[p])) for p, c in zip(places[:3], cosines[:3], strict=True)]
        return float(np.interp(vote, *self.curve)), evidence


def rising_curve(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Votes and the shares of toxic examples seen at them, which never fall as votes rise."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), toxic.tolist(), strict=True)):
        pools.append([label, 1, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    # Small pools lean towards the share of all examples.
    found = [(s / n, (t + 0.5 * share) / (n + 0.5)) for t, n, s in pools]
    return np.array([0.0, *(v for v, _ in found), 1.0]), np.maximum.accumulate([0.0, *(p for _, p in found), 1.0])


class Terms(dict):
    """The numbers of the known terms in each word, remembered by word."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.numbers = {h: i for i, h in enumerate(hashes.tolist())}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.numbers[t] for t in terms_of(word) if t in self.numbers)
        return found

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = chain.from_iterable(map(self.__getitem__, WORDS(text.lower())))
        return np.unique(np.fromiter(found, np.int64), return_counts=True)


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Examples:
    """Index labelled examples, and learn how far to trust their votes.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, toxic). Rows without id, text
    or label are passed over; an id with several labels is toxic if any says so.
    Examples beyond ``most_examples`` are thinned by a hash of their ids, so what
    the driver holds is bounded; equal texts count once.
    """
    spark = docs.sparkSession
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_examples / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about ``most_examples`` pairs of an id and a label.
    examples = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    examples = examples.groupBy(F.xxhash64("text").alias("key")).agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("toxic"), F.first("text").alias("text")
    )

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = []
            for text in batch["text"]:
                found = [t for word in WORDS(text.lower()) for t in terms_of(word)]
                counts.append(np.unique(np.array(found, np.uint64), return_counts=True))
            yield batch[["doc_id", "toxic"]].assign(terms=[t.tobytes() for t, _ in counts], times=[n.tobytes() for _, n in counts])

    rows = examples.mapInPandas(packed, "doc_id bigint, toxic int, terms binary, times binary")
    rows = written(rows, spark, "labelled-texts").orderBy("doc_id").collect()
    index = Examples(
        np.array([r["doc_id"] for r in rows], np.int64), np.array([r["toxic"] > 0 for r in rows], bool),
        [np.frombuffer(r["terms"], np.uint64) for r in rows], [np.frombuffer(r["times"], np.int64) for r in rows],
    )
    shipped = spark.sparkContext.broadcast(index)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": batch["id"], "vote": [shipped.value.own_vote(i) for i in batch["id"]]})

    votes = np.full(len(rows), index.share)
    for r in spark.range(len(rows)).mapInPandas(judge, "place bigint, vote double").collect():
        votes[r["place"]] = r["vote"]
    index.curve = rising_curve(votes, index.toxic, index.share)
    return index


def score_texts(docs: DataFrame, model: Examples, text_column: str = "text", prefix: str = "") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the nearest examples with cosine and label, to every row.

    The names may take a ``prefix`` where ``docs`` has them already. A null text
    counts as empty; a text without any known term gets the score of a vote that
    is split like all examples. Repeated rows are scored alike.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, evidence array<struct<doc_id:bigint,cosine:double,toxic:int>>")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        examples = shipped.value
        known = Terms(examples.hashes)
        for texts in batches:
            # One text at a time becomes a Python string, since a batch may hold many large ones.
            found = [examples.score(*known.count(t.as_py() or "")) for t in texts]
            evidence = pa.array([[dict(zip(EVIDENCE.names, e, strict=True)) for e in own] for _, own in found], pa.list_(EVIDENCE))
            yield pa.StructArray.from_arrays([pa.array([score for score, _ in found], pa.float64()), evidence], ["score", "evidence"])

    both = free_name(docs, "scored")
    scored = docs.withColumn(both, scores(F.col(text_column)))
    return scored.select(
        *docs.columns, F.col(both)["score"].alias(f"{prefix}score"), F.col(both)["evidence"].alias(f"{prefix}evidence")
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Rows kept out of learning, by a hash of their id."""
    return fold_of(id_column, 4) == 2


def learn_from(spark, folder: str) -> Examples:
    """Learn from the labelled documents of a folder that are not held out."""
    return learn(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was kept out of learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, learn_from(spark, folder))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence"
    )
