"""Find credentials in texts with a trigram index in front of the patterns.

Each pattern is read once to derive which three-letter runs every match must
hold: a list of alternatives, each a set of trigrams that must all occur. The
index lists, for each trigram that some pattern needs, the texts that hold it.
Intersecting its postings gives the texts on which a pattern can match at all,
and only those are searched with it. A pattern without such trigrams (a bare run
of hexadecimal digits) is tried on every text.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import table


@dataclass(frozen=True)
class Rule:
    """A pattern to search for; of its matches, those count whose ``group`` has ``least`` characters.

    What a rule with ``block`` finds runs over many lines and is masked before other
    rules can replace a part of it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    block: bool = False


# What may stand between the lines of a key: blanks, escaped line ends, quotes, and marks of comments, citations or joined strings.
_BETWEEN = r"""(?:\\[nrt]|[\s"'>#*|,;+])"""
# All up to the END line. Where that is missing: header fields, then long runs of base64 and lines
# of nothing else, and the shorter run that may end a key whose lines were joined.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}*+(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++)*+"
    rf"(?:{_BETWEEN}*+[A-Za-z0-9+/]{{16,}}+=*+(?:(?<!=)\x20++[A-Za-z0-9+/]++=*+)?+"
    rf"|(?:\\[nr]|[\r\n]){_BETWEEN}*+[A-Za-z0-9+/]++=*+(?=[\x20\t\"',;]*+(?:[\r\n\\]|$)))*+)"
)

# The first three are the base rules; the rest are formats that providers publish for their keys.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", PRIVATE_KEY, block=True),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
# Alternatives kept while deriving trigrams; a pattern with more is treated as unknown text there.
MOST_ALTERNATIVES = 64
PLACED = "array<struct<start:bigint,rank:int,end:bigint,kind:string,counts:boolean>>"


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match holds whole; None if a match may hold none.

    The parsed pattern is followed from left to right with the strings that may
    have been read so far; wherever the text is not known, the literal run ends.
    """
    runs: list[tuple[tuple[str, ...], str]] = [((), "")]

    def follow(items, state):
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                state = [(done, run + chr(value).lower()) for done, run in state]
            elif name == "SUBPATTERN":
                state = follow(value[-1], state)
            elif name == "BRANCH":
                state = [s for branch in value[1] for s in follow(branch, state)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
                state = state + follow(value[2], state)
            elif name == "AT":
                continue
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                state = [((*done, run), "") for done, run in follow(value[2], state)]
            else:
                state = [((*done, run), "") for done, run in state]
            state = list(dict.fromkeys(state))
            if len(state) > MOST_ALTERNATIVES:
                state = [((), "")]
        return state

    found = []
    for done, run in follow(re._parser.parse(pattern), runs):
        grams = frozenset(t[i : i + 3] for t in (*done, run) for i in range(len(t) - 2) if t[i : i + 3].isascii())
        if not grams:
            return None
        found.append(grams)
    # An alternative that asks for more than another adds no texts.
    return [g for g in dict.fromkeys(found) if not any(h < g for h in found)]


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row (trigram, key) for each of ``trigrams`` that the text of a key holds in any case."""
    folded = texts.select("key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("key", F.explode(held).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each text that some indexed rule may match: its key and the ranks of those rules."""
    needs = {rank: required_trigrams(r.pattern) for rank, r in enumerate(rules)}
    clauses = [(rank, n, grams) for rank, alternatives in needs.items() for n, grams in enumerate(alternatives or ())]
    trigrams = sorted({g for _, _, grams in clauses for g in grams})
    terms = F.array(
        *[
            F.struct(F.lit(g).alias("trigram"), F.lit(rank).alias("rank"), F.lit(n).alias("clause"),
                     F.lit(1 << bit).cast("bigint").alias("bit"), F.lit((1 << len(grams)) - 1).cast("bigint").alias("whole"))
            for rank, n, grams in clauses
            for bit, g in enumerate(sorted(grams))
        ]
    )
    # As long as the rules are, whatever the texts.
    query = texts.sparkSession.range(1).select(F.inline(terms))
    hits = postings(texts, trigrams).join(F.broadcast(query), "trigram")
    # Bits of one text's trigrams are joined before they are shuffled, and repeated rows change nothing.
    full = hits.groupBy("key", "rank", "clause", "whole").agg(F.bit_or("bit").alias("bits")).where("bits = whole")
    return full.groupBy("key").agg(F.collect_set("rank").alias("ranks"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    A sum over n numbers that is built place by place copies all earlier places
    each time, so the array is summed in about sqrt(n) parts of equal length.
    """

    def running(values: Column) -> Column:
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(values, start, lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    def summed(values: Column) -> Column:
        side = F.ceil(F.sqrt(F.size(values))).cast("int")
        cut = F.transform(F.sequence(F.lit(0), side), lambda i: running(F.slice(values, i * side + 1, side)))
        return bound(cut, joined)

    def joined(parts: Column) -> Column:
        before = running(F.transform(parts, lambda part: F.element_at(part, -1)))
        moved = F.zip_with(
            parts, F.slice(before, F.lit(1), F.size(parts)),
            lambda part, base: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda x: x + base),
        )
        return F.flatten(moved)

    return bound(numbers, summed)


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Where a rule matches a text: positions in code points, end exclusive."""
    pairs = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda gap, hit: F.struct(
            F.char_length(gap).cast("bigint").alias("gap"),
            F.coalesce(F.char_length(hit), F.lit(0)).cast("bigint").alias("hit"),
            (F.char_length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least).alias("counts"),
        ),
    )

    def span(x: Column, before: Column) -> Column:
        start = before + x["gap"]
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + x["hit"]).alias("end"), F.lit(rule.kind).alias("kind"),
            x["counts"].alias("counts"),
        )

    # The text between matches and the matches themselves add up to each match's place.
    placed = bound(pairs, lambda p: F.zip_with(p, sums_before(F.transform(p, lambda x: x["gap"] + x["hit"])), span))
    return F.filter(placed, lambda s: s["counts"])


def with_ranks(docs: DataFrame, id_column: str, text_column: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows (row, id, text, ranks): ``row`` holds the columns given, ``ranks`` lists the rules to try on the text."""
    texts = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text_column]).alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    # The key only narrows the search: texts that shared one would be searched in vain, not missed.
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    scanned = [rank for rank, r in enumerate(rules) if required_trigrams(r.pattern) is None]
    ranks = F.concat(F.coalesce("ranks", F.array().cast("array<int>")), F.array(*map(F.lit, scanned)).cast("array<int>"))
    return texts.join(candidates(texts, rules), "key", "left").select("row", "id", "text", ranks.alias("ranks"))


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Every match of every rule in every text.

    Returns the id column and ``secrets``, an array of (start, rank, end, kind)
    ordered by start and then by the rule's place in ``rules``; positions count
    code points and ends are exclusive. Matches of one rule do not overlap, those
    of different rules may. One row comes back per row given: repeated rows
    repeat, and null or empty texts have an empty array. Other columns are
    ignored.
    """
    rows = with_ranks(docs, id_column, text_column, rules)
    none = F.array().cast(PLACED)
    tried = [
        F.when(F.array_contains("ranks", rank) & F.col("text").rlike(r.pattern), matches(F.col("text"), r, rank)).otherwise(none)
        for rank, r in enumerate(rules)
    ]
    spans = F.transform(F.array_sort(F.concat(*tried)), lambda s: s.dropFields("counts"))
    return rows.select(F.col("id").alias(id_column), spans.alias("secrets"))


def redacted(text: Column, rule: Rule) -> Column:
    """A text with what one rule finds replaced by the rule's kind in brackets."""

    def pasted(gap: Column, hit: Column) -> Column:
        counts = F.char_length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least
        return F.concat(gap, F.when(hit.isNull(), "").when(counts, f"[{rule.kind}]").otherwise(hit))

    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, rule.pattern, -1), found, pasted), "")


def mask_column(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES, length_column: str = "n_chars"
) -> DataFrame:
    """The rows given, with each secret in the text replaced by its kind in square brackets.

    Rules apply one after another, those for whole blocks first, so what an
    earlier rule replaced is not matched again. Null texts come back empty, and ``length_column``, if there is
    one, is brought up to date. Other columns stay as they are.
    """
    rows = with_ranks(docs, id_column, text_column, rules)
    for rank, r in sorted(enumerate(rules), key=lambda ranked: not ranked[1].block):
        found = F.array_contains("ranks", rank) & F.col("text").rlike(r.pattern)
        rows = rows.withColumn("text", F.when(found, redacted(F.col("text"), r)).otherwise(F.col("text")))
    new = {text_column: F.col("text"), length_column: F.char_length("text").cast("bigint")}
    return rows.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def secret_spans(spark, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and where all its secrets lie."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
