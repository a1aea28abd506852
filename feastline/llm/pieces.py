"""Encode texts with a SentencePiece merge vocabulary, and decode ids again.

A text becomes a run of symbols, one per character. An agenda holds every
adjacent pair of symbols that together form a piece of the vocabulary, ordered
by the piece's score and then by position; the best pair is merged and its new
neighbours join the agenda, until none is left. Symbols that are no pieces are
written as bytes.

No piece holds a blank mark after another character, so merges never cross
from one word into the next: words are encoded one by one and remembered. Each
word is compared with the sentencepiece library when it is first met.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import rows_of, table

BLANK = "▁"
# Words remembered by one worker; beyond it, the memory starts afresh.
REMEMBERED = 500_000
# Words of up to so many characters are merged many at once, longer ones on a heap.
SHORT = 40
NEVER = float("inf")
# Short words merged side by side, and characters of texts encoded together.
WORDS_AT_ONCE = 2048
CHARACTERS_AT_ONCE = 1_000_000
# Ids sent back to Spark at once.
IDS_PER_BATCH = 2_000_000


class Pairs:
    """The pairs of symbols that form a piece, as sorted numbers, with the cost and the symbol of each."""

    def __init__(self, costs: dict[str, float], ids: dict[str, int]):
        characters = {c for piece in costs for c in piece}
        self.names = sorted(characters | set(costs))
        number = {name: i for i, name in enumerate(self.names)}
        found = [
            (number[a] * len(self.names) + number[b], cost, number[piece])
            for piece, cost in costs.items() for at in range(1, len(piece))
            if (a := piece[:at]) in number and (b := piece[at:]) in number
        ]
        keys, costs_of, made = zip(*sorted(found), strict=True)
        # An entry that no pair equals ends the table.
        self.keys, self.costs = np.array([*keys, -1], np.int64), np.array([*costs_of, NEVER])
        self.made = np.array([*made, 0], np.int64)
        self.keys[-1] = np.iinfo(np.int64).max
        self.id_of = np.array([ids.get(name, -1) for name in self.names], np.int32)
        # Other characters are numbered below 0.
        self.of_character = -1 - np.arange(0x110000)
        self.of_character[[ord(c) for c in characters]] = [number[c] for c in characters]

    def look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of joining each two symbols, and what they become."""
        key = np.where((a >= 0) & (b >= 0), a * len(self.names) + b, -1)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.costs[at], NEVER), self.made[at]


class MergeVocabulary:
    """The pieces of a merge-type model, with encoding and decoding by them."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        n = lib.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(n)]
        self.ids = {lib.id_to_piece(i): i for i in range(n) if not special[i]}
        self.costs = {p: -lib.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        bytes_of = [b"" if s else lib.id_to_piece(i).replace(BLANK, " ").encode() for i, s in enumerate(special)]
        for b, i in enumerate(self.byte_ids):
            bytes_of[i] = bytes([b])
        self.bytes_of = pa.array(bytes_of, pa.binary())
        self.line_feed = np.array(self.library.encode("\n")[1:], np.int32).tobytes()
        if any(BLANK in p.lstrip(BLANK) for p in self.ids) or any("\n" in p for p in self.ids):
            raise ValueError("pieces of this vocabulary span words; it cannot be applied word by word")
        self.pairs = Pairs(self.costs, self.ids)
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def ids_of(self, symbols: Iterable[str]) -> list[int]:
        """The ids of symbols; one that is no piece is written as bytes."""
        out: list[int] = []
        for s in symbols:
            if s in self.ids:
                out.append(self.ids[s])
            else:
                out.extend(self.byte_ids[b] for b in s.encode())
        return out

    def merge_short(self, words: list[str]) -> Iterator[bytes]:
        """The packed ids of short words, of about one length, by merging each word's best-scored pairs first.

        Each row of ``agenda`` holds the costs of one word's adjacent pairs, in
        text order; its least entry comes next, in all words at once.
        """
        width, pairs = max(map(len, words)) + 1, self.pairs
        codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.int32)
        sizes = np.array([len(w) for w in words])
        symbols = pairs.of_character[codes].reshape(len(words), width)
        symbols[np.arange(width) >= sizes[:, None]] = -1
        agenda, made = pairs.look_up(symbols[:, :-1], symbols[:, 1:])
        out, open_ = symbols.copy(), np.arange(len(words))
        while len(open_):
            best = agenda.argmin(axis=1)
            rows = np.arange(len(open_))
            more = agenda[rows, best] < NEVER
            if not more.all():
                out[open_[~more], : symbols.shape[1]] = symbols[~more]
                open_, best, agenda, made, symbols = open_[more], best[more], agenda[more], made[more], symbols[more]
                rows = rows[: len(open_)]
                if not len(open_):
                    break
            symbols[rows, best] = made[rows, best]
            sizes[open_] -= 1
            # The second symbol of each pair goes, and its neighbours move up.
            places = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, places + (places > best[:, None]), 1)
            places = places[:-1]
            agenda, made = (np.take_along_axis(x, places + (places >= best[:, None]), 1) for x in (agenda, made))
            for at in (best - 1, best):
                inside = (at >= 0) & (at < agenda.shape[1])
                r, c = rows[inside], at[inside]
                agenda[r, c], made[r, c] = pairs.look_up(symbols[r, c], symbols[r, c + 1])
        ids = np.where(out >= 0, pairs.id_of[out], -1).astype(np.int32)
        inside = np.arange(width) < sizes[:, None]
        packed, ends = ids[inside].tobytes(), np.cumsum(sizes) * 4
        unknown = (inside & (ids < 0)).any(axis=1).tolist()
        for n, (start, end) in enumerate(zip((ends - sizes * 4).tolist(), ends.tolist(), strict=True)):
            if unknown[n]:
                names = [pairs.names[s] if s >= 0 else chr(-1 - s) for s in out[n, : sizes[n]].tolist()]
                yield array("i", self.ids_of(names)).tobytes()
            else:
                yield packed[start:end]

    def merge_long(self, word: str) -> bytes:
        """The packed ids of one word with the agenda on a heap; symbols that were merged away are left empty."""
        symbols = list(word)
        costs, last = self.costs, len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda = [(costs[pair], i, pair) for i in range(last - 1) if (pair := symbols[i] + symbols[i + 1]) in costs]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            # A pair is out of date once either symbol has been merged with another.
            if not symbols[i] or j >= last or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (right := pair + symbols[k]) in costs:
                    heapq.heappush(agenda, (costs[right], i, right))
            if (h := before[i]) >= 0 and (left := symbols[h] + pair) in costs:
                heapq.heappush(agenda, (costs[left], h, left))
        return array("i", self.ids_of(filter(None, symbols))).tobytes()

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words, and those for which the sentencepiece library gives others."""
        words.sort(key=len)
        short = bisect_right(words, SHORT, key=len)
        for start in range(0, short, WORDS_AT_ONCE):
            part = words[start : min(short, start + WORDS_AT_ONCE)]
            self.known.update(zip(part, self.merge_short(part), strict=True))
        self.known.update((w, self.merge_long(w)) for w in words[short:])
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start : start + WORDS_AT_ONCE]
            # No merge crosses a line feed, so many words are checked as one text.
            text = "".join(f"\n{w}" for w in part if w != "\n")
            line = self.line_feed
            own = b"".join(line + self.known[w] for w in part if w != "\n")
            if np.array(self.library.encode(text.replace(BLANK, " "))[1:], np.int32).tobytes() != own:
                self.compare(part)

    def compare(self, words: list[str]) -> None:
        """Note the words for which the sentencepiece library gives other ids."""
        # The library puts a blank mark before every text. A word that does not begin with
        # one is given a line feed to follow, which no merge crosses.
        texts = [w[1:].replace(BLANK, " ") if w[0] == BLANK else "\n" + w for w in words]
        for word, ids in zip(words, self.library.encode(texts, num_threads=1), strict=True):
            if word != BLANK and self.known[word] != np.array(ids[2 * (word[0] != BLANK) :], np.int32).tobytes():
                self.differing.add(word)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """The ids of each text, and whether the library agrees on all its words."""
        split = [WORD.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        met = set(chain.from_iterable(split))
        new = met.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, met
        if new:
            self.learn(list(new))
        return [
            (np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32), not self.differing or self.differing.isdisjoint(words))
            for words in split
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank that encoding puts first."""
        if not len(ids):
            return ""
        # The bytes of pieces taken in a row lie one after another.
        taken = self.bytes_of.take(pa.array(ids)).buffers()[2].to_pybytes().decode("utf-8", "replace")
        return taken[1:] if taken.startswith(" ") else taken


# A line feed, or a word with the blank marks before it, or blank marks alone.
WORD = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")


def groups_of(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows of (id, text) in groups whose texts have about ``CHARACTERS_AT_ONCE`` characters together."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[1])
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text they decode to.

    ``model_path`` names a merge-type SentencePiece model on the machine that
    plans the job; its bytes travel with the tasks. Returns the id column,
    ``ids``, ``decoded`` and ``agrees`` (whether the sentencepiece library gives
    the same ids for each word). One row comes back per row given: repeated
    rows repeat, a null text counts as empty, and an empty text has no ids. Any
    other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(shipped.value)
        keys: list = []
        found: list[np.ndarray] = []
        texts: list[str] = []
        agrees: list[bool] = []

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            columns = [pa.array(keys, kind), ids, pa.array(texts, pa.string()), pa.array(agrees)]
            return pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded", "agrees"])

        kind, held = None, 0
        for batch in batches:
            kind = batch.schema.field("id").type
            for group in groups_of(rows_of([batch], "id", "text")):
                keys += [key for key, _ in group]
                for ids, same in vocabulary.encode([text for _, text in group]):
                    found.append(ids)
                    texts.append(vocabulary.decode(ids))
                    agrees.append(same)
                    held += len(ids)
                if held > IDS_PER_BATCH:
                    yield packed()
                    keys, found, texts, agrees, held = [], [], [], [], 0
        if keys:
            yield packed()

    out = rows.mapInArrow(run, f"id {id_type}, ids array<int>, decoded string, agrees boolean")
    return out.withColumnRenamed("id", id_column)


def token_digests(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Per document: its token count, and digests of its ids and of the text they decode to.

    Without ``model_path``, the model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(table(spark, folder, "documents"), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )
