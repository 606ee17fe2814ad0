"""Encoding texts as the tokens of a byte-pair vocabulary, and decoding them.

The vocabulary is a file of the ``tokenizers`` library; results equal what the
library returns for the whole text.

One long text would keep one task busy long after the others are done, and
nothing says where it may be cut: pairs merge across any place inside a word,
and a word can be as long as the text.  So texts over ``PIECE`` characters are
encoded as a tree.  Their pieces, halves of halves, are encoded in parallel as
if each stood alone, and joined two by two.  At each join a window of text
around it is encoded again.  It grows until it starts with a token that the
left side has at the same place and ends with one of the right side's.  Whether
two neighbouring tokens can stand beside each other depends on these two only,
so the tokens of the left side, the window and the right side are then those of
the whole.

NULL and empty texts have no tokens.  Equal texts have equal tokens.  The names
of special tokens in a text stand for these tokens, as in the library.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

PIECE = 1 << 16
#: Characters on each side of a join in the first window.
REACH = 32
#: Bytes of text that are encoded in one call, and about the bytes of words whose tokens a task remembers.
BLOCK, WORD_TABLE = 1 << 20, 1 << 25


@lru_cache(maxsize=4)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordTable:
    """Tokens of the words met so far, for vocabularies whose tokens end at white space.

    Most words of a text have been met before, and looking them up is far
    cheaper than encoding them again.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.number, self.size = Numbers(), 0
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, words: list[str]) -> None:
        """Add the tokens of words, many of which are encoded as one text."""
        ids, many = [self.ids], []
        groups = [words[k:k + 500] for k in range(0, len(words), 500)]
        for group, found in zip(groups, self.tokenizer.encode_batch(list(map(" ".join, groups)), add_special_tokens=False),
                                strict=True):
            begins = np.cumsum([0, *(len(w) + 1 for w in group)])
            at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            many.append(np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(group)))
            ids.append(np.array(found.ids, np.int32))
        self.ids = np.concatenate(ids)
        self.start = np.append(self.start, self.start[-1] + np.cumsum(np.concatenate(many)))

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts in a row, and how many each text has."""
        if self.size > WORD_TABLE:
            self.clear()
        known, number, words = len(self.number), self.number.__getitem__, [0]
        found = []
        for text in texts:
            found += map(number, text.split())
            words.append(len(found))
        if len(self.number) > known:
            new = list(islice(reversed(self.number), len(self.number) - known))[::-1]
            self.size += sum(map(len, new)) + 100 * len(new)
            self._encode([w.decode() for w in new])
        word = np.array(found, np.int64)
        many = self.start[word + 1] - self.start[word]
        ends = np.append(0, np.cumsum(many))
        place = np.arange(ends[-1]) + np.repeat(self.start[word] - ends[:-1], many)
        return self.ids[place], np.diff(ends[words])


@lru_cache(maxsize=4)
def _word_table(vocabulary: str) -> WordTable | None:
    """None if white space is part of tokens, or just vanishes between them."""
    tokenizer = _tokenizer(vocabulary)
    apart, *alone = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("t h", "t", "h", " \t\n"))
    return WordTable(tokenizer) if apart == alone[0] + alone[1] and not alone[2] else None


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Runs of texts of about ``BLOCK`` bytes in all; NULL is empty."""
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows]), pa.int32()))


def _decoded(tokenizer: Tokenizer, lists: pa.ListArray) -> pa.Array:
    ends = np.cumsum(np.append(0, lists.value_lengths().fill_null(0)))
    ids = lists.flatten().to_numpy()
    return pa.array([tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in pairwise(ends)],
                    pa.string())


# -- joining pieces ------------------------------------------------------------

class Piece(NamedTuple):
    """A text and its tokens, each with the characters that it stands for."""

    text: str
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray


def encoded(tokenizer: Tokenizer, text: str) -> Piece:
    found = tokenizer.encode(text, add_special_tokens=False)
    places = np.fromiter(chain.from_iterable(found.offsets), np.int32, 2 * len(found.ids)).reshape(-1, 2)
    return Piece(text, np.array(found.ids, np.int32), places[:, 0], places[:, 1])


def is_apart(text: str, at: int) -> bool:
    """False where characters on both sides combine into one."""
    if at <= 0 or at >= len(text):
        return True
    before, after = text[max(at - 4, 0):at], text[at:at + 4]
    whole, *parts = (unicodedata.normalize("NFC", t) for t in (before + after, before, after))
    return not unicodedata.combining(text[at]) and whole == "".join(parts)


def cuts(text: str, piece: int) -> list[str]:
    """Halves of halves of a text, until none is longer than ``piece`` if it can be cut."""
    at = len(text) // 2
    while at and not is_apart(text, at):
        at -= 1
    if len(text) <= piece or not at:
        return [text]
    return cuts(text[:at], piece) + cuts(text[at:], piece)


def _alone(piece: Piece, first: int, last: int) -> dict[tuple[int, int, int], int]:
    """Tokens ``first`` to ``last`` by id and place, without those that share a character."""
    skip = max(first - 1, 0)
    ids, start, end = (column[skip:last + 1].tolist() for column in piece[1:])
    return {(ids[k], start[k], end[k]): k + skip for k in range(first - skip, last - skip)
            if (k == 0 or end[k - 1] <= start[k]) and (k == len(ids) - 1 or start[k + 1] >= end[k])}


def joined(tokenizer: Tokenizer, left: Piece, right: Piece) -> Piece:
    """The tokens of two neighbouring texts as one."""
    text, cut, reach = left.text + right.text, len(left.text), REACH
    right = Piece(right.text, right.ids, right.start + cut, right.end + cut)
    while True:
        low, high = max(cut - reach, 0), min(cut + reach, len(text))
        while not is_apart(text, low):
            low -= 1
        while not is_apart(text, high):
            high += 1
        window = encoded(tokenizer, text[low:high])
        window = Piece(window.text, window.ids, window.start + low, window.end + low)
        here = _alone(window, 0, len(window.ids))
        before = _alone(left, int(np.searchsorted(left.start, low)), len(left.ids)) if low else {}
        after = _alone(right, 0, int(np.searchsorted(right.end, high, "right"))) if high < len(text) else {}
        opens = next((token for token in here if token in before), None)
        closes = next((token for token in reversed(here) if token in after), None)
        if (opens or not low) and (closes or high == len(text)):
            a, i = (before[opens], here[opens]) if opens else (0, 0)
            j, b = (here[closes], after[closes]) if closes else (len(window.ids), len(right.ids))
            return Piece(text, *(np.concatenate([x[:a], y[i:j], z[b:]])
                                 for x, y, z in zip(left[1:], window[1:], right[1:], strict=True)))
        reach *= 2


def join_all(tokenizer: Tokenizer, pieces: list[Piece]) -> Piece:
    """Join neighbours, then neighbours of those, until one piece is left."""
    while len(pieces) > 1:
        pairs = zip(pieces[::2], pieces[1::2], strict=False)
        pieces = [joined(tokenizer, a, b) for a, b in pairs] + pieces[len(pieces) // 2 * 2:]
    return pieces[0]


# -- tables --------------------------------------------------------------------

RESULT = "tokens array<int>, decoded string"


def _encode_whole(rows: DataFrame, vocabulary: str, round_trip: bool) -> DataFrame:
    """``id, tokens`` and perhaps ``decoded`` of rows ``id, text``."""
    def encode(batches):
        tokenizer, table = _tokenizer(vocabulary), _word_table(vocabulary)
        for batch in batches:
            first = 0
            for block in _blocks(batch.column(1)):
                if table:
                    ids, many = table.tokens(block)
                else:
                    found = tokenizer.encode_batch_fast([t.decode() for t in block], add_special_tokens=False)
                    many = [len(e.ids) for e in found]
                    ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
                ends = pa.array(np.append(0, np.cumsum(many)), pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))
                columns = [batch.column(0).slice(first, len(block)), tokens]
                if round_trip:
                    columns.append(_decoded(tokenizer, tokens))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                first += len(block)

    schema = StructType([rows.schema["id"], *StructType.fromDDL(RESULT).fields[:2 if round_trip else 1]])
    return rows.mapInArrow(encode, schema)


def _encode_long(texts: DataFrame, vocabulary: str, round_trip: bool, piece: int) -> DataFrame:
    """``key, found`` of different texts (``key, text``), encoded in pieces."""
    @F.arrow_udf("array<string>")
    def halves(texts: pa.Array) -> pa.Array:
        return pa.array([cuts(t.as_py(), piece) for t in texts], pa.list_(pa.string()))

    @F.arrow_udf("struct<ids:array<int>,start:array<int>,end:array<int>>")
    def places(texts: pa.Array) -> pa.Array:
        found = [encoded(_tokenizer(vocabulary), t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [_lists([p[k] for p in found]) for k in (1, 2, 3)], ["ids", "start", "end"])

    @F.arrow_udf(f"struct<{RESULT}>")
    def whole(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            at, text, places = row.values.flatten()
            columns = [[row.values.to_numpy() for row in column] for column in places.flatten()]
            order = np.argsort(at.to_numpy())
            pieces = [Piece(text[int(k)].as_py(), *(column[k] for column in columns)) for k in order]
            found.append(join_all(_tokenizer(vocabulary), pieces).ids)
        tokens = _lists(found)
        back = _decoded(_tokenizer(vocabulary), tokens) if round_trip else pa.nulls(len(tokens), pa.string())
        return pa.StructArray.from_arrays([tokens, back], ["tokens", "decoded"])

    pieces = texts.select("key", F.posexplode(halves("text")).alias("at", "text")).repartition("key", "at")
    return (pieces.select("key", F.struct("at", "text", places("text").alias("found")).alias("piece"))
            .groupBy("key").agg(F.collect_list("piece").alias("pieces")).select("key", whole("pieces").alias("found")))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 round_trip: bool = False, piece: int = PIECE) -> DataFrame:
    """``id, tokens`` for each row; ``vocabulary`` is the content of the file.

    A ``round_trip`` adds ``decoded``, the text that the tokens stand for.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > piece, F.lit(False))
    long = rows.where(is_long).withColumn("key", F.sha2(F.col("text").cast("binary"), 256))
    found = _encode_long(long.select("key", "text").dropDuplicates(["key"]), vocabulary, round_trip, piece)
    short = _encode_whole(rows.where(~is_long), vocabulary, round_trip)
    return short.unionByName(long.select("id", "key").join(found, "key").select("id", "found.*").select(short.columns))


def decode_tokens(tokens: Column, vocabulary: str) -> Column:
    """The text of each list of tokens, special ones included; NULL gives an empty text."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return _decoded(_tokenizer(vocabulary), rows)

    return text(tokens)
