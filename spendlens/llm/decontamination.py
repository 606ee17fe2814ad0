"""Benchmark passages in documents, also where some words were changed.

Words are compared, lower-case and without punctuation.  The CGK embedding
turns edit distance into Hamming distance: a random walk reads a text and at
each step stays or moves on by a random bit of the word it stands on, so two
walks fall into step again after an edit.  Bits are sampled by reading the
word under the walk at a few random steps.  Every word of every document
starts a window, every word of a benchmark item too, and windows with equal
samples in some repetition are candidates.  An exact edit distance over the
whole item then decides.  Short items get more repetitions: as many as it takes
until ``RECALL`` of made-up items of that length, with as many edits as
allowed, become candidates.

The walk uses the same random bits again every ``PERIOD`` steps.  So the moves
of a period are one array, and longer walks take one look-up per period.

Items are a stated query set.  They are read in blocks of bounded size, each of
which is sent to the executors and compared with all documents.

Word-for-word copies are always found, by the exact window of an item's first
words.  Items of under ``MIN_WORDS`` words have no room for edits: all their
words must stand there, and each place counts.

NULL and empty texts hold no passage, NULL and empty items match nothing.  Equal
items and repeated rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructType

from spendlens.llm.words import ALNUM, Words, blocks, code_points, mixed, window_hashes

PERIOD = 4
MIN_WORDS = 8
RECALL = 0.98
#: By the least length of an item: the periods after which a walk is read.
SAMPLES = {MIN_WORDS: (0, 1, 2), 15: (0, 1, 2, 3), 24: (0, 1, 3, 5)}
_TURN = 0xC2B2AE3D27D4EB4F


def signatures(hashes: np.ndarray, table: int, lengths: list[int]) -> Iterator[np.ndarray]:
    """For each item length, the sampled words of a walk from each word on, as one hash."""
    n = len(hashes)
    bits = (hashes * np.uint64(pow(_TURN, table + 1, 1 << 64)) >> np.uint64(64 - PERIOD)).astype(np.uint8)
    bits[bits == 0] = 1  # a walk moves at least once a period
    bits[n - 1:] = 0  # and stays on the last word
    step = np.arange(n)
    for k in range(PERIOD):
        step += (bits >> k & 1)[step]
    for length in lengths:
        out, at, done = np.full(n, length, np.uint64), np.arange(n), 0
        for sample in SAMPLES[length]:
            for _ in range(sample - done):
                at = step[at]
            done = sample
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[at]
        yield mixed(out)


def sampled(words: int) -> tuple[int, int]:
    """The key of ``SAMPLES`` for an item of so many words, and how many of them start a walk.

    A walk moves about two words a period, and one that leaves its item finds nothing.
    """
    length = max(k for k in SAMPLES if k <= words)
    return length, words - 2 * SAMPLES[length][-1] + 1


@lru_cache(maxsize=None)
def repetitions(words: int, edits: int, recall: float = RECALL, trials: int = 500) -> int:
    """Repetitions until ``recall`` of made-up items with so many random edits are candidates."""
    rng = np.random.default_rng(words)
    length, starts = sampled(words)
    # other words follow each item and each copy
    items = rng.integers(1, 1 << 63, (trials, words + 32), dtype=np.uint64)
    copies = []
    for item in items[:, :words].tolist():
        for _ in range(edits):
            at, new = int(rng.integers(len(item))), [int(rng.integers(1, 1 << 63))]
            item[at:at + int(rng.integers(2))] = new if rng.integers(3) else []
        copies.append(item + rng.integers(1, 1 << 63, words + edits + 32 - len(item)).tolist())
    copies = np.array(copies, np.uint64)
    trial = mixed(np.arange(1, trials + 1, dtype=np.uint64))[:, None]
    found, table = np.zeros(trials, bool), 0
    while found.mean() < recall:
        walks, other = (next(signatures(w.ravel(), table, [length])).reshape(w.shape) ^ trial
                        for w in (items, copies))
        found |= np.isin(walks[:, :starts], other).any(axis=1)
        table += 1
    return table


def least_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and that part's end.

    Bit-parallel: the differences down a column of the distance matrix are the
    bits of two integers.
    """
    n = len(item)
    where: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    full, last = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score, best = full, 0, n, (n, 0)
    for end, word in enumerate(text.tolist(), 1):
        same = where.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same
        more, less = minus | ~(diagonal | plus), plus & diagonal
        score += bool(more & last) - bool(less & last)
        more, less, same = more << 1, less << 1, same | minus
        plus, minus = (less | ~(same | more)) & full, more & same & full
        if score < best[0]:
            best = (score, end)
    return best


class ItemIndex:
    """Benchmark items with the signatures of the windows that start at their words."""

    def __init__(self, items: list[tuple[object, str]], max_edits: float = 0.2,
                 id_type: DataType = LongType()) -> None:
        if not 0 <= max_edits <= 0.5:
            raise ValueError("max_edits is a share of an item's words, at most 0.5")
        self.ids, self.id_type = [i for i, _ in items], id_type
        texts = pa.array([(t or "").encode() for _, t in items], pa.binary())
        self.words: list[np.ndarray] = []
        #: By key of ``SAMPLES``, how many repetitions its items need.
        self.tables: dict[int, int] = {}
        rows = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for data, offsets in blocks(texts):
            words = Words(data, offsets, ALNUM, lower=True)
            self.words += np.split(words.hashes(), words.first[1:-1])
        self.edits = [int(max_edits * len(w)) if len(w) >= MIN_WORDS else 0 for w in self.words]
        for hashes, edits in zip(self.words, self.edits, strict=True):
            if edits:
                length, _ = sampled(len(hashes))
                # from 40 words on, more words only add chances
                needed = repetitions(min(len(hashes), 40), min(edits, int(max_edits * 40)))
                self.tables[length] = max(self.tables.get(length, 0), needed)
        for item, hashes in enumerate(self.words):
            if len(hashes):
                head = hashes[:MIN_WORDS]
                alone = Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), ALNUM)
                alone.text = np.zeros(len(head), np.int64)
                rows.append((window_hashes(alone, head, len(head))[0], np.array([item]), np.array([0])))
            if self.edits[item]:
                length, starts = sampled(len(hashes))
                for table in range(self.tables[length]):
                    sign, = signatures(hashes, table, [length])
                    rows.append((sign[:starts], np.full(starts, item), np.arange(starts)))
        sign, item, at = (np.concatenate(c) for c in zip(*rows, strict=True))
        order = np.argsort(sign)
        self.sign, self.item, self.at = sign[order], item[order].astype(np.int32), at[order].astype(np.int32)
        self.heads = sorted({min(len(w), MIN_WORDS) for w in self.words if len(w)})
        self.bits = max(16, int(len(sign)).bit_length() + 6)
        self.known = np.zeros(1 << self.bits, bool)
        self.known[self.sign >> np.uint64(64 - self.bits)] = True

    def _windows(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Signatures of a block's windows, with their first words unless all words start one."""
        for size in self.heads:
            yield window_hashes(words, hashes, size)
        for table in range(max(self.tables.values(), default=0)):
            for sign in signatures(hashes, table, [k for k, n in self.tables.items() if table < n]):
                yield sign, None

    def candidates(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Rows of text, item and the item's first word in the block, sorted, without repeats."""
        found = [np.zeros((0, 3), np.int64)]
        for sign, first in self._windows(words, hashes):
            at = np.flatnonzero(self.known[sign >> np.uint64(64 - self.bits)])
            low = np.searchsorted(self.sign, sign[at], "left")
            many = np.searchsorted(self.sign, sign[at], "right") - low
            at = np.repeat(at if first is None else first[at], many)
            row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            found.append(np.column_stack([words.text[at], self.item[row], at - self.at[row]]))
        return np.unique(np.concatenate(found), axis=0)

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """The words of a block; rows of text, item, first word, end and distance."""
        words = Words(data, offsets, ALNUM, lower=True)
        hashes, found = words.hashes(), []
        if not len(hashes):
            return words, np.zeros((0, 5), np.int64)
        before = (-1, -1, 0)
        for text, item, start in self.candidates(words, hashes).tolist():
            if before[:2] == (text, item) and start < before[2]:
                continue  # within the passage just found
            wanted = self.words[item]
            edits = self.edits[item]
            low = max(int(words.first[text]), start - edits)
            high = min(int(words.first[text + 1]), start + len(wanted) + edits)
            distance, end = least_distance(wanted, hashes[low:high])
            if distance <= edits:
                _, back = least_distance(wanted[::-1], hashes[low:low + end][::-1])
                found.append((text, item, low + end - back, low + end, distance))
                before = (text, item, low + end)
        return words, np.array(found, np.int64).reshape(-1, 5)


def item_indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 max_edits: float = 0.2, block_chars: int = 4_000_000) -> Iterator[ItemIndex]:
    """Indexes of the items, each over at most ``block_chars`` characters (or one item)."""
    block, size = [], 0
    id_type = benchmark.schema[id_col].dataType
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        if block and size + len(text or "") > block_chars:
            yield ItemIndex(block, max_edits, id_type)
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield ItemIndex(block, max_edits, id_type)


def leaked_passages(text: Column, index: ItemIndex) -> Column:
    """Passages of each whole text that are an item of ``index``, up to its share of edits."""
    passage = StructType().add("item_id", index.id_type)
    for name in ("start", "end", "edits"):
        passage = passage.add(name, IntegerType())
    kind = to_arrow_type(passage)

    @F.arrow_udf(ArrayType(passage))
    def passages(texts: pa.Array) -> pa.Array:
        counts, columns = [np.zeros(1, np.int64)], [[], [], [], []]
        for data, offsets in blocks(texts):
            words, found = index.passages(data, offsets)
            text, item, first, last, edits = found.T
            counts.append(np.bincount(text, minlength=len(words.count)))
            if len(found):
                columns[0] += [index.ids[i] for i in item]
                columns[1] += code_points(data, offsets, words.start[first], text).tolist()
                columns[2] += code_points(data, offsets, words.end[last - 1], text).tolist()
                columns[3] += edits.tolist()
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)],
                                       fields=list(kind)))

    return passages(text.cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", max_edits: float = 0.2) -> DataFrame:
    """``id, item_id, start, end, edits``: a row for each benchmark passage in a document.

    ``start`` and ``end`` are code points of the text; ``edits`` counts the
    words that were added, dropped or changed, at most ``max_edits`` of the
    item's length.
    """
    found = [docs.select(F.col(id_col).alias("id"),
                         F.explode(leaked_passages(F.col(text_col), index)).alias("found"))
             .select("id", "found.*")
             for index in item_indexes(benchmark, max_edits=max_edits)]
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  max_edits: float = 0.2) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in item_indexes(benchmark, max_edits=max_edits):
        docs = docs.where(F.size(leaked_passages(F.col(text_col), index)) == 0)
    return docs
