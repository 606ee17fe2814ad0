"""Removal of passages that occur earlier in the corpus.

Texts are cut into units: lines, and long lines further into segments of about
a dozen words.  A segment ends where a word's hash is the least among its
neighbours in the line, so a passage pasted into the middle of another line
is cut at the same words there.  Units are normalised to lower-case words
without punctuation and grouped by digest over the whole corpus.  The
occurrence with the smallest document id (NULL last), then text hash, then
position stays; runs of later occurrences that hold ``min_words`` words or
more are removed, and the removed spans keep their offsets in the original.

A few words that also stand inside another line are no repeated passage, but a
line that repeats a whole line is one whatever its length.  So lines of under
``min_words`` words are units once more, which equal only whole lines.

NULL and empty texts have no units and come back as they are.  Lines without a
word are layout and stay.  Fully repeated
rows count as one occurrence and get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import ALNUM, Words, blocks, code_points, mixed

REACH = 5
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_BACK = np.uint64(pow(0xC2B2AE3D27D4EB4F, -1, 1 << 64))


def unit_bounds(words: Words, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and whether it is a whole short line, for the units of a block in order."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    breaks = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(words.data == 10, out=breaks[1:])
    line = breaks[words.start] + words.text
    new = np.ones(n, bool)
    new[1:] = line[1:] != line[:-1]
    least = np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        apart = line[k:] != line[:n - k]
        least[k:] &= apart | (hashes[k:] < hashes[:n - k])
        least[:n - k] &= apart | (hashes[:n - k] <= hashes[k:])
    starts, lines = np.flatnonzero(new | least), np.flatnonzero(new)
    ends, line_ends = np.append(starts[1:], n), np.append(lines[1:], n)
    short = line_ends - lines < min_words
    first = np.concatenate([starts, lines[short]])
    order = np.argsort(first, kind="stable")
    return (first[order], np.concatenate([ends, line_ends[short]])[order],
            np.repeat([False, True], [len(starts), short.sum()])[order])


def _digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A hash of the words of each unit, and of whether it is a whole short line."""
    step = np.full(len(hashes) + 1, _STEP)
    back = np.full(len(hashes) + 1, _BACK)
    step[0] = back[0] = 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(step)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(back)[starts] + whole.astype(np.uint64))


def unit_digests(text: Column, min_words: int) -> Column:
    """The digests of each text's units, in order."""
    @F.arrow_udf("array<long>")
    def digests(texts: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for data, offsets in blocks(texts):
            words = Words(data, offsets, ALNUM, lower=True)
            hashes = words.hashes()
            starts, ends, whole = unit_bounds(words, hashes, min_words)
            if len(starts):
                values.append(_digests(hashes, starts, ends, whole))
            counts.append(np.bincount(words.text[starts], minlength=len(words.count)))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
            pa.array(np.concatenate(values).view(np.int64)))

    return digests(text.cast("binary"))


def _cut(text: bytes, repeated: list[int], min_words: int) -> tuple[str, list[dict]]:
    """The text without its repeated units, and what was removed."""
    data = np.frombuffer(text, np.uint8)
    offsets = np.array([0, len(data)])
    words = Words(data, offsets, ALNUM, lower=True)
    starts, ends, whole = unit_bounds(words, words.hashes(), min_words)
    again = np.zeros(len(starts), bool)
    again[repeated] = True
    gone = np.zeros(len(words.start) + 2, bool)  # by word, with one that stays on either side
    for start, end in zip(starts[again & ~whole], ends[again & ~whole], strict=True):
        gone[start + 1:end + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] < min_words]:
        gone[start + 1:end + 1] = False
    for start, end in zip(starts[again & whole], ends[again & whole], strict=True):
        gone[start + 1:end + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
    spans = [(int(words.start[first]), int(words.end[last - 1])) for first, last in edges]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    points = code_points(data, offsets, np.array(spans, np.int64).ravel(),
                         np.zeros(2 * len(spans), np.int64)).reshape(-1, 2).tolist()
    return (b"".join([*kept, text[at:]]).decode("utf-8", "replace"),
            [{"start": a, "end": b} for a, b in points])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 8) -> DataFrame:
    """``id, text, removed, kept_in`` for every document.

    ``text`` lacks what ``removed`` lists (``start``, ``end`` in code points of
    the original); ``kept_in`` has the ids of the documents that keep the first
    occurrences of its repeated units.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row"))
    units = keyed.select("id", "row", F.posexplode(unit_digests(F.col("text"), min_words)).alias("unit", "digest"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "unit")
    first = (units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    repeated = (units.join(first, "digest")
                .where((F.col("row") != F.col("first.row")) | (F.col("unit") != F.col("first.unit")))
                .groupBy("row").agg(F.collect_set("unit").alias("units"),
                                    F.array_sort(F.collect_set("first.id")).alias("kept_in")))

    @F.arrow_udf("struct<text:string,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, units: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts, units, strict=True):
            text, some = text.as_py(), some.as_py()
            if some:
                text, removed = _cut(text, some, min_words)
            else:
                text, removed = None if text is None else text.decode("utf-8", "replace"), []
            out.append({"text": text, "removed": removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    done = keyed.join(repeated, "row", "left").select(
        "id", cut(F.col("text").cast("binary"), "units").alias("cut"), "kept_in")
    return done.select("id", "cut.text", "cut.removed",
                       F.when(F.size("cut.removed") > 0, F.col("kept_in")).alias("kept_in"))
