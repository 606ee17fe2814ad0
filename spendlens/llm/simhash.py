"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint has 64 bits: a bit is set if it is set in over half of the
XXH64 hashes (seed 42) of the text's word shingles.  Two documents are linked
if their fingerprints differ in at most ``max_bits`` bits, and a group is all
that links connect.

Candidates come from a pigeonring filter.  The fingerprint is a ring of four
16-bit segments.  If two differ in at most 3 bits, then from some segment on
every chain of consecutive segments stays within its share of the budget: no
differing bit in the first, at most 1 in the first two, at most 2 in the first
three.  Of the four bytes that follow the equal segment, two are then equal
too, one of them among the first two.  So pairs meet under one of 20 keys of
32 equal bits, and the chain test and the full Hamming distance decide.

Documents with one fingerprint count as one node, so exact copies cost
nothing.  A key shared by many fingerprints is split into pairs of blocks,
each compared by a task of its own that reports one spanning forest of the
links it finds, never all pairs.

NULL texts and texts without words have fingerprint 0 and are linked like any
other.  Repeated rows get equal results.  Rows with a NULL id take part, but
name a group only if it has no other id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.session import materialize

BLOCK = 512


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(size, len(words)))), strict=False)
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = b"".join([digest(join(shingle), 42) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    set_bits = 2 * bits.sum(0, dtype=np.int64) > len(bits)
    return int(np.packbits(set_bits).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of each whole text, as a long."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(text.cast("binary"))


def chain_keys(fp: Column) -> Column:
    """The 20 keys of 32 bits under which fingerprints within 3 bits meet."""
    def bits(at: int, width: int) -> Column:
        turned = F.shiftrightunsigned(fp, (64 - at - width) % 64)
        return turned.bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    keys = []
    for segment in range(4):
        following = [(16 * segment + 16 + 8 * k) % 64 for k in range(4)]
        for a, b in ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3)):
            keys.append(F.lit(len(keys) << 32).cast("long")
                        + F.shiftleft(bits(16 * segment, 16), 16)
                        + F.shiftleft(bits(following[a], 8), 8) + bits(following[b], 8))
    return F.array(*keys)


def in_budget(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """The pigeonring test, then the Hamming distance, of XORed fingerprints."""
    near = np.zeros(len(differing), bool)
    first_three = []
    for segment in range(4):
        mask = np.uint64(0xFFFF << (48 - 16 * segment))
        first_three.append(np.bitwise_count(differing & mask))
    for s in range(4):
        one, two, three = (first_three[(s + k) % 4] for k in range(3))
        near |= (one == 0) & (one + two <= 1) & (one + two + three <= 2)
    at = np.flatnonzero(near)
    near[at] = np.bitwise_count(differing[at]) <= max_bits
    return near


def _forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two blocks (or within one)."""
    nodes = np.unique(np.concatenate([left, right]))
    group = np.arange(len(nodes))
    at, found = np.searchsorted(nodes, right), []
    for x in left:
        here = int(np.searchsorted(nodes, x))
        near = at[in_budget(right ^ x, max_bits)]
        for g, k in zip(*np.unique(group[near], return_index=True), strict=True):
            if g != group[here]:
                found.append((int(x), int(nodes[near[k]])))
                group[group == g] = group[here]
    return found


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row for each different fingerprint, in column ``fp``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the candidate keys hold for at most 3 differing bits")
    keyed = prints.select("fp", F.explode(chain_keys(F.col("fp"))).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    # A member of block x is compared within the pairs (x, y) of blocks, for all y.
    placed = (keyed.join(crowded, "key")
              .withColumn("x", F.pmod(F.xxhash64("fp", "key"), blocks).cast("int"))
              .withColumn("y", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("key", "fp", (F.col("x") <= F.col("y")).alias("low"), F.col("x") == F.col("y"),
                      F.least("x", "y").alias("p"), F.greatest("x", "y").alias("q")))
    met = (placed.groupBy("key", "p", "q")
           .agg(F.collect_list(F.when(F.col("low"), F.col("fp"))).alias("left"),
                F.collect_list(F.when(~F.col("low") | (F.col("p") == F.col("q")), F.col("fp")))
                .alias("right"))
           .select("left", "right"))

    def compare(batches):
        for batch in batches:
            sides = []
            for column in (batch.column(0), batch.column(1)):
                sides.append((column.flatten().to_numpy().view(np.uint64),
                              np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])))
            (a, i), (b, j) = sides
            size = np.diff(i)
            pair = np.flatnonzero((size == 2) & (np.diff(j) == 2))
            one, two = a[i[pair]], a[i[pair] + 1]
            near = in_budget(one ^ two, max_bits)
            found = [(one[near], two[near])]
            for k in np.flatnonzero((size != 2) | (np.diff(j) != 2)):
                links = _forest(a[i[k]:i[k + 1]], b[j[k]:j[k + 1]], max_bits)
                if links:
                    found.append(tuple(np.array(links, np.uint64).T))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)],
                ["a", "b"])

    return met.mapInArrow(compare, "a long, b long").where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id, row, fp, component, component_id`` of every document.

    ``component`` is the smallest fingerprint, and ``component_id`` the smallest
    id, in the group that links connect.  ``row`` is a hash of id and text.
    """
    prints = materialize(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
        fingerprint(F.col(text_col), shingle_words).alias("fp")))
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("low")))
    groups = connected_components(linked_fingerprints(nodes.select("fp"), max_bits))
    named = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(named.join(names, "component").drop("low"), "fp").select(
        "id", "row", "fp", "component", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest id stays.

    A NULL id ranks last; equal ids are told apart by a hash of the text.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    key = "near_duplicate_key"
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    stay = groups.groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias(key))
    return (docs.withColumn(key, F.xxhash64(id_col, text_col)).join(stay, key, "left_semi")
            .dropDuplicates([key]).select(docs.columns))
