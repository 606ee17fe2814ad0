"""Mixing sources to target weights, in words.

The mix has as many words as the corpus.  Sources share them by weight, but a
document is used at most ``max_repeats`` times, so a source's target stops
there and the excess is shared again by weight.

Whole passes over a source come first.  What is left of its target is a
subset-sum problem: documents are counted by exact length, every length gets
its proportional share, and the rest is shared again over the lengths that
still fit.  Once at most ``CAPACITY`` words are left, a bounded-knapsack dynamic
programme fills them; more than that stay open only where every unused document
is longer than the gap.  A seeded hash then picks that many documents of each
length.  Only counts by length, which do not grow with the corpus, meet in one
task; a length with very many documents is spread over hash buckets.

NULL and empty texts have size 0 and are taken 0 words of.  Documents without a
source are a source of their own, ordered last.  Repeated rows are documents
of their own; if only some of them are used, which ones makes no difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import ranks_within
from spendlens.session import materialize

CAPACITY = 20_000


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come near ``budget``.

    ``budget`` is at most the words of all documents.  Lengths are positive.
    """
    chosen, left = np.zeros_like(counts), budget
    while True:
        free = np.where(lengths <= left, counts - chosen, 0)
        total = int((lengths * free).sum())
        if total <= left:
            return chosen + free
        share = np.floor(free * (left / total)).astype(np.int64)
        chosen += share
        left -= int((lengths * share).sum())
        for k in np.argsort(-lengths, kind="stable"):
            if left <= CAPACITY:
                break
            if lengths[k] <= left and chosen[k] < counts[k]:
                chosen[k] += 1
                left -= int(lengths[k])
        if left <= CAPACITY:
            break
    if left <= 0:
        return chosen
    # items of 1, 2, 4, ... documents of a length make up every number of them
    items, reached = [], np.zeros(left + 1, bool)
    by = np.full(left + 1, -1)
    reached[0] = True
    for k in np.flatnonzero((lengths <= left) & (chosen < counts)):
        free, many = min(int(counts[k] - chosen[k]), left // int(lengths[k])), 1
        while free and not reached[left]:
            many = min(many, free)
            weight = many * int(lengths[k])
            if weight <= left:
                new = np.flatnonzero(reached[:left + 1 - weight] & ~reached[weight:]) + weight
                by[new] = len(items)
                reached[new] = True
                items.append((k, many, weight))
            free -= many
            many *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, many, weight = items[by[at]]
        chosen[k] += many
        at -= weight
    return chosen


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``origin, source_size, target``: ``weights`` repeat over the sources in their order."""
    placed = ranks_within(sizes.withColumn("all", F.lit(1)), "all", ["origin"])
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    placed = materialize(placed.select(
        "origin", "source_size", F.get(cycle, F.pmod(F.col("rank") - 1, F.lit(len(weights)))).alias("weight")))
    limit = F.col("source_size") * max_repeats
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    # the level rises as long as more sources reach their limit
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = limit <= F.col("weight") * before
        row = placed.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (total - row[0]) / row[1] if row[1] else before
    return placed.select("origin", "source_size",
                         F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``id, row, size, source_size, target, repeats, taken`` of every document.

    ``repeats`` says how often the mix uses the document and ``taken`` how many
    words that gives.  ``row`` is a hash of id and text.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
        # names sort as they are, and after all of them those without one
        F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("t")).alias("origin"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", F.xxhash64("row", F.lit(seed))))
    buckets = max(1, math.isqrt(sized.count()))
    bucket = F.pmod("draw", F.lit(buckets)).alias("bucket")
    cells = materialize(sized.groupBy("origin", "size", bucket).agg(F.count(F.lit(1)).alias("n")))
    targets = materialize(source_targets(
        cells.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")  # rows arrive in any order
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = int(target // size) if size else 0
        some = fill_budget(group["size"].to_numpy(), group["n"].to_numpy(), round(target - passes * size))
        return pd.DataFrame({"origin": group["origin"], "size": group["size"], "passes": passes, "some": some})

    lengths = cells.where("size > 0").groupBy("origin", "size").agg(F.sum("n").alias("n"))
    plans = (lengths.join(targets, "origin").groupBy("origin")
             .applyInPandas(plan, "origin string, size long, passes long, some long"))
    earlier = Window.partitionBy("origin", "size").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    quotas = (cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(plans, ["origin", "size"])
              .select("origin", "size", "bucket", "passes", (F.col("some") - F.col("earlier")).alias("quota")))
    drawn = F.row_number().over(Window.partitionBy("origin", "size", "bucket").orderBy("draw", "row"))
    used = (sized.withColumn("bucket", bucket).join(quotas, ["origin", "size", "bucket"], "left")
            .withColumn("repeats", F.coalesce(
                F.col("passes") + F.when(drawn <= F.col("quota"), 1).otherwise(0), F.lit(0))))
    return used.join(targets, "origin").select(
        "id", "row", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The documents that the mix uses, with the column ``repeats``.

    Equal rows become one row whose ``repeats`` is their sum.
    """
    key = "mixing_key"
    used = (mix_sources(docs, id_col, text_col, source_col, weights, max_repeats, seed)
            .groupBy(F.col("row").alias(key)).agg(F.sum("repeats").alias("mixing_repeats"))
            .where("mixing_repeats > 0"))
    return (docs.withColumn(key, F.xxhash64(id_col, text_col)).dropDuplicates([key]).join(used, key)
            .withColumn("repeats", F.col("mixing_repeats")).drop(key, "mixing_repeats"))
