"""Document quality learned from preference pairs (Bradley-Terry).

A document's score is a weighted sum of features of its whole text.  The
weights make documents labelled good win against documents labelled bad:
logistic loss on the feature differences of pairs.  The score at the quantile
that splits the training documents as their labels do becomes the threshold,
and scores are mapped to (0, 1) so that this threshold is ``CUT``.

NULL and empty texts have all features 0 and get the score of such a text.
Repeated rows get equal scores.  Without labels of both kinds there is nothing
to learn, and every document scores 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import exact_quantiles, ranks_within
from spendlens.llm.words import (
    FIRST_BYTE, NOT_SPACE, Words, blocks, distinct_words, repeated_lines, repeated_window_words,
)
from spendlens.session import materialize

CUT = 0.3
#: Pairs for each document of the more frequent label.
PAIRS = 4
_code = np.arange(256)
_CLASSES = {
    "upper": (_code >= 65) & (_code <= 90),
    "digit": (_code >= 48) & (_code <= 57),
    "stop": np.isin(_code, list(b".,;:?")),
    "bang": _code == 33,
    "symbol": np.isin(_code, list(b"#*$%&|<>{}[]\\^~=_@+/")),
}
N_FEATURES = 7 + len(_CLASSES)


def features(texts: pa.Array) -> np.ndarray:
    """One row of features, each within about 0 to 1, for each whole text."""
    rows = [np.zeros((0, N_FEATURES))]
    for data, offsets in blocks(texts):
        words = Words(data, offsets, NOT_SPACE)
        hashes, count = words.hashes(), np.maximum(words.count, 1)
        distinct, most = distinct_words(words, hashes)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
        chars = words.per_text(NOT_SPACE[data] & FIRST_BYTE[data])
        rows.append(np.column_stack([
            np.log1p(words.count) / 10, np.minimum(chars / count / 10, 3),
            # a text of n words is expected to have fewer different ones the longer it is
            np.log1p(distinct) / np.log1p(count), most / count, words.sum_words(same) / count,
            repeated_window_words(words, hashes, 8) / count,
            repeated_lines(words) / (words.per_text(data == 10) + 1),
            *(np.minimum(words.per_text(c[data]) / count, 3) for c in _CLASSES.values())]))
    return np.concatenate(rows)


@dataclass(frozen=True)
class QualityModel:
    """Bradley-Terry weights with the threshold of the raw score."""

    weights: np.ndarray
    threshold: float
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = (x @ self.weights - self.threshold) / self.scale + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``good`` and the features ``x`` of every labelled document, stored; equal copies count once.

    Texts are measured where they are read, so only their features are moved to the labels.
    """
    clear = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).alias("_low"), F.max(label_col).alias("_high"))
             .where("_low = _high").select("id", (F.col("_high") == 1).alias("good")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(features(batch.column(1))), pa.list_(pa.float64()))], ["id", "x"])

    found = texts.mapInArrow(measured, f"id {dict(texts.dtypes)['id']}, x array<double>")
    return materialize(found.join(clear, "id").select("id", "good", "x").distinct())


def pairs(measured: DataFrame, n_good: int, n_bad: int, seed: int) -> DataFrame:
    """Gaps between the features of good and bad documents, ``PAIRS`` for each document of the larger side.

    Both sides are numbered in an order that a hash gives, and the larger side
    goes round the smaller one, so every document stands in a pair.  Every
    other gap is turned round and labelled 0, which the loss does not feel.
    """
    placed = ranks_within(measured.withColumn("_mix", F.xxhash64("id", "x", F.lit(seed))), "good", ["_mix", "id", "x"])
    many, few = n_good >= n_bad, min(n_good, n_bad)
    shifts = F.array(*(F.lit(k * few // PAIRS) for k in range(PAIRS)))
    larger = placed.where(F.col("good") == many).select("rank", F.col("x").alias("a"), F.explode(shifts).alias("shift"))
    smaller = placed.where(F.col("good") != many).select((F.col("rank") - 1).alias("at"), F.col("x").alias("b"))
    won = (F.col("rank") % 2 == 0) == F.lit(many)
    gap = F.when(F.col("rank") % 2 == 0, F.zip_with("a", "b", lambda a, b: a - b)).otherwise(
        F.zip_with("a", "b", lambda a, b: b - a))
    return (larger.withColumn("at", F.pmod(F.col("rank") + F.col("shift"), F.lit(few))).join(smaller, "at")
            .select(gap.alias("gap"), won.cast("double").alias("won")))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on all labelled documents, so that good ones win their pairs against bad ones.

    ``labels`` has the id and 1 (good) or 0 (bad).  Ids labelled both ways and
    NULL ids or labels are left out.  Only sums over the documents reach the
    driver.
    """
    measured = labelled_features(docs, labels, id_col, text_col, label_col)
    found = measured.agg(F.count_if("good"), F.count_if(~F.col("good")),
                         *(F.stddev_pop(F.get("x", F.lit(k))) for k in range(N_FEATURES))).first()
    n_good, n_bad = found[:2]
    if not n_good or not n_bad:
        return QualityModel(np.zeros(N_FEATURES), -10.0, 1.0)
    spread = np.array(found[2:]) + 1e-6
    scaled = F.transform("gap", lambda gap, k: gap / F.get(F.lit(spread.tolist()), k))
    trained = materialize(pairs(measured, n_good, n_bad, seed).select(array_to_vector(scaled).alias("features"), "won"))
    fitted = LogisticRegression(labelCol="won", regParam=1e-3, fitIntercept=False, standardization=False).fit(trained)
    weights = fitted.coefficients.toArray() / spread
    raw = measured.select(sum((F.get("x", F.lit(k)) * float(w) for k, w in enumerate(weights)), F.lit(0.0)).alias("raw"))
    # midway between the last score below the quantile and the first above it
    threshold, = exact_quantiles(raw, "raw", [(n_bad - 0.5) / (n_good + n_bad - 1)])
    return QualityModel(weights, threshold, max(raw.agg(F.stddev_pop("raw")).first()[0], 1e-6) / 4)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text, 0 to 1; documents under ``CUT`` are judged bad."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return score(text.cast("binary"))
