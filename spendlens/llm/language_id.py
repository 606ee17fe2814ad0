"""Language identification with a small byte-level convolutional network.

A text is cut into windows of ``WINDOW`` bytes (ASCII letters lower-cased).
Filters over 2, 3 and 4 consecutive bytes slide over a window, each keeps its
strongest response, and a softmax layer turns the responses into language
probabilities.  A text's language is the one with the highest mean probability
over all its windows, weighted by their length.

Training takes windows of at most ``max_per_language`` documents of each
language, chosen by a hash of their id, and runs in numpy.

A NULL text and a text without any letter get ``und`` with score 0.  So does
every text if there are no labelled documents.  Ties go to the language first
in code-point order, and repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a block's texts, padded with spaces; their text and length."""
    sizes = np.diff(offsets)
    many = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), many)
    part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    start = offsets[text] + part * WINDOW
    length = np.minimum(offsets[text + 1] - start, WINDOW)
    padded = np.concatenate([_FOLDED[data], np.full(WINDOW, 32, np.uint8)])
    out = padded[start[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= length[:, None]] = 32
    return out, text, length


@dataclass(frozen=True)
class LanguageModel:
    """``filters[width]`` has a response for each offset, byte and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to a pair of bytes, for the first and the second pair of a filter."""
        def pair(first, second):
            return (first[:, None] + second[None]).reshape(65536, -1)

        two, three, four = (self.filters[w] for w in WIDTHS)
        none = np.zeros_like(two[0])
        return (np.concatenate([pair(f[0], f[1]) for f in (two, three, four)], axis=1),
                np.concatenate([pair(three[2], none), pair(four[2], four[3])], axis=1))

    def probabilities(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        first, second = tables
        out = np.zeros((len(x), len(self.languages)))
        for at in range(0, len(x), 256):
            pairs = x[at:at + 256].astype(np.intp)
            pairs = (pairs[:, :-1] << 8) | pairs[:, 1:]
            responses = first[pairs[:, :-2]]
            responses[:, :, FILTERS:] += second[pairs[:, 2:]]
            z = responses.max(1) @ self.weights + self.bias
            z = np.exp(z - z.max(1, keepdims=True))
            out[at:at + 256] = z / z.sum(1, keepdims=True)
        return out


def fit_network(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 8,
                seed: int = 11) -> LanguageModel:
    """Fit the filters and the softmax layer to windows ``x`` of languages ``y`` with Adam."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    values = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    values += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), n)).astype(np.float32), np.zeros(n, np.float32)]
    mean = [np.zeros_like(v) for v in values]
    square = [np.zeros_like(v) for v in values]
    step, span = 0, WINDOW - max(WIDTHS) + 1
    for _ in range(epochs if n > 1 else 0):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at:at + 64]
            batch, strongest, where = x[rows], [], []
            for width, f in zip(WIDTHS, values, strict=False):
                responses = sum(f[k][batch[:, k:k + span]] for k in range(width))
                where.append(responses.argmax(1))
                strongest.append(np.take_along_axis(responses, where[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(strongest, axis=1)
            z = hidden @ values[-2] + values[-1]
            z = np.exp(z - z.max(1, keepdims=True))
            error = z / z.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ values[-2].T
            slopes = []
            for j, width in enumerate(WIDTHS):
                slope = np.zeros_like(values[j])
                part = back[:, j * FILTERS:(j + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(batch, where[j] + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(0)]
            step += 1
            for v, m, s, g in zip(values, mean, square, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, values, strict=False)), values[-2], values[-1])


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", max_per_language: int = 1500,
                       seed: int = 11) -> LanguageModel:
    """Fit on documents with a text and a language; only their windows reach the driver."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return fit_network(np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), [])
    share = F.create_map(*(F.lit(v) for lang in languages
                           for v in (lang, min(1.0, max_per_language / counts[lang]))))
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    start = F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    rows = (known.where(chance < share[F.col("lang")])
            .select("lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).alias("text"))
            .orderBy("lang", "text").toPandas())
    rng = np.random.default_rng(seed)
    x, y = [], []
    for lang, text in zip(rows["lang"], rows["text"], strict=True):
        part = text.encode()[:WINDOW]
        if rng.random() < 0.5:  # short texts too
            part = part[:rng.integers(16, WINDOW)]
        x.append(_FOLDED[np.frombuffer(part.ljust(WINDOW), np.uint8)])
        y.append(languages.index(lang))
    return fit_network(np.array(x), np.array(y), languages, seed=seed)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score`` of each whole text; the score is the language's probability."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        tables = model.tables()
        names, scores = [np.zeros(0, object)], [np.zeros(0)]
        for data, offsets in blocks(texts):
            x, of, length = windows(data, offsets)
            total = np.zeros((len(offsets) - 1, len(model.languages)))
            np.add.at(total, of, model.probabilities(x, tables) * length[:, None])
            total /= np.maximum(np.diff(offsets), 1)[:, None]
            names.append(np.array(model.languages, object)[total.argmax(1)])
            scores.append(np.minimum(total.max(1), 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))],
            fields=list(kind))

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), identify(text.cast("binary"))).otherwise(unknown)
