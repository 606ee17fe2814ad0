"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule looks at whole texts.  A sample of the documents tells what each
rule costs and how much it rejects; the rules then run in the order of
rejections per second, each on the documents that are still in.  The order
changes the time only: a document is kept if no rule rejects it.

NULL and empty texts have no words and are rejected by the length rule.
Repeated rows are judged one by one, alike.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import (
    FIRST_BYTE, NOT_SPACE, Words, blocks, distinct_words, repeated_lines, repeated_window_words,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
WINDOW = 8

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a / np.maximum(b, 1)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the words of a block and returns a flag for each text."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def too_short(words: Words) -> np.ndarray:
    return words.count < 20


def odd_word_length(words: Words) -> np.ndarray:
    mean = _ratio(words.per_text(NOT_SPACE[words.data] & FIRST_BYTE[words.data]), words.count)
    return (mean < 2) | (mean > 14)


def many_symbols(words: Words) -> np.ndarray:
    return 10 * words.per_text(SYMBOLS[words.data]) > words.count


def shouting(words: Words) -> np.ndarray:
    upper = words.per_text(_UPPER[words.data])
    return upper > 0.5 * (upper + words.per_text(_LOWER[words.data]))


def one_word_dominates(words: Words) -> np.ndarray:
    return 4 * distinct_words(words, words.hashes())[1] > np.maximum(words.count, 20)


def lines_again(words: Words) -> np.ndarray:
    lines = words.per_text(words.data == 10) + 1
    return 10 * repeated_lines(words) > 3 * lines


def passages_again(words: Words) -> np.ndarray:
    return 100 * repeated_window_words(words, words.hashes(), WINDOW) > 30 * words.count


RULES = (
    Rule("too_short", too_short), Rule("odd_word_length", odd_word_length),
    Rule("many_symbols", many_symbols), Rule("shouting", shouting),
    Rule("one_word_dominates", one_word_dominates), Rule("lines_again", lines_again),
    Rule("passages_again", passages_again),
)


def _statistics(texts: pa.Array) -> pa.Array:
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for data, offsets in blocks(texts):
        words = Words(data, offsets, NOT_SPACE)
        for column, values in zip(columns, (
                words.count, words.per_text(NOT_SPACE[data] & FIRST_BYTE[data]),
                words.per_text(SYMBOLS[data]), repeated_lines(words),
                repeated_window_words(words, words.hashes(), WINDOW)), strict=True):
            column.append(values)
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns], names)


def text_statistics(text: Column) -> Column:
    """Counts of words, characters, symbols and repetitions of each whole text."""
    @F.arrow_udf(f"struct<{STATISTICS.replace(' ', ':').replace(',:', ',')}>")
    def statistics(texts: pa.Array) -> pa.Array:
        return _statistics(texts)

    return statistics(text.cast("binary"))


def _kept(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Run the rules in turn, each on the texts that those before it left."""
    left = np.arange(len(texts))
    for rule in rules:
        some = texts.take(pa.array(left))
        rejected = [rule.rejects(Words(data, offsets, NOT_SPACE)) for data, offsets in blocks(some)]
        if rejected:
            left = left[~np.concatenate(rejected)]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """True for each text that no rule rejects; ``rules`` run in the given order."""
    @F.arrow_udf("boolean")
    def cascade(texts: pa.Array) -> pa.Array:
        return pa.array(_kept(texts, rules))

    return cascade(text.cast("binary"))


def order_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                sample_rows: int = 2000, seed: int = 5) -> list[Rule]:
    """Order ``rules`` by rejections per second on about ``sample_rows`` documents.

    Every task measures its own part of the sample, so no text is moved.
    """
    def measure(batches):
        for batch in batches:
            spent, rejected = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(len(batch) - int(_kept(batch.column(0), [rule]).sum()))
                spent.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict(
                {"rule": [r.name for r in rules], "spent": spent, "rejected": rejected})

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.sample(share, seed).select(F.col(text_col).cast("binary").alias("text"))
    found = (sample.mapInArrow(measure, "rule string, spent double, rejected long")
             .groupBy("rule").agg((F.sum("rejected") / F.sum("spent")).alias("gain")).collect())
    gain = {row["rule"]: row["gain"] for row in found}
    return sorted(rules, key=lambda rule: -(gain.get(rule.name) or 0.0))
