"""Tokens of whole texts against the library, and joins at every kind of place."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import tokens

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
#: Characters that merge, combine, split or vanish.
SCRIPTS = ["abcdefghijklmnopqrstuvwxyz", "etaoinsr", " '", "'sstdlve", "0123456789", "!?.,-<>|", "éüñÄß",
           "́̈a", "中文字体", "กขคง", "가각각", "😀👍🏽‍", "  \n\t", "Σσς İ"]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def random_text(rng):
    runs = ("".join(rng.choices(rng.choice(SCRIPTS), k=rng.randint(1, 200))) for _ in range(rng.randint(1, 8)))
    return rng.choice(["", "<|endoftext|>"]).join(runs)


@pytest.mark.parametrize("name", FILES)
def test_joined_pieces_equal_the_whole(name):
    rng = random.Random(name)
    tokenizer = Tokenizer.from_str(vocabulary(name))
    for _ in range(150):
        text = random_text(rng)
        pieces = tokens.cuts(text, rng.choice([3, 20, 60, 200]))
        assert "".join(pieces) == text
        found = tokens.join_all(tokenizer, [tokens.encoded(tokenizer, p) for p in pieces])
        assert found.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode_tables(spark, odd_documents, odd_rows, name):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_str(vocabulary(name))
    texts = [*(row[1] for row in odd_rows), *(random_text(rng) for _ in range(40))]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts[len(odd_rows):])], "doc_id long, text string"))
    found = tokens.encode_texts(docs, vocabulary(name), round_trip=True, piece=500)
    found = found.withColumn("back", tokens.decode_tokens(F.col("tokens"), vocabulary(name))).collect()
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(r["tokens"] for r in found) == sorted(wanted)
    assert all(r["back"] == r["decoded"] == tokenizer.decode(r["tokens"], skip_special_tokens=False) for r in found)
    by_id = {100 + k: ids for k, ids in enumerate(wanted[len(odd_rows):])}
    assert {r["id"]: r["tokens"] for r in found if (r["id"] or 0) >= 100} == by_id


def test_words_are_encoded_again_when_the_table_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "WORD_TABLE", 300)
    text = vocabulary(FILES[0])
    table, tokenizer = tokens.WordTable(Tokenizer.from_str(text)), Tokenizer.from_str(text)
    for k in range(20):
        texts = [f"some words {k}", "", f"it's wörds {k % 3}  <|endoftext|>"]
        ids, many = table.tokens([t.encode() for t in texts])
        wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert many.tolist() == [len(w) for w in wanted] and ids.tolist() == sum(wanted, [])


def test_empty_table_and_missing_lists(spark, no_documents):
    text = vocabulary(FILES[0])
    assert tokens.encode_texts(no_documents, text).collect() == []
    rows = spark.createDataFrame([(None,), ([],), ([320],)], "tokens array<int>")
    assert [r[0] for r in rows.select(tokens.decode_tokens(F.col("tokens"), text)).collect()] == ["", "", "a</w>"]
