"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    decontamination, language_id, licenses, mixing, pii, quality_classifier, quality_rules, simhash,
    substring_dedup, tokens, url_rules, vector_codes, whitening,
)

URL_RULES = """
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learnable() -> Column:
    return F.col("doc_id").isNotNull() & ~held_out()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold, and what was removed."""
    docs = _table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    place = F.struct("start", F.array_position(F.array(*map(F.lit, pii.KINDS)), F.col("kind")).alias("rank"),
                     "end", "kind")
    known = F.col("kind") != pii.IDENTIFIER

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.coalesce(spans, F.array())), lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = pii.find_personal_data(docs).groupBy("row").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in pii.FORMATS),
        F.collect_list(F.when(known, place)).alias("base"), F.collect_list(place).alias("all"))
    return docs.select("doc_id", pii.document_key().alias("row")).join(found, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in pii.FORMATS),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("all").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(learnable()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       language_id.identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names, notices and identifier expressions in each document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", licenses.scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents, up to a fifth of their words changed."""
    return decontamination.find_leaks(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_model(docs, _table(spark, data_dir, "labels").where(learnable()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       quality_classifier.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality_classifier.CUT).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}")
                                ).withColumnRenamed("id", "page_id")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.order_rules(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("found"),
                        quality_rules.passes(F.col("text"), rules).alias("passes"))
            .select("doc_id", "found.*", "passes").withColumn("base_failed", failed)
            .select("*", (~F.col("base_failed") & F.col("passes")).alias("kept")).drop("passes"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 32 strongest components, with unit variance on each.

    ``deviation`` is NULL where it does not fit a long.
    """
    return (whitening.whiten(_table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    found = tokens.encode_texts(_table(spark, data_dir, "documents"), vocabulary, round_trip=True)
    return found.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and that of its whole label."""
    table = _table(spark, data_dir, "embeddings")
    books = vector_codes.fit_codebooks(table)
    coded = table.select("vec_id", "label", vector_codes.vector_code(F.col("embedding"), books).alias("found")).where(
        F.col("found").isNotNull()).select("vec_id", "label", "found.*")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
