"""Every operator has a defined result for odd and for empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.llm import (
    decontamination, language_id, licenses, mixing, pii, quality_classifier, quality_rules, simhash,
    substring_dedup, url_rules,
)
from tests.llm.conftest import PROSE

LABELS = "doc_id long, quality int, toxic int"


def _quality(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (7, 0, 0), (7, 0, 1), (8, 0, 0), (6, None, 0),
                                    (None, 1, 0), (9, 0, 0), (9, 1, 0)], LABELS)
    model = quality_classifier.fit_quality_model(docs, labels)
    return docs.select(quality_classifier.quality_score(F.col("text"), model).alias("s"))


def _language(spark, docs):
    model = language_id.fit_language_model(docs)
    return docs.select(language_id.identify_language(F.col("text"), model).alias("s"))


def _benchmark(spark):
    return spark.createDataFrame([(1, PROSE), (2, None), (3, ""), (None, "too short")], "item_id long, text string")


ONE_ROW_EACH = {
    "passages": lambda spark, docs: substring_dedup.remove_repeated_passages(docs),
    "mix": lambda spark, docs: mixing.mix_sources(docs),
    "groups": lambda spark, docs: simhash.near_duplicate_groups(docs),
    "masked": lambda spark, docs: pii.mask_personal_data(docs),
    "language": _language,
    "quality": _quality,
    "licences": lambda spark, docs: docs.select(licenses.scan_licenses(F.col("text"))),
    "rules": lambda spark, docs: docs.select(
        quality_rules.passes(F.col("text"), quality_rules.order_rules(docs)),
        quality_rules.text_statistics(F.col("text"))),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_result_for_each_row(spark, odd_documents, no_documents, odd_rows, name):
    assert len(ONE_ROW_EACH[name](spark, odd_documents).collect()) == len(odd_rows)
    assert ONE_ROW_EACH[name](spark, no_documents).collect() == []


FILTERS = {
    "near-duplicates": lambda spark, docs: simhash.keep_one_of_each_group(docs),
    "leaks": lambda spark, docs: decontamination.without_leaks(docs, _benchmark(spark)),
    "personal data": lambda spark, docs: pii.mask_personal_data(docs),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(spark, odd_documents, no_documents, name):
    kept = FILTERS[name](spark, odd_documents)
    assert kept.schema.names == odd_documents.schema.names
    assert kept.count() > 0
    assert FILTERS[name](spark, no_documents).collect() == []


def test_leaks_of_odd_rows(spark, odd_documents, no_documents):
    found = decontamination.find_leaks(odd_documents, _benchmark(spark)).collect()
    assert sorted((r["id"] or 0) for r in found) == [0, 1, 1, 2, 6, 9]
    assert {r["item_id"] for r in found} == {1} and {r["edits"] for r in found} == {0}
    assert decontamination.find_leaks(no_documents, _benchmark(spark)).collect() == []
    assert decontamination.find_leaks(odd_documents, _benchmark(spark).limit(0)).collect() == []


def test_mixed_corpus_merges_equal_rows(spark, odd_documents, no_documents):
    used = mixing.mixed_corpus(odd_documents).collect()
    assert all(isinstance(r["repeats"], int) and r["repeats"] > 0 for r in used)
    assert len({(r["doc_id"], r["text"]) for r in used}) == len(used)
    assert mixing.mixed_corpus(no_documents).collect() == []


def test_language_without_letters(spark, odd_documents):
    model = language_id.fit_language_model(odd_documents)
    found = odd_documents.select("text", language_id.identify_language(F.col("text"), model).alias("f")).collect()
    for row in found:
        letters = any(c.isalpha() for c in row["text"] or "")
        assert (row["f"]["lang_pred"] == "und") == (not letters)


def test_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "no scheme.com/"), (None, "http://A.com/x")],
                                  "page_id long, url string")
    found = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).fillna(0, ["id"]).fillna("-").collect())
    assert found == [(0, "a.com", "/x", "com/", "allow"), *[(1, "", "", "-", "allow")] * 2,
                     (2, "", "", "-", "allow"), (3, "", "", "-", "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
