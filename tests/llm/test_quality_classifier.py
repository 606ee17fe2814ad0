"""The quality model learns from every labelled document."""

from __future__ import annotations

from spendlens.llm import quality_classifier
from spendlens.llm.quality_classifier import labelled_features, pairs


def test_every_document_stands_in_a_pair(spark):
    """Made-up features that name the document: good ones in the first place, bad ones in the second."""
    for n_good, n_bad in ((3, 17), (9, 2), (1, 1)):
        rows = [(f"g{k}", True, [float(k), 0.0]) for k in range(1, n_good + 1)]
        rows += [(f"b{k}", False, [0.0, float(k)]) for k in range(1, n_bad + 1)]
        found = pairs(spark.createDataFrame(rows, "id string, good boolean, x array<double>"), n_good, n_bad, 7).collect()
        assert {abs(r["gap"][0]) for r in found} == set(range(1, n_good + 1))
        assert {abs(r["gap"][1]) for r in found} == set(range(1, n_bad + 1))
        assert all((r["gap"][0] > 0) == (r["gap"][1] < 0) == (r["won"] == 1) for r in found)


def test_texts_are_not_moved_to_their_labels(spark, monkeypatch, capsys):
    """Made-up documents; only features may stand above the reading of texts."""
    docs = spark.createDataFrame([("a", "good text"), ("b", "bad"), ("b", "bad"), ("c", None), ("d", "x")], "doc_id string, text string")
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 1), ("d", 0)], "doc_id string, quality int")
    monkeypatch.setattr(quality_classifier, "materialize", lambda df: df)
    found = labelled_features(docs, labels.hint("merge"), "doc_id", "text", "quality")
    assert sorted((r["id"], r["good"]) for r in found.collect()) == [("a", True), ("b", False), ("c", False)]
    capsys.readouterr()
    found.explain("simple")
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("MapInArrow")
