"""Small made-up documents with everything that real tables get wrong."""

from __future__ import annotations

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "row string, score string, repeats string, cuts string, found string")
PROSE = ("The harbour was quiet that morning, and the boats lay still beside the old stone wall. "
         "Nobody had seen the keeper since Tuesday; his lamp still burned above the door. "
         "Children ran past with bread, laughing at gulls that followed them up the hill.")


def document(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), "x", "x", "x", "x", "x")


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs, empty and very long texts, ties, repeated rows and repeated ids."""
    return [
        document(1, PROSE), document(1, PROSE), document(1, "Another text under a used id."),
        document(2, PROSE + " End."), document(3, None), document(4, ""), document(5, "   \n\n "),
        document(None, PROSE), document(None, None, None, None), document(6, PROSE, None, None),
        document(7, "word " * 60_000, "de", "b"), document(8, "x" * 300_000, "de", "b"),
        document(9, "é" * 999 + " Überall   ünï 中文 " + PROSE, "de", "c"), document(10, "12", "fr", "b"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
