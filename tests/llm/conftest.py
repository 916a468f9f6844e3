from __future__ import annotations

import os
import sys

import pytest

# The stages' module lies at the top of the repository.
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (id, text) or (id, text, lang, source), with extra columns that operators use inside."""

    def make(rows):
        full = [(*r, *("en", "web")[len(r) - 2 :])[:4] for r in rows]
        frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENT)
        return frame.selectExpr("*", "'x' AS word", "1 AS slice", "2L AS fingerprint", "'y' AS content", "3 AS run", "4 AS row")

    return make


# Made up for the tests: nulls, empty and blank texts, repeats and a long text.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "the cat sat on the mat"),
    (4, "the cat sat on the mat"),
    (5, "the  cat sat\non the mat"),
    (6, "A"),
    (None, "the cat sat on the mat"),
    (None, None),
    (7, "été \u2581 \U0001f600 x\u00a0y  12345 "),
    (8, "word " * 60_000),
]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
