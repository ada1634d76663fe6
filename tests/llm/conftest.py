"""Small documents with every oddity the corpus operators have to bear."""

from __future__ import annotations

import pytest

#: Extra columns bear names that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, score string, row string, fingerprint double, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a DataFrame of (doc_id, text, lang) rows."""
    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (3 - len(r)), "own", None, 0.5, "k") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULL, empty, blank, repeated, tied and very long texts."""
    return [(1, "The cat sat on the mat by the old door"), (2, None), (3, ""), (4, " \n\t "),
            (5, "The cat  sat on the mat\nby the old door"), (6, "The cat sat on the mat by the old door"),
            (7, "Été é 🙂 <|endoftext|> a\x00b"), (7, "Été é 🙂 <|endoftext|> a\x00b"), (8, "long words here " * 20_000),
            (9, "x" * 50_000), (-3, "!?"), (2**62, "one")]
