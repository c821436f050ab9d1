"""Documents made up for the tests: odd rows that every operator must take."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) or longer rows."""

    def make(rows):
        full = [tuple(r) + (None,) * (5 - len(r)) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and very long texts, repeated rows and keys, a missing key."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "..."), (5, "one"), (5, "one"), (5, "two words"),
        (None, "no key here"), (None, None), (6, "ending. " * 20_000), (7, "12 34  56"), (8, "naïve Ünïcode 日本語\n\n end "),
    ]
