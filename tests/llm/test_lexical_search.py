import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from seriescast.llm import lexical_search
from seriescast.llm.lexical_search import best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, most):
    """Every document scored for every item."""
    texts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in texts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("short_share, block_bytes", [(0, 1 << 20), (1 / 8, 300), (1, 1 << 20)])
def test_equals_scoring_every_document(spark, make_docs, odd_rows, monkeypatch, short_share, block_bytes):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "日本"]
    text = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = odd_rows + [(100 + i, text(draw.randint(1, 60))) for i in range(400)] + [(1000 + i, "W1 w3 w9, w40") for i in range(50)]
    items = [(i, text(12)) for i in range(30)] + [(50, "w40 w40 W9"), (51, ""), (52, None), (53, "unseen"), (None, "w3"), (54, "ending one")]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "RANGE", 64)
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = search(make_docs(docs).withColumnRenamed("source", "score"), table, short_share=short_share)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, items, 20)


def test_lists_that_cannot_lead_are_only_looked_up():
    """A frequent term alone cannot reach the best documents of the rare one."""
    common = np.arange(100_000), np.full(100_000, 2)
    rare = np.array([7, 50_000, 99_999]), np.array([10, 12, 11])
    best, scores = best_documents([common, rare], np.arange(100_000), 3, 10)
    assert best.tolist() == [50_000, 99_999, 7] and scores.tolist() == [14, 13, 12]


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(make_docs([]), items).collect() == []
    assert search(make_docs([(1, None)]), items).collect() == []
    assert search(make_docs([(1, "a")]), items.limit(0)).collect() == []
