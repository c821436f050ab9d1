import re
from collections import defaultdict

import numpy as np
import pytest

from seriescast.llm import near_join
from seriescast.llm.components import connected_components
from seriescast.llm.near_join import near_duplicates


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_hand(rows, threshold):
    """{doc_id: (class, links)} by comparing all pairs of different sets."""
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[grams(text)].append(doc_id)
    sets = list(ids)
    linked = {s: [t for t in sets if t != s and len(s & t) >= threshold * len(s | t)] for s in sets}
    out, seen = {}, set()
    for s in sets:
        if s in seen:
            continue
        group, todo = {s}, [s]
        while todo:
            for t in linked[todo.pop()]:
                if t not in group:
                    group.add(t)
                    todo.append(t)
        seen |= group
        first = min(i for t in group for i in ids[t])
        out |= {i: (first, len(linked[t])) for t in group for i in ids[t]}
    return out


@pytest.fixture(scope="module")
def edited():
    """Texts made up for the test, with exact copies and copies in which some words were changed."""
    rng = np.random.default_rng(5)
    rows = []
    for group in range(40):
        words = rng.integers(0, 5000, rng.integers(30, 200)).astype(str)
        for copy in range(rng.integers(1, 9)):
            own = words.copy()
            own[rng.random(len(own)) < 0.012 * copy] = "changed"
            rows.append((len(rows), "A line that many of the texts share, word for word.\n" * (group % 2) + " ".join(own)))
    return rows


@pytest.mark.parametrize("block", [512, 12])  # with 12, large buckets are split and compared in blocks
def test_classes_and_links_match_all_pairs(make_docs, edited, monkeypatch, block):
    monkeypatch.setattr(near_join, "BLOCK", block)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(make_docs(edited)).collect()}
    wanted = by_hand(edited, 0.8)
    assert got.keys() == wanted.keys()
    assert np.mean([got[i][0] == wanted[i][0] for i in wanted]) > 0.98
    assert all(got[i][1] <= wanted[i][1] for i in wanted)
    assert sum(n for _, n in got.values()) > 0.98 * sum(n for _, n in wanted.values())


def test_recall_holds_in_split_buckets():
    """Pairs of random sets, just similar enough, that part in all runs if every bucket is split to the last level."""
    rng = np.random.default_rng(3)
    runs, missed = near_join.runs_needed(0.999)[1], 0
    for _ in range(3000):
        whole = rng.integers(0, 2**32, 100, dtype=np.uint32)
        a, b = (near_join.chosen_paths(s, np.arange(runs), 0.8) for s in (whole, whole[:80]))
        for _ in range(near_join.SPLITS):
            a, b = (near_join.chosen_paths(s, paths, 0.8) for s, paths in ((whole, a), (whole[:80], b)))
        missed += not np.intersect1d(a, b).size
    assert missed <= 9


def test_odd_rows(make_docs, odd_rows):
    got = near_duplicates(make_docs(odd_rows)).collect()
    classes = defaultdict(set)
    for r in got:
        classes[r.doc_id].add(r.class_id)
    assert len(got) == len(odd_rows)
    assert classes[1] == classes[2] == classes[3] == classes[4] == {1}
    assert classes[None] == {1, None} and classes[5] == {5} and classes[6] == {6}
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (70, 80), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {70: 70, 80: 70, 90: 70}
