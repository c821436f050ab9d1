import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriescast.llm.resample import crc32_all, rank_by_likeness
from seriescast.llm.words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.one_of(st.sampled_from("aZ09 .\x00É日-{"), st.characters(exclude_categories=["Cs"]))))))
def test_words_equal_the_pattern(texts):
    words, per_text = split_words(pa.array(["left out", *texts], pa.string()).slice(1))
    assert words.to_pylist() == [w for t in texts for w in words_of(t)]
    assert per_text.tolist() == [len(words_of(t)) for t in texts]


def test_crcs_of_all_lengths():
    features = ["", "a", "b", "é", "word", "日本", "x" * 256, "y" * 257, "z" * 5000]
    assert crc32_all(pa.array(features, pa.large_string())).tolist() == [zlib.crc32(f.encode()) for f in features]


def by_hand(docs, target, buckets, longest_run, least_words, percent):
    """The same draw, document by document."""

    def features(text):
        words = words_of(text)
        return [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        held = [0] * buckets
        for text in texts:
            for f in features(text):
                held[zlib.crc32(f.encode()) % buckets] += 1
        return held

    s, t = counts(text for _, text in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in features(text))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features(text)), weight, score, None])
    able = [r for r, (_, text) in zip(rows, docs) if len(words_of(text)) >= least_words]
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest_run", [1, 3])
def test_equals_the_draw_by_hand(make_docs, odd_rows, longest_run):
    docs = odd_rows + [(100 + i, f"Word{i % 7} and {'more ' * (i % 5)}common words, {i % 3}") for i in range(60)]
    target = ["common words", None, "more more Ünïcode"]
    got = rank_by_likeness(
        make_docs(docs).withColumnRenamed("source", "rank"), make_docs(list(enumerate(target))),
        buckets=50, longest_run=longest_run, least_words=5, percent=30,
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert in_order(got.collect()) == in_order(by_hand(docs, target, 50, longest_run, 5, 30))


def test_empty_tables(make_docs):
    assert rank_by_likeness(make_docs([]), make_docs([(1, "a")])).collect() == []
    one = rank_by_likeness(make_docs([(1, "a b")]), make_docs([]), least_words=1, percent=100).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in one] == [(1, 2, 1)]
