from collections import Counter, defaultdict

from pyspark.sql import functions as F

from seriescast.llm.sharding import shard_by_bytes


def test_even_sizes_gapless_slots_and_nothing_lost(make_docs, odd_rows):
    rows = odd_rows + [(100 + i, f"text {i} " * (i % 40)) for i in range(3000)]
    got = shard_by_bytes(make_docs(rows), n_shards=7).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert all(r.size == len((r.text or "").encode()) + 16 for r in got)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / 7
    assert sorted(sizes) == list(range(7))
    assert all(abs(n - mean) <= 0.01 * mean + max(r.size for r in got) for n in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_stay_together_unless_they_outweigh_a_shard(make_docs):
    rows = [(i, f"text {i // 3} with some words") for i in range(900)]
    shards = defaultdict(set)
    for r in shard_by_bytes(make_docs(rows), n_shards=5).collect():
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    hot = shard_by_bytes(make_docs([(i, "the same") for i in range(500)]), n_shards=5)
    assert sorted(r["count"] for r in hot.groupBy("shard").count().collect()) == [100] * 5


def test_empty_table_and_clashing_columns(make_docs):
    assert shard_by_bytes(make_docs([]), n_shards=5).count() == 0
    docs = make_docs([(1, "a"), (2, "b")]).withColumns({"size": F.lit("x"), "shard": F.lit(9), "slot": F.lit(9)})
    assert {r.size for r in shard_by_bytes(docs, n_shards=1).collect()} == {17}
