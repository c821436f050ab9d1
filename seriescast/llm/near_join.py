"""Near-duplicate texts: a similarity join of their word n-gram sets by chosen paths.

Every set is put into buckets named after n-grams that it holds. A random
order of all n-grams, another in each run, decides which: those n-grams of a
set of size n whose random number is below 1 / (threshold * n), a little more
than one on average. Two sets that are similar enough then expect to share at
least one bucket in each run, and runs are repeated until the expected recall
is met. Small buckets are compared by brute force, with the exact similarity.
A large one is mostly due to a common line. Sets with enough other buckets to
meet similar sets in leave it; if it is still large, it is split again on
further n-grams of its sets. Two sets may part in a split, so those that are
split take part in further runs. Variants of one text would stay together in
every split; a large bucket of these is compared as it is, in blocks.

Texts with equal sets are one node of the join. Of the pairs found in a
bucket only what is needed is handed on: an edge from each set to the first
of its group in the bucket, and how many similar sets it has. A pair that
meets in several buckets is counted in the first of them only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.components import connected_components
from seriescast.llm.tables import written
from seriescast.llm.token_ids import text_slices
from seriescast.llm.words import word_codes

NOT_WORDS = r"[^\pL\pM\pN]+"

#: Sets compared at once; a larger bucket is split, at most SPLITS times, and then compared in blocks.
BLOCK = 512
SPLITS = 2
COLUMNS = 8192


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted 32-bit hashes of each text's distinct n-grams; a shorter text is one n-gram, one without words none."""
    distinct, codes, per_text = word_codes(texts, NOT_WORDS)
    hashes = pd.util.hash_array(np.array(distinct, object)) if distinct else np.empty(0, np.uint64)
    flat = np.append(hashes[codes], np.zeros(words, np.uint64))
    rolled = np.zeros(len(codes), np.uint64)
    ends, factor = np.cumsum(per_text), np.uint64(0x9E3779B97F4A7C15)
    left = np.repeat(ends, per_text) - np.arange(len(codes))  # words from here to the text's end
    for k in range(words):
        rolled = rolled * factor + np.where(left > k, flat[k : k + len(codes)], np.uint64(0))
    text_of = np.repeat(np.arange(len(per_text), dtype=np.uint64), per_text)
    opening = np.arange(len(codes)) == np.repeat(ends - per_text, per_text)
    keep = (left >= words) | opening
    found = np.unique((text_of[keep] << np.uint64(32)) | (_mixed(rolled[keep]) >> np.uint64(32)))
    edges = np.searchsorted(found >> np.uint64(32), np.arange(1, len(per_text), dtype=np.uint64))
    return np.split((found & np.uint64(0xFFFFFFFF)).astype(np.uint32), edges)


def packed(grams: np.ndarray) -> bytes:
    """A sorted set as the bytes of its steps, all lowest bytes first: the high bytes are mostly zero and compress."""
    return np.diff(grams, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    """The set that ``packed`` was given."""
    steps = np.frombuffer(raw, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").reshape(-1), dtype=np.uint32)


def chosen_paths(grams: np.ndarray, paths: np.ndarray, threshold: float) -> np.ndarray:
    """The buckets of a set below ``paths``: each path's random order of n-grams puts some of the set's below the limit."""
    keys = _mixed(grams.astype(np.uint64)[None, :] ^ _mixed(paths.view(np.uint64))[:, None])
    chosen = keys <= np.uint64(min(2**64 - 1, int(2**64 / (threshold * max(1, len(grams))))))
    return _mixed(keys[chosen] + np.uint64(1)).view(np.int64)


def runs_needed(recall: float) -> tuple[int, int]:
    """The runs of every set, and those of sets in large buckets, for which two similar sets are found with chance ``recall``.

    Similar sets share one bucket or more a run on average, and as many below
    each bucket that is split. They are missed if they share none in the first
    runs, or part in the splits of all runs; half the misses allowed are for each.
    """
    missed, kept = 1 - recall, 1.0
    for _ in range(SPLITS):
        kept = 1 - math.exp(-kept)
    first = math.ceil(-math.log(missed / 2))
    return first, math.ceil(-math.log(missed - math.exp(-first)) / kept)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    owner, column = owner[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        counts += held @ held.T
    return counts


def compare_bucket(bucket: int, blocks: np.ndarray, sets: list[np.ndarray], buckets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set: the first set of its group, and its links that no earlier bucket counts.

    If the sets come from two blocks, only pairs across these are compared.
    """
    size = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    similar = shared >= np.float32(threshold - 1e-6) * (size[:, None] + size[None, :] - shared)
    if blocks[0] != blocks[-1] or len(set(blocks.tolist())) > 1:
        similar &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(similar, False)
    earlier = [b[b < bucket] for b in buckets]
    met = shared_counts(earlier) > 0 if similar.any() and sum(map(len, earlier)) else np.zeros_like(similar)
    links = (similar & ~met).sum(axis=1)
    np.fill_diagonal(similar, True)
    group = np.arange(len(sets))
    while True:
        nearest = np.where(similar, group[None, :], len(sets)).min(axis=1)
        if (nearest == group).all():
            return group, links
        group = nearest


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        edges = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Texts are linked if the Jaccard similarity of their sets of ``words``
    consecutive words is ``threshold`` or more; case and punctuation don't
    count. A class is what links join, named by its smallest doc_id; n_links
    counts the different sets that a text is linked to, copies once. A text
    of fewer words is one n-gram. Texts without words, null among them, are
    copies of each other. A class without any doc_id has a null class_id.
    """
    first_runs, all_runs = runs_needed(recall)

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                sets = ngram_sets(texts, words)
                buckets = [chosen_paths(s, np.arange(first_runs), threshold) for s in sets]
                ends = np.cumsum([0, *map(len, buckets)])
                raw = [packed(s) for s in sets]
                nodes = [hashlib.blake2b(b, digest_size=16).digest() for b in raw]
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(nodes), pa.ListArray.from_arrays(ends, np.concatenate(buckets)), pa.array(raw)]
                at += len(texts)
                yield pa.record_batch(columns, names=["doc_id", "node", "buckets", "grams"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                below = [chosen_paths(unpacked(g.as_py()), np.array(p.as_py()), threshold) for g, p in zip(part["grams"], part["paths"])]
                nodes = part["node"].take(pa.array(np.repeat(np.arange(len(below)), [len(b) for b in below])))
                yield pa.record_batch([nodes, pa.array(np.concatenate(below), pa.int64())], names=["node", "bucket"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["bucket", "one", "other"]):
            if group.num_rows < 2:
                continue
            nodes = group["node"].to_pylist()
            first, links = compare_bucket(
                group["bucket"][0].as_py(),
                group["block"].to_numpy(),
                [unpacked(g) for g in group["grams"].to_pylist()],
                [np.array(b, np.int64) for b in group["buckets"].to_pylist()],
                threshold,
            )
            told = np.flatnonzero((links > 0) | (first != np.arange(len(first))))
            yield pa.record_batch(
                [pa.array([nodes[i] for i in told], pa.binary()), pa.array([nodes[first[i]] for i in told], pa.binary()), pa.array(links[told], pa.int64())],
                names=["a", "b", "links"],
            )

    sets = written(
        docs.select("doc_id", "text").mapInArrow(to_sets, "doc_id long, node binary, buckets array<long>, grams binary"),
        "ngram-sets",
    )

    def sized(cells: DataFrame) -> DataFrame:
        """The buckets of two sets or more, with their number of sets."""
        sizes = cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return written(cells.join(sizes, "bucket"), "buckets")

    def of_crowded(crowded: DataFrame, column: str) -> DataFrame:
        """(node, ``column``) of the sets in these buckets, each once."""
        nodes = written(crowded.select("node").distinct(), "crowded-sets")
        return written(sets.select("node", column).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "crowded-sets")

    def variants(crowded: DataFrame, others: DataFrame) -> DataFrame:
        """The buckets that hold mostly variants of one text: most of their sets also share the first of their other buckets."""
        other = F.array_min(F.array_except("buckets", F.array("bucket")))
        shared = crowded.join(others, "node").withColumn("other", other).groupBy("bucket", "n", "other").agg(F.count("other").alias("sharing"))
        return written(shared.where("2 * sharing > n").select("bucket"), "variants")

    def needed(crowded: DataFrame, held: DataFrame) -> DataFrame:
        """These buckets without the sets that meet similar sets in the rest of their buckets; ``held`` (node, every) counts all.

        A similar set lacks at most 1 - threshold of a set's n-grams. If it
        has all those of the crowded buckets, it lacks more of the others.
        """
        rest = F.col("every") - F.col("crowded")
        missed = F.pow((1 - threshold) * F.col("every") / F.greatest(rest, F.lit(1)), rest)
        counts = crowded.groupBy("node").agg(F.count(F.lit(1)).alias("crowded"))
        bound = held.join(counts, "node").where(missed > (1 - recall) / 2).select("node")
        return sized(crowded.join(bound, "node", "left_semi").select("node", "bucket"))

    def below(sets: DataFrame, paths: DataFrame) -> DataFrame:
        """The buckets of these sets below their paths."""
        return written(sets.join(paths, "node").select("node", "grams", "paths").mapInArrow(split, "node binary, bucket long").distinct(), "split")

    cells = sized(sets.select("node", F.explode("buckets").alias("bucket")).distinct())
    small, large = F.col("n") <= BLOCK, F.col("n") > BLOCK
    done, crowded = cells.where(small), cells.where(large)
    if not crowded.isEmpty():
        others = of_crowded(crowded, "buckets")
        alike = variants(crowded, others)
        done = done.union(crowded.join(alike, "bucket", "left_semi").select(cells.columns))
        held = others.select("node", F.size("buckets").cast("long").alias("every"))
        cells = needed(crowded.join(alike, "bucket", "left_anti").select(cells.columns), held)
        done, crowded = done.union(cells.where(small)), cells.where(large)
    if not crowded.isEmpty():
        again = of_crowded(crowded, "grams")
        further = below(again, again.select("node", F.sequence(F.lit(first_runs), F.lit(all_runs - 1)).cast("array<long>").alias("paths")))
        cells = sized(further)
        done, crowded = done.union(cells.where(small)), crowded.union(cells.where(large))
        held = held.union(further.groupBy("node").count()).groupBy("node").agg(F.sum("every").alias("every"))
        cells = needed(crowded, held)
        for _ in range(SPLITS):
            done, crowded = done.union(cells.where(small)), cells.where(large)
            if crowded.isEmpty():
                break
            cells = sized(below(again, crowded.groupBy("node").agg(F.collect_set("bucket").alias("paths"))))  # a few a run at most
        else:
            done, crowded = done.union(cells.where(small)), cells.where(large)
    done = done.union(crowded).groupBy("node").agg(F.collect_set(F.struct("bucket", "n")).alias("cells"))

    # Each set is needed once, however many copies it has.
    once = sets.select("node", "grams").join(done, "node", "left_semi").groupBy("node").agg(F.first("grams").alias("grams"))
    blocks = F.ceil(F.col("cell.n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    placed = (
        once.join(done, "node")
        .select("node", "grams", F.col("cells.bucket").alias("buckets"), F.explode("cells").alias("cell"))
        .select("node", "grams", "buckets", "cell.bucket", blocks.alias("blocks"))
        .withColumn("block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))  # a pair of blocks is a group of its own
        .withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
        .drop("blocks", "with")
    )
    keys = ["bucket", "one", "other"]
    links = written(placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a binary, b binary, links long"), "links")

    joined = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    found = sets.select("doc_id", "node").join(joined.join(counts, "node", "left"), "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    classes = found.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return found.join(classes, "component").select("doc_id", "class_id", "n_links")
