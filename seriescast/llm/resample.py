"""Choosing documents that resemble a target set, by importance resampling on hashed words.

Each run of words is a feature that falls into a bucket by its CRC-32. A
bucket's gain is the logarithm of its share among the target's features over
that among the corpus's. A document's weight is the sum of its features' gains;
with Gumbel noise added, the highest scores are a draw without replacement in
proportion to the weights' exponentials.

The CRCs of a slice of texts are computed together: its distinct features are
grouped by length into matrices of bytes, and all CRCs of a matrix move on by
one column at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import written
from seriescast.llm.token_ids import text_slices
from seriescast.llm.words import split_words

#: Longer features are hashed one by one: few have such a length, and their matrices would be all columns.
MOST_COLUMNS = 256


def _crc_steps() -> np.ndarray:
    """What each value of a CRC-32's low byte adds when the CRC moves on by a byte (reversed polynomial 0xEDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def crc32_all(features: pa.Array) -> np.ndarray:
    """The unsigned CRC-32 of the UTF-8 bytes of each of ``features`` (large strings)."""
    crcs = np.zeros(len(features), np.uint32)
    if not len(features):
        return crcs
    offsets = np.frombuffer(features.buffers()[1], np.int64)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths, kind="stable")
    for rows in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = int(lengths[rows[0]])
        if length > MOST_COLUMNS:
            crcs[rows] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in rows]
            continue
        matrix = data[offsets[rows] + np.arange(length)[:, None]]  # a row for each place in the features
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        crcs[rows] = crc ^ np.uint32(0xFFFFFFFF)
    return crcs


def feature_buckets(texts: pa.Array, buckets: int, longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets of all features, features per text, words per text); the runs of one text lie together."""
    words, n_words = split_words(texts)
    text = np.repeat(np.arange(len(n_words)), n_words)
    coded = words.dictionary_encode()
    codes, spelled = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    singles, found, owners = (codes, spelled), [], []
    for run in range(1, longest_run + 1):
        if run > 1:  # longer by the word that follows in the same text
            whole = text[: len(text) - run + 1] == text[run - 1 :]
            pairs = codes[: len(whole)] * len(singles[1]) + singles[0][run - 1 :]
            distinct, back = np.unique(pairs[whole], return_inverse=True)
            heads, tails = (part.take(pa.array(k)) for part, k in zip((spelled, singles[1]), np.divmod(distinct, max(len(singles[1]), 1))))
            spelled = pc.binary_join_element_wise(heads, tails, pa.scalar(" ", pa.large_string()))
            codes = np.zeros(len(whole), np.int64)
            codes[whole] = back
        else:
            whole = np.ones(len(codes), bool)
        found.append((crc32_all(spelled) % np.uint32(buckets))[codes[whole]])
        owners.append(text[: len(whole)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest_run > 1 else slice(None)
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(n_words)), n_words


def hashed_features(docs: DataFrame, buckets: int, longest_run: int, name: str) -> DataFrame:
    """(doc_id, n_words, n_features, features: their buckets as little-endian 32-bit integers), written to the shared folder."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                found, n_features, n_words = feature_buckets(texts, buckets, longest_run)
                offsets = np.append(0, np.cumsum(n_features * 4)).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype("<u4"))])
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), packed]
                yield pa.record_batch(columns, names=["doc_id", "n_words", "n_features", "features"])
                at += len(texts)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, features binary"
    return written(docs.select("doc_id", "text").mapInArrow(hashed, schema), name)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many of all features lie in each bucket; one number per bucket reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                counts += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def rank_by_likeness(
    docs: DataFrame, target: DataFrame, *, buckets: int = 10_000, longest_run: int = 1, least_words: int = 20,
    percent: int = 10, seed: str = "2024",
) -> DataFrame:
    """Score ``docs`` (doc_id, text) by their likeness to ``target`` (text) and draw ``percent`` of them.

    One row per row of ``docs``: doc_id, n_features, weight, score, rank (from
    1, highest score first, then smallest doc_id; null if not drawn). Only
    documents of ``least_words`` or more are drawn or count towards the share.
    Null and empty texts have no features and weight 0. Repeated rows are
    documents of their own; their noise is that of their doc_id, a missing one
    counting as empty text. An empty target leaves every bucket a gain by its
    rarity in the corpus alone.
    """
    features = hashed_features(docs, buckets, longest_run, "corpus-features")
    corpus = bucket_counts(features, buckets)
    wanted = bucket_counts(hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets, longest_run, "target-features"), buckets)
    ratio = (wanted + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (wanted.sum() + buckets))
    gains = docs.sparkSession.sparkContext.broadcast(np.floor(1000 * np.log(ratio)).astype(np.int64))

    @F.arrow_udf("long")
    def weight(packed: pa.Array) -> pa.Array:
        return pa.array([int(gains.value[np.frombuffer(p.as_buffer(), "<u4")].sum()) for p in packed], pa.int64())

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = features.select("doc_id", "n_words", "n_features", weight("features").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise)
    return _ranked(scored, F.col("n_words") >= least_words, percent)


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Rank the rows by ranges of their scores: each task numbers its own range, and the ranges' sizes give the rest."""
    order = [(~eligible).asc(), F.desc("score"), F.asc("doc_id")]
    in_order = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(in_order.withColumn("place", F.monotonically_increasing_id()), "ranked")  # task above 33 bits of the row's number
    task, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.count_if(eligible).alias("eligible"))
    before, all_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sizes = sizes.select(  # a row for each task, hence the windows over all and the broadcast
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.floor(F.sum("eligible").over(all_tasks) * percent / 100).alias("drawn"),
    )
    rank = row + F.col("earlier") + 1
    joined = placed.withColumn("task", task).join(F.broadcast(sizes), "task")
    return joined.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
