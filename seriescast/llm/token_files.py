"""Corpus-wide token id files: bit-plane shuffled, compressed chunks with an index.

Documents are put in ascending ``doc_id`` order and encoded. Their ids are
cut into blocks of a fixed number of ids; a block's 4-byte ids are transposed
so that all lowest bytes lie together, then all second bytes, and so on, and
each such plane is compressed with zstandard. High bytes hardly vary, so
their planes shrink to almost nothing.

The files are Parquet tables written by Spark, so they can lie in any store
and a failed task leaves no half file. A row is a chunk: whole documents, up
to about CHUNK_IDS ids, with the index needed to find and read them: the
chunk's place (``part``, ``chunk``, ``part_start``), its documents and their
lengths, and the compressed size of each plane. Chunks can be read alone, in
parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.token_ids import encoded_rows

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18

CHUNK_SCHEMA = (
    "part int, chunk int, part_start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "plane_bytes array<int>, planes binary"
)
ROW_SCHEMA = "doc_id long, part int, start long, ids binary"


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed byte planes of each block of ids, and the size of each."""
    press = zstandard.ZstdCompressor(level=1)
    blocks = (ids[i : i + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), block_ids))
    planes = [press.compress(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(plane_bytes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    expand, at, raw = zstandard.ZstdDecompressor(), 0, []
    for n in plane_bytes:
        raw.append(np.frombuffer(expand.decompress(planes[at : at + n]), np.uint8))
        at += n
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer of that JSON text and write the chunks to ``path``.

    ``end_id`` follows each document; a null text is empty. Null doc_ids come
    first; rows with the same doc_id are ordered by their texts' hashes, so
    that many of them can lie in several files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("part", pa.int32()), ("chunk", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
            ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary()),
        ])
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            plane_bytes, planes = pack_planes(np.concatenate(held))
            values = (part, chunk, start, size, doc_ids, [len(x) for x in held], plane_bytes, planes)
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
            doc_ids.append(doc_id)
            held.append(ids)
            size += len(ids)
            if size >= CHUNK_IDS:
                yield row()
                chunk, start, doc_ids, held, size = chunk + 1, start + size, [], [], 0
        if held:
            yield row()

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), ids (little-endian 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_planes(row["plane_bytes"], row["planes"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["part_start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "part", "start", "ids"],
                )

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("earlier")
    )  # a row for each task that wrote, hence the window over all and the broadcast
    rows = chunks.select("part", "part_start", "doc_ids", "doc_tokens", "plane_bytes", "planes").mapInArrow(decode, ROW_SCHEMA)
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "ids")
