"""Packing documents into fixed-size training windows by the sum-of-squares rule.

A document's ids fill whole windows first. What is left over goes, as it
arrives, to the fill level that minimises the sum over levels of the squared
number of partially filled windows at that level. This keeps the open windows
spread over many levels, so that a later piece of almost any length finds one
that it fills exactly. The state is an array with one count per level.

Each task packs the rows it reads on its own: no row is exchanged, and the
windows left open at the end are few against those a task fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from seriescast.llm.token_ids import encoded_rows

PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
ROWS_PER_BATCH = 512


class FillLevels:
    """Partially filled windows by fill level, and the sum-of-squares choice among them."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """(window's number, offset in it) for a piece of ``size`` ids, 1 to ``window``."""
        added = 2 * self.counts[size:] + 1  # to the sum of squares, at the level that the piece makes
        added[-1] = 0  # a full window has left the levels
        taken = 2 * self.counts[: self.window - size + 1] - 1
        taken[0] = 0  # a new window leaves no level
        usable = self.counts[: self.window - size + 1] > 0
        usable[0] = True
        change = np.where(usable, added - taken, np.iinfo(np.int64).max)
        level = self.window - size - int(np.argmin(change[::-1]))  # the fullest of equals
        if level:
            number = self.open[level].pop()
            self.counts[level] -= 1
        else:
            number, self.made = self.made, self.made + 1
        if level + size < self.window:
            self.open[level + size].append(number)
            self.counts[level + size] += 1
        return number, level


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into windows of ``window`` ids; one row per piece of a document.

    Every document is encoded with the tokenizer of that JSON text and ends
    with ``end_id``, so an empty or null text is one id. A piece has its place
    in the document (``start``), its ids (little-endian 32-bit), the length of
    the whole document, and its window and offset there. Equal or missing
    doc_ids do not matter: each row is packed by itself.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        first, levels, rows = TaskContext.get().partitionId() << 36, FillLevels(window), []
        for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                number, offset = levels.place(len(piece))
                rows.append((doc_id, start, piece.astype("<u4").tobytes(), len(ids), first + number, offset))
            if len(rows) >= ROWS_PER_BATCH:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
