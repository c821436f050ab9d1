"""Shards of equal size by histogram sort.

Rows are ordered by a hash of their text, then of their doc_id, so equal
texts are neighbours. The cuts between shards are found by counting: in each
round the exact bytes below evenly spaced candidate keys are summed over all
partitions, and a cut whose best candidate is still too far off is refined
between the two candidates around it. Only then are the rows exchanged, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import written

#: Hexadecimal digits of the key that a round adds: 256 candidates between two others.
DIGITS = 2
KEY_DIGITS, TEXT_DIGITS = 32, 16

#: Equal texts are parted only if they outweigh this share of a shard.
GROUP_SHARE = 0.2
TASK_BYTES = 256 << 20

#: Sorts after every hexadecimal digit.
AFTER = "~"


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[str]:
    """Cuts that part ``keys`` (key, size) into ``n_shards`` of equal size; a cut belongs to the shard after it.

    Each is within ``tolerance`` of a shard's mean size, or lies at the edge of a single key or of equal texts.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / n_shards
    cuts: dict[int, str] = {}
    open_cuts = {i: ("", 0) for i in range(1, n_shards)}  # the key's first digits, and the bytes below these
    for digits in range(DIGITS, KEY_DIGITS + 1, DIGITS):
        if not open_cuts or not total:
            break
        near = F.substring("key", 1, digits - DIGITS).isin(sorted({p for p, _ in open_cuts.values()}))
        counted = keys.where(near).groupBy(F.substring("key", 1, digits).alias("cell")).agg(
            F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single")
        )  # at most 256 cells for each open cut
        cells = sorted(counted.collect())
        for i, (prefix, below) in list(open_cuts.items()):
            target = total * i / n_shards
            for cell in (c for c in cells if c.cell.startswith(prefix)):
                if below + cell.size >= target:
                    break
                below += cell.size
            before, after = target - below, below + cell.size - target
            whole = cell.single or digits == KEY_DIGITS or digits == TEXT_DIGITS and cell.size <= GROUP_SHARE * total / n_shards
            if min(before, after) <= slack or whole:
                cuts[i] = cell.cell if before <= after else cell.cell + AFTER
                del open_cuts[i]
            else:
                open_cuts[i] = (cell.cell, below)
    return [cuts[i] for i in sorted(cuts)]


def shard_by_bytes(docs: DataFrame, n_shards: int, row_bytes: int = 16, tolerance: float = 0.002) -> DataFrame:
    """``docs`` with the columns ``size``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    A row's size is its text's UTF-8 bytes, none for null, plus ``row_bytes``.
    Shards have nearly the same size; equal texts share a shard unless they
    weigh more than a fifth of one. Rows with the same doc_id and text are alike and
    lie together. Columns of ``docs`` with the added names are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_bytes
    key = F.concat(_hex(F.xxhash64("text")), _hex(F.xxhash64("doc_id")))
    keys = written(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    cuts = find_splitters(keys, n_shards, tolerance)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("_key"))) if cuts else F.lit(0)

    total = keys.agg(F.sum("size")).first()[0] or 0
    tasks = math.ceil(total / n_shards / TASK_BYTES) or 1
    part = F.pmod(F.xxhash64("_key"), F.lit(tasks))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", shard.cast("int")).withColumn("_part", part)

    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys.withColumnRenamed("key", "_key")).groupBy("shard", "_part").count()
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("shard", "_part").orderBy("_key")
    rows = placed(docs.withColumns({"size": size, "_key": key})).withColumn("slot", F.row_number().over(inside) - 1)
    return (
        rows.join(F.broadcast(offsets), ["shard", "_part"])  # a row for each TASK_BYTES of the input
        .withColumn("slot", F.col("slot") + F.col("_earlier"))
        .drop("_key", "_part", "_earlier")
    )
