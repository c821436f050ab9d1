"""Exact duplicates by a distributed content sort.

Normalised texts are range-partitioned by sampled splitters and sorted, so
that equal texts lie next to each other; each text is then compared in full
with its neighbour, and of a run of equals the smallest doc_id stays. The
splitters are taken from a short key, the text's first characters and its
hash, so that sampling never gathers long texts.

A text with very many copies would fill one partition. Such texts are counted
first, and their copies are dealt over pieces that are sorted apart; the
pieces' smallest ids and sizes are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import written

#: More than one white-space character, or one that is not a space: what becomes one space.
WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

#: Copies that one task takes, at least; and the number of texts that can be split, at most.
PIECE_ROWS = 1000
SPLIT_TEXTS = 100_000


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    doc_id; keep_id, the smallest doc_id of the group; group_size; kept, true
    for exactly one row of each group, also if rows repeat; text_sha256 of the
    normalised text. Texts are equal if they are identical after each run of
    white space is replaced by one space; null counts as empty. Rows without
    a doc_id stay only if no other row of the group has one.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    rows = docs.select("doc_id", text.alias("text")).withColumn("digest", F.xxhash64("text"))

    piece = max(PIECE_ROWS, docs.count() // SPLIT_TEXTS)
    copies = rows.groupBy("digest").count().where(F.col("count") > piece)
    split = copies.select("digest", F.ceil(F.col("count") / piece).alias("pieces"))  # SPLIT_TEXTS rows at most
    rows = rows.join(F.broadcast(split), "digest", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0))
    )

    key = ["head", "digest", "piece"]
    placed = rows.withColumn("head", F.substring("text", 1, 16)).repartitionByRange(*key)
    equals = Window.partitionBy(*key, "text").orderBy(F.col("doc_id").asc_nulls_last())
    whole = equals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = placed.select(
        "doc_id",
        F.col("pieces").isNotNull().alias("in_pieces"),
        F.row_number().over(equals).alias("place"),
        F.first("doc_id").over(whole).alias("first_id"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    compared = written(compared, "content-sort")

    joined = compared.where("in_pieces AND place = 1").groupBy("text_sha256").agg(
        F.min("first_id").alias("all_first"), F.sum("n").alias("all_n")
    )
    keep_id = F.when(F.col("in_pieces"), F.col("all_first")).otherwise(F.col("first_id"))
    return compared.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("first_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
