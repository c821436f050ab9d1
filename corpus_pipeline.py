"""A corpus of documents made ready for training, in stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return the columns of ``documents``; the
last returns the packed training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.decontaminate import find_leaks
from seriescast.llm.language import UNKNOWN, identify_languages, train_language_model
from seriescast.llm.line_templates import drop_recurring_lines
from seriescast.llm.near_join import near_duplicates
from seriescast.llm.packing import pack_documents
from seriescast.llm.tables import written
from seriescast.llm.token_ids import tokenizer_spec
from seriescast.sources.tables import read_table


def _set_aside(docs: DataFrame, names: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of ``docs``, whose own columns of these ``names`` are kept from being replaced by it."""
    held = {name: f"_own_{name}" for name in names if name in docs.columns}
    kept = stage(docs.withColumnsRenamed(held)).drop(*held)
    return kept.withColumnsRenamed({aside: name for name, aside in held.items()}).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; a missing ``lang`` is filled in.

    Texts without letters go, and those of which no language is more likely
    than all others together. Without any labelled document all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs

    def known(rows: DataFrame) -> DataFrame:
        found = identify_languages(rows, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _set_aside(docs, ["lang_pred", "score"], known)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across documents."""
    return _set_aside(
        docs, ["lines_dropped"], lambda rows: drop_recurring_lines(rows).withColumn("n_chars", F.length("text").cast("long"))
    )


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id.

    Repeated rows of it count as one; rows without a doc_id stay.
    """
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").withColumn("_hash", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "_hash"]).select(docs.columns).union(docs.where("doc_id IS NULL"))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    same = docs.doc_id.eqNullSafe(F.col("leak_id")) & (F.xxhash64(docs.text) == F.col("leak_hash"))
    return docs.join(leaks, same, "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in windows of 2048; a row per piece of a document."""
    return pack_documents(docs, tokenizer_spec(spark), end_id=1, window=2048)


STAGES = [
    ("language", known_language),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each_class),
    ("decontamination", without_leaks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
