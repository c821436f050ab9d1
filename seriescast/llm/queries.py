"""The operators applied to a folder of corpus tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each function takes (spark, data_dir) and runs over the whole table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.decontaminate import find_leaks
from seriescast.llm.exact_dedup import exact_duplicates
from seriescast.llm.html_text import extract_main_text
from seriescast.llm.language import identify_languages, train_language_model
from seriescast.llm.lexical_search import search
from seriescast.llm.line_templates import drop_recurring_lines
from seriescast.llm.near_join import near_duplicates
from seriescast.llm.packing import pack_documents
from seriescast.llm.resample import rank_by_likeness
from seriescast.llm.sharding import shard_by_bytes
from seriescast.llm.surrogates import replace_personal_data
from seriescast.llm.tables import new_folder
from seriescast.llm.token_files import read_token_files, write_token_files
from seriescast.llm.token_ids import tokenizer_spec
from seriescast.llm.toxicity import score_toxicity, train_toxicity_model
from seriescast.sources.tables import read_table


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents to token files and reports, per document, what the files hold.

    doc_id, start (ids of all documents before it), n_tokens (with the end id
    2), ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_spec(spark), end_id=2)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into windows of 2048 ids; a row per piece, with the end id 1 after each document.

    doc_id, start (its document's ids before it), length, ids_crc32,
    doc_tokens (ids of the document), sequence_id, offset (in the window).
    """
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_spec(spark), end_id=1, window=2048)
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text (empty if there is none), n_chars."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def languages_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that a third of the documents (``held_out``) takes no part in."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    sharded = shard_by_bytes(read_table(spark, data_dir, "documents"), n_shards=40)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: doc_id, class_id (its smallest doc_id), n_links (similar texts)."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items are in which documents: doc_id, item_id, share (of the item), verbatim."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "share", "verbatim").distinct()


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents: doc_id, lines_dropped, text."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "lines_dropped", "text"
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced: doc_id, text, found (entities by kind).

    The key is the session's ``spark.seriescast.surrogateKey``; without it each run draws a new one.
    """
    key = spark.conf.get("spark.seriescast.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), key.encode())


def likest_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark: doc_id, n_features, weight, score, rank."""
    return rank_by_likeness(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def best_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item: item_id, rank, doc_id, score."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that a quarter of the labels (``held_out``) takes no part in."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
