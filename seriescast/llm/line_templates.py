"""Lines that recur across documents, found by a tree of line templates.

A line falls to a leaf by its number of words and its first three words, with
numbers masked. In a leaf, a word that few documents have at its place is a
variable field; what remains is the line's template. Leaves and words are
only counted, so a leaf of any size is spread over all tasks.

A template is boilerplate if it recurs in documents that are otherwise their
own text. Copies of a document share all their lines; most of their text
recurs, and so they support no template by themselves. In such documents what
stands next to a line tells a notice that is longer than the posts above it,
with other neighbours nearly everywhere, from a line of a copied text, whose
neighbours are copied too. So a text is never lost because it was copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import broadcast_if_small, written

DEPTH = 3

#: A template with variable fields needs so many fixed words, and such a share of all.
FIXED_WORDS = 5
FIXED_SHARE = 0.8
BROADCAST_ROWS = 2_000_000


def _spaced(line: Column) -> Column:
    """The line's words, one space apart."""
    return F.trim(F.regexp_replace(line, r"\s{2,}|[\t\r\f\x{a0}]", " "))


def _masked(words: Column) -> Column:
    """Words, one space apart, with a mark for each that has a digit."""
    return F.regexp_replace(words, r"(?<![^ ])[^ \d]*+\d[^ ]*+", "<*>")


def recurring_lines(docs: DataFrame, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_hash, line) for the lines of ``docs`` (doc_id, text) to drop; ``line`` is the masked line's hash.

    A line goes if its template is in ``min_docs`` documents or more of which
    most text does not recur, or between lines that differ in at least half of
    its documents. Lines of one or two words count only without digits: they
    have no variable fields.
    """
    spaced = F.transform(F.split("text", "\n"), lambda raw: F.struct(F.length(raw).alias("chars"), _spaced(raw).alias("spaced")))
    filled = docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").alias("doc_chars"),
        F.filter(spaced, lambda line: line.spaced != "").alias("parsed"),
    )

    def opening(spaced: Column) -> Column:
        return F.xxhash64(_masked(F.substring_index(spaced, " ", DEPTH)))

    def to_leaves(lines: DataFrame) -> DataFrame:
        n_words = F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1
        lines = lines.withColumn("n_words", n_words).where((F.col("n_words") >= DEPTH) | ~F.rlike("spaced", F.lit(r"\d")))
        return lines.withColumn("leaf", F.xxhash64("n_words", "opening"))

    # An inner explode would first parse all texts once more, to leave out those without lines.
    counted = filled.select("doc_id", "text_hash", F.explode_outer("parsed.spaced").alias("spaced")).where("spaced IS NOT NULL")
    counted = counted.withColumn("opening", opening(F.col("spaced")))
    # Lines with the openings of those beside them; the openings are a column of their own, so that they are worked out once.
    opened = filled.withColumn("opening", F.transform("parsed", lambda line: opening(line.spaced)))
    beside = F.arrays_zip(
        "parsed", "opening", F.concat(F.array(F.lit(None).cast("long")), "opening").alias("before"),
        F.slice("opening", F.lit(2), F.greatest(F.size("parsed"), F.lit(1))).alias("after"),
    )
    lines = opened.select("doc_id", "text_hash", "doc_chars", F.explode(beside).alias("line")).where("line.parsed IS NOT NULL")
    lines = to_leaves(lines.select("doc_id", "text_hash", "doc_chars", "line.parsed.*", "line.opening", "line.before", "line.after"))
    doc = ["doc_id", "text_hash"]

    leaves = to_leaves(counted).select("leaf", *doc).distinct().groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf")
    leaves = written(leaves, "line-leaves")
    places = lines.join(broadcast_if_small(leaves, BROADCAST_ROWS), "leaf", "left_semi").withColumn("masked", _masked(F.col("spaced")))
    places = places.select(
        *doc, "doc_chars", "leaf", F.split("masked", " ").alias("words"), F.xxhash64("masked").alias("line"), "chars", "before", "after"
    )
    places = written(places, "lines")

    distinct = places.groupBy("leaf", "line").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))
    words = distinct.select("leaf", "line", "n", F.posexplode("words").alias("at", "word"))
    common = words.groupBy("leaf", "at", "word").agg(F.sum("n").alias("all")).where(F.col("all") >= min_docs)
    fixed = F.col("all").isNotNull()
    templates = (
        words.join(common, ["leaf", "at", "word"], "left")
        .groupBy("leaf", "line")
        .agg(
            F.bit_xor(F.xxhash64("at", F.when(fixed, F.col("word")))).alias("form"),
            F.sum(fixed.cast("int")).alias("n_fixed"),
            F.count(F.lit(1)).alias("n_words"),
        )
        .where((F.col("n_fixed") == F.col("n_words")) | (F.col("n_fixed") >= F.greatest(F.lit(FIXED_WORDS), FIXED_SHARE * F.col("n_words"))))
        .select("line", F.xxhash64("leaf", "form").alias("template"))
    )
    used = written(places.drop("words", "leaf").join(templates, "line"), "line-templates")

    def recurring(rows: DataFrame) -> DataFrame:
        return rows.select("template", *doc).distinct().groupBy("template").count().where(F.col("count") >= min_docs).select("template")

    def of_these(rows: DataFrame, templates: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(written(templates, "templates"), BROADCAST_ROWS), "template", "left_semi")

    repeated = written(of_these(used, recurring(used)), "repeated-lines")
    own = repeated.groupBy(*doc).agg(F.sum("chars").alias("chars"), F.first("doc_chars").alias("doc_chars"))
    copies = written(own.where("2 * chars > doc_chars").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")), "copies")
    is_copy = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash"))
    supported = recurring(repeated.join(copies, is_copy, "left_anti"))

    # A side with few neighbours is where documents begin or end, and tells nothing.
    sides = {side: (F.count(side), F.count_distinct(side)) for side in ("before", "after")}
    counts = [e.alias(f"{side}_{name}") for side, both in sides.items() for name, e in zip(("all", "kinds"), both)]
    beside = repeated.join(copies, is_copy, "left_semi").groupBy("template").agg(*counts)
    open_end = {side: F.col(f"{side}_all") < min_docs for side in sides}
    differ = {side: (F.col(f"{side}_kinds") >= min_docs) & (2 * F.col(f"{side}_kinds") >= F.col(f"{side}_all")) for side in sides}
    alone = beside.where((open_end["before"] | differ["before"]) & (open_end["after"] | differ["after"]) & (differ["before"] | differ["after"]))
    return of_these(repeated, supported.union(alone.select("template")).distinct()).select(*doc, "line").distinct()


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5) -> DataFrame:
    """``docs`` without recurring lines, with the column ``lines_dropped``; a column of that name is replaced.

    Other lines keep their order and white space. Null texts stay null.
    """
    found = recurring_lines(docs, min_docs).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("_lines"))
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_hash"), "_lines")
    rows = docs.join(found, docs.doc_id.eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs.text) == F.col("_hash")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_lines", F.xxhash64(_masked(_spaced(line)))))
    rows = rows.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))
    rows = rows.withColumn("lines_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(dropped))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    return rows.withColumn("text", text).drop("_doc_id", "_hash", "_lines", "_kept")
