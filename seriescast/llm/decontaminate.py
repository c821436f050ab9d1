"""Benchmark items in documents, also with other numbers, names and units.

Numbers, capitalised words and units after numbers are replaced by typed
placeholders, and the resulting templates are compared in windows of five
words by a hash join. Capital letters may be lost or added in a copy, so windows
of the lower-case words, with placeholders for numbers only, are compared too. Of an item whose template is found, the words behind the
placeholders must agree: each value of the item stands for the same value of
the document wherever it occurs, and no two for the same one. A document may
hold an item several times with different values, so this is asked of each
stretch of the document about as long as the item, as well as of the whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import written

WORDS = 5

#: Words of a window that must stand for themselves; windows of hardly anything but placeholders are found everywhere.
LITERALS = 2

#: Windows of items sent to the executors at once; of more, each block is joined by itself.
BLOCK_WINDOWS = 2_000_000

#: Words of a document taken apart at once. Forms, windows and matches are held for these only; of the whole text, just its words.
PIECE_WORDS = 2_000

#: What parts words, besides white space.
PUNCTUATION = r"""[\s.,;:!?"'()\[\]{}<>«»„“”‘’…¿¡*_`|]+"""
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|inches|feet|yards|miles|meters|metres|kilometers|kilometres|mg|g|kg|t|lb|lbs|oz|grams|kilograms|"
    "pounds|ounces|ml|cl|l|liters|litres|gallons|seconds|minutes|hours|days|weeks|months|years|percent|%|dollars|cents|euros|"
    "euro|usd|eur|€|degrees|mph|kmh|w|kw|v|hz|khz|mhz|ghz|kb|mb|gb|tb"
)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _numbered(plain: Column) -> Column:
    """The words with # for numbers."""
    return F.regexp_replace(plain, r"(?<![^ ])[^ \p{L}]?\d[^ ]*", "#")


def _forms(numbered: Column) -> Column:
    """The words with all placeholders: # for numbers, % for units after them, @ for capitalised words."""
    form = F.regexp_replace(numbered, rf"(?<![^ ])# (?i:{UNITS})(?![^ ])", "# %")
    return F.split(F.lower(F.regexp_replace(form, r"(?<![^ ])\p{Lu}[^ ]*", "@")), " ")


def _windows(forms: Column) -> Column:
    """A hash of each window of the forms; a text of fewer words has one window, which only such texts share."""
    n = F.size(forms)
    shifts = F.arrays_zip(*[F.slice(forms, k + 1, F.greatest(n - WORDS + 1, F.lit(0))).alias(f"w{k}") for k in range(WORDS)])
    windows = F.transform(shifts, lambda w: F.xxhash64(*[w[f"w{k}"] for k in range(WORDS)]))
    none = F.array().cast("array<bigint>")
    return F.when(n >= WORDS, windows).when(forms[0] == "", none).otherwise(F.array(F.xxhash64(forms, n)))


def _bare(text: str) -> Column:
    """The text's words, parted by single spaces."""
    return F.trim(F.regexp_replace(text, PUNCTUATION, " "))


def _split(bare: Column) -> Column:
    """The lower-case ``words``, their ``forms`` with all placeholders and their ``plain`` forms, with those for numbers only."""
    return _once(
        bare,
        lambda b: _once(
            _numbered(b), lambda n: F.struct(F.split(F.lower(b), " ").alias("words"), _forms(n).alias("forms"), F.split(F.lower(n), " ").alias("plain"))
        ),
    )


def _pieces(bare: Column) -> Column:
    """(start, piece) of the words: ``PIECE_WORDS`` from ``start`` on, and the ``WORDS`` after them.

    A word's form can depend on the word before it. So the window at a piece's
    first word is left to the piece before, which holds it too.
    """

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(PIECE_WORDS))
        return F.transform(starts, lambda at: F.struct(at.alias("start"), F.array_join(F.slice(words, at + 1, PIECE_WORDS + WORDS), " ").alias("piece")))

    def pieces(b: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("start"), b.alias("piece")))
        return F.when(F.length(b) < 2 * PIECE_WORDS, whole).when(b.isNotNull(), _once(F.split(b, " "), cut))

    return _once(bare, pieces)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of each item, by its forms and by its plain forms, that have enough words of their own.

    ``item_slots`` are the window's words, each null unless a placeholder
    stands for it; ``open`` tells whether the window can be found with other names.
    """
    items = benchmark.select("item_id", "text").distinct().select("item_id", _split(_bare("text")).alias("split")).select("item_id", "split.*")
    both = F.arrays_zip(_windows(F.col("forms")).alias("form"), _windows(F.col("plain")).alias("plain"))
    items = items.select("*", F.posexplode(both).alias("item_at", "both"))

    def part(of: str) -> Column:
        return F.slice(of, F.col("item_at") + 1, WORDS)

    def enough(of: str, *placeholders: str) -> Column:
        return F.size(F.filter(part(of), lambda w: ~w.isin(*placeholders))) >= F.least(F.lit(LITERALS), F.size("words"))

    slots = F.zip_with(part("words"), part("forms"), lambda word, form: F.when(form.isin("#", "@", "%"), word))
    items = items.select(
        "item_id", "item_at", "both", slots.alias("item_slots"), F.size("words").alias("length"), enough("forms", "#", "@", "%").alias("open"), enough("plain", "#").alias("told")
    )
    windows = F.array_distinct(F.array(F.when(F.col("open"), F.col("both.form")), F.when(F.col("told"), F.col("both.plain"))))
    return items.withColumn("window", F.explode(windows)).where("window IS NOT NULL").drop("both", "told")


def _stretches(start: Column, length: Column) -> Column:
    """The whole document (null), and the two stretches, half a length apart, in which an item of this length starts."""
    return F.array(F.lit(None).cast("bigint"), 2 * F.floor(start / length), 2 * F.floor(start / length + 0.5) + 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, share, verbatim) for each item of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    ``share`` of the item's windows, ``least_share`` or more, are in the
    document; ``verbatim`` tells whether the values are the item's own, in capitals or not.
    text_hash (xxhash64) tells rows with the same doc_id apart. Null and
    empty texts have no windows. Items that consist of placeholders almost
    only cannot be told from other texts and are not looked for.
    """
    items = written(_item_windows(benchmark), "benchmark-windows")
    open_at = F.when(F.col("open"), F.col("item_at"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"), F.countDistinct(open_at).alias("n_open_windows"))

    # Arrays are columns before they are exploded, or each of their rows would get a copy of the whole; an inner explode would compute them twice.
    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _pieces(_bare("text")).alias("pieces"))
    held = held.select("doc_id", "text_hash", F.inline_outer("pieces"))
    both = _once(_split(F.col("piece")), lambda s: F.struct(s["words"].alias("words"), _windows(s["forms"]).alias("forms"), _windows(s["plain"]).alias("plain")))
    held = held.select("doc_id", "text_hash", "start", both.alias("both")).select("doc_id", "text_hash", "start", "both.*")
    changed = F.zip_with("forms", "plain", lambda form, plain: F.when(form != plain, plain))  # what is equal is compared once
    held = held.select("doc_id", "text_hash", "start", "words", F.size("forms").alias("n"), F.concat("forms", changed).alias("windows"))
    held = held.select("doc_id", "text_hash", "start", "words", "n", F.posexplode_outer("windows").alias("at", "window"))
    held = held.withColumn("piece_at", F.col("at") % F.col("n")).where("start = 0 OR piece_at > 0").drop("at", "n")
    blocks = math.ceil(items.count() / BLOCK_WINDOWS) or 1
    matches = None
    for block in range(blocks):
        some = F.broadcast(items.where(F.pmod("window", F.lit(blocks)) == block))
        # A match takes along the words of its window only: the matches of a piece are held at once, and would need its length squared.
        # They are compared with the item's after the matches are written, as Spark would put off cutting them out until then.
        found = held.join(some, "window").select(
            "doc_id", "text_hash", "item_id", "item_at", (F.col("start") + F.col("piece_at") - F.col("item_at")).alias("item_start"),
            "length", "open", "item_slots", F.slice("words", F.col("piece_at") + 1, WORDS).alias("words"),
        )
        matches = found if matches is None else matches.union(found)

    stretch = ["doc_id", "text_hash", "item_id", "stretch"]
    matches = written(matches, "benchmark-matches")
    values = F.filter(
        F.arrays_zip(F.col("item_slots").alias("item"), F.col("words").alias("doc")), lambda p: p["item"].isNotNull() & p["doc"].isNotNull()
    )
    matches = matches.withColumn("values", values).withColumn("same", F.forall("values", lambda p: p["item"] == p["doc"]))
    matches = matches.withColumn("stretch", F.explode(_stretches(F.col("item_start"), F.col("length"))))
    windows = matches.groupBy(*stretch, "item_at").agg(F.bool_or("open").alias("open"), F.bool_or("same").alias("same"))
    windows = windows.groupBy(stretch).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"), F.count_if("same").alias("n_same"))
    # A long text can have any number of values for an item, so they are counted as rows and never gathered.
    values = matches.select(*stretch, F.explode("values").alias("value")).select(*stretch, "value.*").distinct()
    values = values.groupBy(stretch).agg(
        F.count("*").alias("pairs"), F.countDistinct("item").alias("of_item"), F.countDistinct("doc").alias("of_doc")
    )
    counts = ["n", "n_open", "n_same", "pairs", "of_item", "of_doc"]
    held_items = windows.unionByName(values, allowMissingColumns=True).groupBy(stretch).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts])

    share = F.greatest(F.col("n") / F.col("n_windows"), F.try_divide("n_open", "n_open_windows"))
    same_share = F.col("n_same") / F.col("n_windows")
    consistent = F.least("of_item", "of_doc") >= F.lit(least_share) * F.col("pairs")
    return (
        held_items.join(sizes, "item_id")
        .where((share >= least_share) & consistent | (same_share >= least_share))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(share).alias("share"), F.bool_or(F.col("n_same") == F.col("n")).alias("verbatim"))
    )
