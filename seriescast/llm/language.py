"""Language identification by known words, then ever shorter character n-grams.

A word that was seen in training counts with its logarithmic frequency in
each language. For other words the longest n-grams that were seen decide: the
mean of their logarithmic frequencies, at the greatest length at which the
word has any that are known. A text's scores are sums over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.token_ids import text_slices
from seriescast.llm.words import word_codes

UNKNOWN = "und"
NOT_LETTERS = r"[^\pL\pM]+"
LONGEST = 5


@dataclass
class LanguageModel:
    """Logarithmic frequencies by language: a row for each word, and for each n-gram (its length is its level)."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def score(self, word: str) -> np.ndarray:
        """Scores of a word for each language; zeros if nothing of it is known."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = f"_{word}_"
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)


def _log_frequencies(rows: list, languages: list[str]) -> dict[str, np.ndarray]:
    """From (lang, item, n): log of each item's share in each language, with a count of a half where it is missing."""
    place = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, item, n in rows:
        counts.setdefault(item, np.full(len(languages), 0.5, np.float32))[place[lang]] += n
    totals = sum(counts.values(), np.ones(len(languages), np.float32))
    return {item: np.log(n / totals) for item, n in counts.items()}


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 2000, items_per_language: int = 10_000, max_languages: int = 200
) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a language or text are left out.

    Of each language about ``texts_per_language`` whole texts are used, chosen
    by their hashes, and the ``items_per_language`` most frequent words and
    n-grams of each length are kept. ``max_languages`` bounds the languages,
    the most frequent first.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, int(1e6 * min(1, texts_per_language / r["count"])))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("item")
    words = chosen.select("lang", word).where("item != ''").groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")).cache()
    padded = words.select("lang", "n", F.concat(F.lit("_"), "item", F.lit("_")).alias("word"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("word")))
    pieces = F.transform(
        lengths, lambda k: F.transform(F.sequence(F.lit(1), F.length("word") - k + 1), lambda i: F.substring("word", i, k))
    )
    grams = padded.select("lang", "n", F.explode(F.flatten(pieces)).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))

    def most_frequent(counts: DataFrame, *each: Column) -> list:
        rank = F.row_number().over(Window.partitionBy("lang", *each).orderBy(F.desc("n"), "item"))
        return counts.withColumn("rank", rank).where(F.col("rank") <= items_per_language).select("lang", "item", "n").collect()

    languages = sorted(r.lang for r in sizes)
    frequent = most_frequent(words), most_frequent(grams, F.length("item"))
    words.unpersist()
    return LanguageModel(languages, *(_log_frequencies(rows, languages) for rows in frequent))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share (0 to 1) of the likelihood; both replace such columns.

    The whole text counts. A null text, one without letters, and any text if
    nothing was learned get ``und`` with score 0. Of equally likely languages
    the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def identified(texts: pa.Array) -> pa.Array:
        model = shared.value
        best, share = [], []
        for part in text_slices(texts):
            words, codes, per_text = word_codes(part, NOT_LETTERS)
            if not model.languages or not len(codes):
                best += [UNKNOWN] * len(part)
                share += [0.0] * len(part)
                continue
            each = np.stack([model.score(w) for w in words]).astype(np.float64)
            lettered = pc.fill_null(pc.match_substring_regex(part, r"\pL"), False).to_numpy(zero_copy_only=False)
            ends = np.cumsum(per_text)
            totals = np.stack([np.append(0, np.cumsum(s[codes])) for s in each.T], axis=1)
            totals = totals[ends] - totals[ends - per_text]
            chances = np.exp(totals - totals.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            best += [model.languages[k] if known else UNKNOWN for k, known in zip(chances.argmax(axis=1), lettered)]
            share += np.where(lettered, chances.max(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(share, pa.float64())], ["lang_pred", "score"])

    # Not deterministic for the optimizer, which else repeats the call for a filter on its result.
    found = docs.withColumn("_found", identified.asNondeterministic()("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
