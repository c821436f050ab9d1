"""Toxicity of texts, learned by weak supervision.

Many weak voters judge a text: lexicon voters, each a word or word beginning
that toxic texts hold more often, and pattern voters for shouting, masked
letters and the like. A voter speaks up where a text has more of what it looks
for than clean texts of that length have by chance.

A generative label model treats the true label as unseen. It estimates how
often each voter, and the annotators' label among them, is right, and how far
voters agree beyond what the label explains; voters that always agree count
as one. Its posterior labels then train a linear classifier on the strength of
the voters' evidence, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import written
from seriescast.llm.token_ids import text_slices
from seriescast.llm.words import split_words

#: What the pattern voters count (RE2): shouted words, strings of marks, masked letters, direct address.
PATTERNS = (r"\b[A-Z]{4,}\b", r"[!?]{2,}", r"\pL[*#@$]+\pL", r"(?i)\b(?:you are|you're|du bist|tu es|eres)\b")
#: Lengths of the word beginnings that a lexicon voter may look for, and the mark after whole words.
BEGINNINGS, WHOLE = range(3, 9), "_"
#: More repeats in one text say no more about a word.
MOST_REPEATS = 4
#: Evidence (a logarithmic likelihood ratio) from which a voter speaks up, and above which it says no more.
SPEAKS_UP, STRONGEST = 4.0, 10.0


@dataclass
class ToxicityModel:
    """Voters with their rates in clean texts (per word), and the classifier's weights after its bias."""

    lexicon: list[str]
    rates: np.ndarray
    bias: float
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """A row per text, a column per voter: how surprising its count would be in a clean text of that length."""
        words, n_words = split_words(pc.utf8_lower(texts))
        coded = words.dictionary_encode()
        voter = _matching(coded.dictionary, self.lexicon)[coded.indices.to_numpy(zero_copy_only=False)]
        text = np.repeat(np.arange(len(texts)), n_words)
        size = len(self.lexicon)
        counts = np.zeros((len(texts), size + len(PATTERNS)))
        found = np.bincount((text * size + voter)[voter >= 0], minlength=len(texts) * size)
        counts[:, :size] = found.reshape(len(texts), size)
        for i, pattern in enumerate(PATTERNS):
            counts[:, size + i] = pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        expected = np.maximum(np.outer(n_words, self.rates), 1e-9)
        surprise = counts * np.log(np.maximum(counts, 1e-9) / expected) - counts + expected
        return np.where(counts > expected, np.minimum(surprise, STRONGEST), 0.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        return _chance(self.bias + self.evidence(texts) @ self.weights)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _matching(words: pa.Array, lexicon: list[str]) -> np.ndarray:
    """The number of the lexicon's entry that each word begins with or equals, or -1; no entry begins another."""
    found = np.full(len(words), -1)
    entries = {n: [i for i, e in enumerate(lexicon) if not e.endswith(WHOLE) and len(e) == n] for n in BEGINNINGS}
    entries[0] = [i for i, e in enumerate(lexicon) if e.endswith(WHOLE)]
    for n, numbers in entries.items():
        if numbers:
            looked_up = pa.array([lexicon[i].removesuffix(WHOLE) for i in numbers], words.type)
            place = pc.index_in(pc.utf8_slice_codeunits(words, 0, n) if n else words, value_set=looked_up)
            place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False)
            found = np.where(place >= 0, np.append(numbers, -1)[place], found)
    return found


def _word_counts(sample: DataFrame) -> DataFrame:
    """(item, toxic, n, texts): how often each word and word beginning is in texts of either label; item '' counts all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                toxic = batch["toxic"].slice(at, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
                at += len(texts)
                words, n_words = split_words(pc.utf8_lower(texts))
                coded = words.dictionary_encode()
                codes, text = coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), n_words)
                long_enough = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)
                total = np.bincount(toxic, n_words, minlength=2).astype(np.int64)
                yield _rows([""] * 2, np.arange(2), total, np.bincount(toxic, minlength=2))
                for n in (0, *BEGINNINGS):
                    items = pc.utf8_slice_codeunits(coded.dictionary, 0, n) if n else pc.binary_join_element_wise(coded.dictionary, *(pa.scalar(v, coded.dictionary.type) for v in (WHOLE, "")))
                    items = items.dictionary_encode()
                    item = items.indices.to_numpy(zero_copy_only=False).astype(np.int64)[codes]
                    held, times = np.unique((item * len(texts) + text)[long_enough[codes] >= max(n, BEGINNINGS[0])], return_counts=True)
                    item, owner = np.divmod(held, len(texts))
                    keys, back = np.unique(item * 2 + toxic[owner], return_inverse=True)
                    n_times = np.bincount(back, np.minimum(times, MOST_REPEATS), len(keys)).astype(np.int64)
                    yield _rows(items.dictionary.take(pa.array(keys // 2)), keys % 2, n_times, np.bincount(back, minlength=len(keys)))

    return sample.mapInArrow(counted, "item string, toxic int, n long, texts long")


def _rows(items, toxic: np.ndarray, n: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(items, pa.string()) if isinstance(items, list) else items.cast(pa.string())]
    columns += [pa.array(v, t) for v, t in ((toxic, pa.int32()), (n, pa.int64()), (texts, pa.int64()))]
    return pa.record_batch(columns, names=["item", "toxic", "n", "texts"])


def choose_lexicon(sample: DataFrame, most: int, least_ratio: float = 12.0) -> tuple[list[str], list[float]]:
    """Up to ``most`` words and word beginnings that set toxic texts apart, and their rates in clean texts.

    The clearest goes first, by the likelihood ratio of its counts. Of entries
    that begin one another only the clearest stays, the longest of equals.
    """
    of = lambda column, label: F.sum(F.when(F.col("toxic") == label, F.col(column)).otherwise(0))
    counts = written(_word_counts(sample).groupBy("item").agg(of("n", 1).alias("a"), of("n", 0).alias("b"), of("texts", 1).alias("texts")), "word-counts")
    words = counts.where("item = ''").first()
    if words is None or not words.a or not words.b:
        return [], []
    expected = (F.col("a") + F.col("b")) / (words.a + words.b)
    part = lambda n, of_all: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (expected * of_all))).otherwise(0.0)
    ratio = 2 * (part("a", words.a) + part("b", words.b))
    clear = counts.where(f"item != '' AND texts >= 2 AND a * {words.b}D > b * {words.a}D").withColumn("ratio", F.round(ratio, 6)).where(F.col("ratio") > least_ratio)
    whole = F.endswith(F.col("item"), F.lit(WHOLE))
    ordered = clear.orderBy(F.desc("ratio"), F.desc(F.length("item") - whole.cast("int")), whole, "item").limit(100 * most).collect()
    chosen, begun, lexicon = set(), set(), {}
    for row in ordered:
        word = row["item"].removesuffix(WHOLE)
        beginnings = {word[:n] for n in range(1, len(word) + 1)}
        if len(lexicon) < most and not beginnings & chosen and word not in begun:
            chosen.add(word)
            begun |= beginnings
            lexicon[row["item"]] = (row.b + 0.5) / words.b
    return list(lexicon), list(lexicon.values())


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chance of each text to be toxic, weight of each voter) by a generative model of 0/1 ``votes`` and annotators' ``labels``.

    Each source speaks up with one chance in toxic texts and another in clean
    ones. Both are estimated in turn with the unseen label, until it settles. A
    voter's weight is 1 over the sum of its correlations with all voters,
    itself included, that the label does not explain.
    """
    sources = np.column_stack([votes, labels]).astype(float)
    toxic = np.where(labels > 0, 0.95, 0.05 * labels.mean())
    while True:
        in_toxic = (toxic @ sources + 0.1) / (toxic.sum() + 0.2)
        in_clean = ((1 - toxic) @ sources + 0.1) / ((1 - toxic).sum() + 0.2)
        unexplained = sources - np.outer(toxic, in_toxic) - np.outer(1 - toxic, in_clean)
        spread = np.sqrt((unexplained**2).sum(axis=0)) + 1e-9
        shared = np.clip(unexplained.T @ unexplained / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 1)
        weights = 1 / np.where(shared > 0.1, shared, 0).sum(axis=1)  # less is chance
        spoken, silent = np.log(in_toxic / in_clean), np.log((1 - in_toxic) / (1 - in_clean))
        prior = np.log((toxic.sum() + 0.1) / ((1 - toxic).sum() + 0.1))
        following = _chance(prior + sources @ (weights * spoken) + (1 - sources) @ (weights * silent))
        moved, toxic = np.abs(following - toxic).max(), (following + toxic) / 2
        if moved < 1e-3:
            return toxic, weights[:-1]


def fit_classifier(evidence: np.ndarray, toxic: np.ndarray, ridge: float = 0.04) -> tuple[float, np.ndarray]:
    """Logistic regression of the chances ``toxic`` on the evidence, by Newton steps: (bias, weights)."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    penalty = np.full(x.shape[1], ridge * STRONGEST**2)
    penalty[0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _chance(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - toxic) + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), weights[1:]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, labelled_texts: int = 10_000, most_voters: int = 200) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    About ``labelled_texts`` labelled documents are used, chosen by the hash of
    their doc_id; equal texts count once. Rows without a label or text are left
    out. Without texts of both labels nothing is learned, and no score is above
    a trillionth.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    share = min(1.0, labelled_texts / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))  # so few that they can be sent to all
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = written(texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    lexicon, rates = choose_lexicon(sample, most_voters)
    if not lexicon:
        return ToxicityModel([], np.zeros(len(PATTERNS)), -np.inf, np.zeros(len(PATTERNS)))
    clean = sample.where("toxic = 0")
    per_word = [F.sum(F.regexp_count("text", F.lit(p.replace(r"\pL", r"\p{L}")))) / F.sum(F.size(F.split("text", r"\s+"))) for p in PATTERNS]
    pattern_rates = [max(float(r or 0), 1e-6) for r in clean.agg(*per_word).first()]
    model = ToxicityModel(lexicon, np.array(rates + pattern_rates), 0.0, np.zeros(len(rates) + len(PATTERNS)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.evidence(t).astype("<f4") for t in text_slices(batch["text"])]
            rows = [row.tobytes() for part in found for row in part]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch["toxic"]], names=["evidence", "toxic"])

    rows = sample.mapInArrow(judged, "evidence binary, toxic int").collect()
    evidence = np.stack([np.frombuffer(r.evidence, "<f4") for r in rows]).astype(float)
    toxic, _ = posterior_labels(evidence > SPEAKS_UP, np.array([r.toxic for r in rows]))
    model.bias, model.weights = fit_classifier(evidence, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the chance to be toxic) and ``predicted`` (1 from ``least`` on); both replace such columns.

    The whole text counts. Null counts as empty; an empty text has the score of one without any evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(part) for part in text_slices(pc.fill_null(texts, ""))]
        return pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    # Not deterministic for the optimizer, which else repeats the call for each column made of its result.
    found = docs.withColumn("score", scored.asNondeterministic()("text"))
    return found.withColumn("predicted", (F.col("score") >= least).cast("int"))
