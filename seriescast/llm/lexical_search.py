"""Ranked lexical search: the best documents for each of a set of queries, by BM25-like scores in whole numbers.

Each task turns the documents it reads into segments of an inverted index,
which are written to the shared folder. A segment then answers every query
with its best documents, and the best of these per query are the result.

Within a segment a query's terms are read in two ways. Short lists are read
term at a time: their scores are summed into accumulators. These are then one
more list beside the long ones, with a bound of its own, and documents are
taken in order, a range at a time. Lists whose bounds together cannot lift a
document into the best so far are skipped, and only looked up for documents
that other lists brought up. The bounds are exact, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import written
from seriescast.llm.token_ids import text_slices
from seriescast.llm.words import split_words

#: Bytes of query texts searched for at a time; more of them take further passes.
BLOCK_BYTES = 32 << 20
#: What a segment holds at most, give or take one slice of texts.
SEGMENT_POSTINGS, SEGMENT_DOCUMENTS = 2_000_000, 200_000
#: Documents taken together, and the share of a segment's documents up to which a list is short.
RANGE, SHORT_SHARE = 4096, 1 / 16

SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths binary, terms binary, ends binary, documents binary, counts binary, n_documents long, n_terms long"
)


@dataclass
class Queries:
    """A block of queries: their terms by number, and each one's (terms, repeats)."""

    item_ids: pa.Array
    terms: pa.Array
    asked: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array) -> Queries:
        words, per_text = split_words(texts)
        coded = words.dictionary_encode()
        parts = np.split(coded.indices.to_numpy(zero_copy_only=False), np.cumsum(per_text)[:-1])
        return cls(item_ids, coded.dictionary, [np.unique(p, return_counts=True) for p in parts])


def _index(docs: DataFrame, queries: Queries) -> DataFrame:
    """Segments of the inverted index of ``docs``, with the lists of the queries' terms."""
    terms = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, keys, counts = [], [], [], []
        held = posted = 0

        def segment() -> pa.RecordBatch:
            all_keys, all_counts, n = np.concatenate(keys), np.concatenate(counts), np.concatenate(lengths)
            order = np.argsort(all_keys, kind="stable")  # by term, then document
            term, document = np.divmod(all_keys[order], 1 << 32)
            last = np.flatnonzero(np.append(np.diff(term), 1)) if len(term) else np.empty(0, np.int64)
            columns = [n.astype("<i8"), term[last].astype("<i4"), (last + 1).astype("<i8"), document.astype("<i4"), all_counts[order].astype("<i4")]
            values = [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), *(pa.array([c.tobytes()], pa.binary()) for c in columns)]
            values += [pa.array([int(v)], pa.int64()) for v in ((n > 0).sum(), n.sum())]
            return pa.record_batch(values, names=["doc_ids", "lengths", "terms", "ends", "documents", "counts", "n_documents", "n_terms"])

        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                words, per_text = split_words(texts)
                coded = words.dictionary_encode()
                known = pc.fill_null(pc.index_in(coded.dictionary, value_set=terms.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                term = known[coded.indices.to_numpy(zero_copy_only=False)]
                document = held + np.repeat(np.arange(len(texts)), per_text)
                found, times = np.unique((term << 32 | document)[term >= 0], return_counts=True)
                ids.append(batch["doc_id"].slice(at, len(texts)).cast(pa.int64()))
                lengths.append(per_text)
                keys.append(found)
                counts.append(times)
                at, held, posted = at + len(texts), held + len(texts), posted + len(found)
                if posted >= SEGMENT_POSTINGS or held >= SEGMENT_DOCUMENTS:
                    yield segment()
                    ids, lengths, keys, counts = [], [], [], []
                    held = posted = 0
        if held:
            yield segment()

    return written(docs.select("doc_id", "text").mapInArrow(segments, SEGMENT_SCHEMA), "search-index")


def _document_frequencies(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each of the queries' terms is; one number per term reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, ends in zip(*(batch[c] for c in ("terms", "ends"))):
                total[np.frombuffer(terms.as_buffer(), "<i4")] += np.diff(np.frombuffer(ends.as_buffer(), "<i8"), prepend=0)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], names=["term", "n"])

    frequencies = np.zeros(n_terms, np.int64)
    for row in index.select("terms", "ends").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequencies[row.term] = row.n
    return frequencies


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, most: int, short: float) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the ``most`` highest sums over ``lists`` (ascending documents, their gains), equals by ``ids``.

    Lists of up to ``short`` documents are summed first.
    """
    summed = [x for x in lists if len(x[0]) <= short]
    lists = [x for x in lists if len(x[0]) > short]
    least = 0  # the score that a document must reach
    if summed:
        documents, gains = (np.concatenate(part) for part in zip(*summed))
        order = np.argsort(documents, kind="stable")
        first = np.flatnonzero(np.diff(documents[order], prepend=-1))
        sums = np.add.reduceat(gains[order], first)
        lists.append((documents[order][first], sums))
        if len(sums) >= most:
            least = int(np.partition(sums, -most)[-most])
    lists = sorted(((d, g, int(g.max())) for d, g in lists), key=lambda x: x[2])
    bounds = np.cumsum([x[2] for x in lists])
    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    at, end = 0, max((int(x[0][-1]) + 1 for x in lists), default=0)
    while at < end:
        leading = int(np.searchsorted(bounds, max(least, 1)))  # the lists before it cannot do it alone
        if leading == len(lists):
            break
        at = min((int(d[i]) for d, _, _ in lists[leading:] if (i := np.searchsorted(d, at)) < len(d)), default=end)
        reached = np.zeros(RANGE, np.int64)
        for documents, gains, _ in lists[leading:]:
            a, b = np.searchsorted(documents, (at, at + RANGE))
            reached[documents[a:b] - at] += gains[a:b]
        brought = np.flatnonzero(reached)
        score, brought = reached[brought], brought + at
        for (documents, gains, _), bound in zip(lists[:leading][::-1], bounds[:leading][::-1]):
            able = score + bound >= least
            score, brought = score[able], brought[able]
            place = np.minimum(np.searchsorted(documents, brought), len(documents) - 1)
            score = score + np.where(documents[place] == brought, gains[place], 0)
        able = score >= max(least, 1)
        best, scores = np.append(best, brought[able]), np.append(scores, score[able])
        order = np.lexsort((ids[best], -scores))[:most]
        best, scores = best[order], scores[order]
        if len(best) == most:
            least = max(least, int(scores[-1]))
        at += RANGE
    return best, scores


def _answers(index: DataFrame, queries: Queries, most: int, saturation: int, length_share: int, short_share: float) -> DataFrame:
    """(query, item_id, doc_id, score): the best documents of each segment for each query."""
    sizes = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    n_documents, n_terms = (int(v or 0) for v in sizes)
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * _document_frequencies(index, len(queries.terms)) + 1))).astype(np.int64)
    shared = index.sparkSession.sparkContext.broadcast((queries.item_ids, queries.asked, weights))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, asked, weights = shared.value
        for batch in batches:
            for i in range(len(batch)):
                lengths, terms, ends, documents, counts = (
                    np.frombuffer(batch[c][i].as_buffer(), kind).astype(np.int64)
                    for c, kind in (("lengths", "<i8"), ("terms", "<i4"), ("ends", "<i8"), ("documents", "<i4"), ("counts", "<i4"))
                )
                if not len(terms):
                    continue
                held = batch["doc_ids"][i].values
                ids = pc.fill_null(held, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                length = 100 - length_share + length_share * lengths * n_documents // n_terms
                starts = np.append(0, ends[:-1])
                gains = np.repeat(weights[terms], ends - starts) * (1_000_000_000 * counts // (1000 * counts + saturation * length[documents]))
                place = np.full(len(weights), -1)
                place[terms] = np.arange(len(terms))
                found = []
                for query, (wanted, repeats) in enumerate(asked):
                    here = place[wanted]
                    lists = [
                        (documents[starts[p] : ends[p]], gains[starts[p] : ends[p]] * n) for p, n in zip(here.tolist(), repeats) if p >= 0
                    ]
                    best, scores = best_documents(lists, ids, most, short_share * len(ids))
                    found.append((np.full(len(best), query), best, scores))
                query, best, scores = (np.concatenate(part) for part in zip(*found))
                columns = [pa.array(query, pa.int32()), item_ids.take(pa.array(query)), held.take(pa.array(best)), pa.array(scores, pa.int64())]
                yield pa.record_batch(columns, names=["query", "item_id", "doc_id", "score"])

    kind = "string" if pa.types.is_string(queries.item_ids.type) else "long"
    return index.drop("n_documents", "n_terms").mapInArrow(answered, f"query int, item_id {kind}, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, *, most: int = 20, saturation: int = 12, length_share: int = 25, short_share: float = SHORT_SHARE
) -> DataFrame:
    """The ``most`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term counts by its rarity and, less and less, by its repeats in the
    document (``saturation``, in tenths); ``length_share`` is the percentage to
    which longer documents count less. Scores are whole numbers above 0;
    equals are ranked by doc_id, a missing one last. Null and empty texts have
    no terms. Repeated rows of ``docs`` are documents of their own; equal rows
    of ``items`` count once, and different ones with the same item_id are
    ranked each by itself.
    """
    items = items.select(F.col("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, texts = (rows[c].combine_chunks() if rows.num_rows else pa.array([], rows.schema.field(c).type) for c in ("item_id", "text"))
        queries = Queries.of(ids, texts)
        answers = _answers(_index(docs, queries), queries, most, saturation, length_share, short_share)
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = answers.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found
