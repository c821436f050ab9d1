"""Token ids of whole Arrow columns of texts.

Natural text repeats its words, and a byte-level BPE tokenizer never merges
across the space before a word. So each distinct word of a batch is encoded
once, and the ids of the texts are gathered from those of their words. Texts
in which white space precedes a space are encoded directly, since there the
tokenizer groups the run of white space as a whole, and so are those that
spell out a special token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: A space after other white space.
SPACE_RUN = r"[\s\x0b\x{85}\pZ] "

#: An empty word, or one that ends in white space.
ENDS_IN_SPACE = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\pZ])$"

#: Bytes of text encoded at a time, and words remembered, which bound a worker's memory.
SLICE_BYTES = 3 << 20
REMEMBERED_WORDS = 250_000


def tokenizer_spec(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer's JSON text; by default of ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.

    The text, not the path, goes to the executors, which may not have the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


#: How a byte-level vocabulary writes the space, which opens the first token of a word after it.
SPACE_LETTER = "\u0120"

#: Words encoded in one call: enough to save calls, few enough for the tokenizer's cache.
WORDS_PER_CALL = 1000


class TextEncoder:
    """Encodes Arrow columns of texts, and remembers the words that come again."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        made = json.loads(spec)
        before = made.get("pre_tokenizer") or {}
        self.by_word = (
            made.get("normalizer") is None
            and made["model"].get("type") == "BPE"
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
        )
        self.special = [token["content"] for token in made.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE_LETTER)]] = True
        self.words = pa.array([], pa.string())
        self.known = _lists([])  # their ids
        self.uses = np.empty(0, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _ids_of_words(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of a space and the word, for each of ``words``, none of which holds a space."""
        alone = pc.match_substring_regex(words, ENDS_IN_SPACE)  # would run into the next word's space
        joined, found = words.filter(pc.invert(alone)), [_lists([])]
        ends = pa.array(np.append(np.arange(0, len(joined), WORDS_PER_CALL), len(joined)), pa.int32())
        for text in pc.binary_join(pa.ListArray.from_arrays(ends, joined), " ").to_pylist():
            ids = self._ids(" " + text)
            starts = np.flatnonzero(self.opens_word[ids])
            found.append(pa.LargeListArray.from_arrays(np.append(starts, len(ids)), ids))
        found.append(_lists([self._ids(" " + w) for w in words.filter(alone).to_pylist()]))
        place = np.argsort(np.argsort(alone.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays(found).take(pa.array(place))

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Where ``known`` has each of the distinct ``words``."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        slots = pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        slots[found.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.known = pa.concat_arrays([self.known, self._ids_of_words(new)])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses[slots] += 1
        return slots

    def _forget_rare_words(self) -> None:
        """Keep the half of the words that most slices of text needed; older uses count less and less."""
        if len(self.words) > REMEMBERED_WORDS:
            kept = np.argsort(-self.uses, kind="stable")[: REMEMBERED_WORDS // 2]
            self.words, self.known, self.uses = self.words.take(pa.array(kept)), self.known.take(pa.array(kept)), self.uses[kept] // 2

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._forget_rare_words()
        words = pc.split_pattern(texts, " ")
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(per_text) - per_text
        flat = words.flatten()
        coded = flat.dictionary_encode()
        slots = self._slots_of(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        # No space goes before the first word of a text.
        opening = _lists([self._ids(w) for w in flat.take(pa.array(firsts)).to_pylist()])
        slots[firsts] = len(self.known) + np.arange(len(firsts))
        found = pa.concat_arrays([self.known, opening]).take(pa.array(slots))
        lengths = pc.list_value_length(found).to_numpy(zero_copy_only=False)
        return found.flatten().to_numpy(zero_copy_only=False), np.add.reduceat(lengths, firsts)

    def _encode_directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self._ids(t) for t in texts.to_pylist()]
        return np.concatenate(found), np.asarray([len(x) for x in found], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many belong to each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if not self.by_word:
            return self._encode_directly(texts)
        runs = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        for token in self.special:
            runs = runs | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not runs.any():
            return self._encode_by_word(texts)
        parts, lengths = [], []
        for a, b in _stretches(runs):
            ids, n = (self._encode_directly if runs[a] else self._encode_by_word)(texts.slice(a, b - a))
            parts.append(ids)
            lengths.append(n)
        return np.concatenate(parts), np.concatenate(lengths)


def _lists(ids: list[np.ndarray]) -> pa.LargeListArray:
    offsets = np.cumsum([0, *map(len, ids)])
    return pa.LargeListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.uint32), *ids]))


@lru_cache(maxsize=1)
def text_encoder(spec: str) -> TextEncoder:
    """The encoder of this process, which later tasks find with the words that it remembers."""
    return TextEncoder(spec)


def _stretches(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of equal flags."""
    edges = np.flatnonzero(np.diff(flags)) + 1
    return zip([0, *edges], [*edges, len(flags)])


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in pieces of about SLICE_BYTES, at least one text each."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(size, dtype=np.int64) - size) // SLICE_BYTES
    if len(piece):
        for a, b in _stretches(piece):
            yield texts.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def encoded_rows(batches: Iterator[pa.RecordBatch], spec: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids with ``end_id`` after them) of each row of (doc_id, text)."""
    encoder = text_encoder(spec)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in text_slices(batch["text"]):
            ids, lengths = encoder.encode(texts)
            ends = np.cumsum(lengths)
            for a, b in zip(ends - lengths, ends):
                yield next(doc_ids), np.append(ids[a:b], np.uint32(end_id))
