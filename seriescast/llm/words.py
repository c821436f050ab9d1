"""Words of whole Arrow columns of texts, each distinct word once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_codes(texts: pa.Array, between: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct words, each word's number among these, words per text) of the lower-case texts.

    ``between`` is a pattern (RE2) of what parts words. Null has no words.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), between, " ")
    split = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    coded = split.flatten().dictionary_encode()
    per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = (pc.binary_length(pc.utf8_trim(plain, " ")).to_numpy(zero_copy_only=False) == 0) if len(texts) else np.zeros(0, bool)
    if empty.any():  # such a text was split into one empty word
        codes = np.delete(codes, (np.cumsum(per_text) - per_text)[empty])
        per_text = np.where(empty, 0, per_text)
    return coded.dictionary.to_pylist(), codes, per_text


#: Each byte of a UTF-8 text as it counts in a word: A to Z small, 0 for what parts words.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words in their order, words per text) of whole texts.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are made small. Null has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    folded = WORD_BYTES[data]
    inside = np.append(folded != 0, False)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[ends] = inside[ends]  # a word ends with its text
    closes = ~inside
    closes[ends] = True
    closes[1:] &= inside[:-1]
    closes[0] = False
    starts = np.flatnonzero(opens)
    offsets = np.append(0, np.cumsum(np.flatnonzero(closes) - starts))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded[inside[:-1]])])
    return words, np.diff(np.searchsorted(starts, ends))
