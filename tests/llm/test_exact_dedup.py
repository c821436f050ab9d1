import hashlib
import re

import pytest

from seriescast.llm import exact_dedup
from seriescast.llm.exact_dedup import exact_duplicates


def by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("piece_rows", [1000, 3])  # with 3, the larger groups are sorted in pieces
def test_groups_match_a_dictionary_of_texts(make_docs, odd_rows, monkeypatch, piece_rows):
    monkeypatch.setattr(exact_dedup, "PIECE_ROWS", piece_rows)
    rows = odd_rows + [(20 + i, f"copy \n{'of' if i % 3 else 'by'}  it") for i in range(40)] + [(90, "copy of it"), (91, "copy of it ")]
    got = exact_duplicates(make_docs(rows)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == by_hand(rows)
    kept = [r for r in got if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({r.text_sha256 for r in got})


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
