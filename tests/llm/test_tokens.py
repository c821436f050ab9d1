import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seriescast.llm.packing import FillLevels, pack_documents
from seriescast.llm.tables import new_folder
from seriescast.llm.token_files import pack_planes, read_token_files, unpack_planes, write_token_files
from seriescast.llm.token_ids import TextEncoder, tokenizer_spec

#: Made up to hold runs of white space and marks at which encoding by word could go wrong.
ODD_TEXTS = [
    None, "", " ", "  ", "\n\n", "a  b", " lead", "trail ", "trail  ", "x\n y", "x \ny", "it's don't 'song", "12.5 kg, a1b2",
    "über Äö  x　 y", "<|endoftext|> hi", "日本語 テキスト。", "a\tb \t c", "word... end,. x.", "é àb", "a.\nB c.\n\nD e\n.f \ng",
    "x\n　y z\x1f\nq", "it.\nfoo,bar. 3\nb", "a b  c  d", "ça va, l'été?\nOui.",
]


@pytest.fixture(scope="module")
def spec(spark):
    return tokenizer_spec(spark)


def expected_ids(spec, texts, end_id):
    plain = Tokenizer.from_str(spec)
    return [plain.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_own_ids(name):
    spec = tokenizer_spec(None, os.path.join(os.environ["TOKENIZER_DIR"], name))
    for texts in (ODD_TEXTS, [t for t in ODD_TEXTS if t and "  " not in t], [""]):
        ids, lengths = TextEncoder(spec).encode(pa.array(texts, pa.string()))
        wanted = [x[:-1] for x in expected_ids(spec, texts, 0)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == wanted


def test_planes_round_trip():
    for n in (0, 1, 7, 65_536, 70_001):
        ids = np.arange(n, dtype=np.uint32) * 61_001
        assert (unpack_planes(*pack_planes(ids)) == ids).all()


def test_token_files_round_trip(spark, make_docs, odd_rows, spec):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    path = new_folder(spark, "token-files-test")
    write_token_files(make_docs(rows), path, spec, end_id=2)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(-1 if r[0] is None else r[0] for r in rows)
    at = 0
    for r in got:
        assert r.start == at
        at += len(r.ids) // 4
    held = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert held == sorted((r[0] or -1, ids) for r, ids in zip(rows, expected_ids(spec, [r[1] for r in rows], 2)))


def test_empty_tables(spark, make_docs, spec):
    path = new_folder(spark, "token-files-test")
    write_token_files(make_docs([]), path, spec, end_id=2)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(make_docs([]), spec, end_id=1).count() == 0


def test_every_id_is_packed_once_without_gaps(make_docs, odd_rows, spec):
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows + [(0, "some words of text " * k) for k in range(200)])]
    pieces = pack_documents(make_docs(rows), spec, end_id=1, window=256).collect()
    wanted = dict(zip([r[0] for r in rows], expected_ids(spec, [r[1] for r in rows], 1)))
    for doc_id, ids in wanted.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert sum((np.frombuffer(p.ids, "<u4").tolist() for p in own), []) == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for held in windows.values():
        at = 0
        for offset, n in sorted(held):
            assert offset == at
            at += n
        assert at <= 256


def test_levels_take_the_least_sum_of_squares():
    rng = np.random.default_rng(3)
    levels, window = FillLevels(12), 12
    for size in rng.integers(1, 13, 400):
        counts = levels.counts.copy()

        def after(level):
            c = counts.copy()
            if level:
                c[level] -= 1
            if level + size < window:
                c[level + size] += 1
            return int((c**2).sum())

        usable = [h for h in range(window - size + 1) if h == 0 or counts[h] > 0]
        _, chosen = levels.place(int(size))
        assert after(chosen) == min(after(h) for h in usable)
        assert (levels.counts == [len(x) for x in levels.open]).all()
