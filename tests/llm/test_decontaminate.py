import pytest
from pyspark.sql import functions as F

from seriescast.llm import decontaminate
from seriescast.llm.decontaminate import find_leaks

ITEM = "Anna buys 12 apples for 3 dollars each and sells 7 of them to Tom. How much money does Anna have left after that?"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, ITEM), (2, "one two three"), (3, None), (4, "12 13 14 15 16 17"), (5, "the cat sat on the mat and the dog lay by it"), (1, ITEM)]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block", [2_000_000, 7])  # with 7, the items are joined in blocks
def test_leaks(make_docs, odd_rows, benchmark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    other = ITEM.replace("Anna", "Mary").replace("Tom", "Paul").replace("12", "500").replace("3 dollars", "8 euros")
    mixed = ITEM.replace("Anna buys", "Mary buys").replace("Anna have", "Zoe have").replace("Tom", "Zoe").replace("7", "12")
    rows = odd_rows + [
        (20, f"Some text before. {ITEM} And after"), (21, f"lead in\n{other}"), (22, mixed), (23, ITEM[:40]), (24, "One two three."),
        (25, "THE CAT sat"), (26, "the cat sat on the mat, and the dog lay by it"), (27, "one two three four"), (None, ITEM),
    ]
    got = {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert got == {(20, 1): True, (21, 1): False, (24, 2): True, (26, 5): True, (None, 1): True}


def test_items_beside_variants_of_themselves(make_docs, benchmark):
    """A made-up worksheet: the same question several times, with other names and numbers."""
    first = ITEM.replace("Anna", "Mary").replace("12", "500").replace("7", "90")
    second = ITEM.replace("Anna", "Zoe").replace("Tom", "Mary").replace("12", "90").replace("3", "500")
    rows = [(1, f"{ITEM} {first}"), (2, f"{first} {ITEM} {second}"), (3, f"{first}\n{second}")]
    got = {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert got == {(1, 1): True, (2, 1): True, (3, 1): False}


def test_capitals_do_not_hide_items(make_docs, spark):
    items = spark.createDataFrame([(1, ITEM), (2, "WHICH PLANET OF OUR SYSTEM HAS 2 SMALL MOONS")], "item_id long, text string")
    rows = [(1, f"BEFORE {ITEM} AFTER".upper()), (2, ITEM.lower()), (3, "Which planet of our system has 2 small moons?"), (4, "WHAT ELSE IS WRITTEN IN CAPITALS HERE AND THERE")]
    got = {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(make_docs(rows), items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (3, 2): True}


def test_long_text_full_of_items(make_docs, benchmark):
    """A made-up text that repeats an item hundreds of times; with all its words beside each match it would not fit in memory."""
    got = find_leaks(make_docs([(1, f"{ITEM}\n" * 800)]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in got] == [(1, 1, True)]


@pytest.mark.parametrize("words", [1, 5, 7])
def test_items_across_pieces_of_a_text(make_docs, benchmark, monkeypatch, words):
    """Texts taken apart a few words at a time hold the same items; the made-up ones have them at any place of a piece."""
    other = ITEM.replace("Anna", "Mary").replace("Tom", "Paul").replace("12", "500").replace("3 dollars", "8 euros")
    rows = [(k, f"{'lead ' * k}{ITEM if k % 2 else other} and the end") for k in range(8)] + [(8, "one two three"), (9, f"{'lead ' * 11}one two three"), (10, None)]
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", words)
    got = {(r.doc_id, r.item_id, r.share): r.verbatim for r in find_leaks(make_docs(rows), benchmark).collect()}
    assert got == {(k, 1, 1.0): k % 2 == 1 for k in range(8)} | {(8, 2, 1.0): True}


def test_no_task_takes_a_long_text_apart_at_once(spark):
    """A made-up text of 50,000 words is split into pieces of bounded length that hold every word."""
    words = [f"w{i}" for i in range(50_000)]
    text = spark.createDataFrame([(" ".join(words),)], "text string")
    pieces = text.select(F.inline(decontaminate._pieces(decontaminate._bare("text")))).orderBy("start").collect()
    size = decontaminate.PIECE_WORDS
    assert [r.start for r in pieces] == list(range(0, 50_000, size))
    assert all(r.piece.split(" ") == words[r.start : r.start + size + decontaminate.WORDS] for r in pieces)


def test_empty_tables(make_docs, benchmark):
    assert find_leaks(make_docs([]), benchmark).count() == 0
    assert find_leaks(make_docs([(1, ITEM)]), benchmark.limit(0)).count() == 0
