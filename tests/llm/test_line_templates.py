from pyspark.sql import functions as F

from seriescast.llm import line_templates
from seriescast.llm.line_templates import drop_recurring_lines
from seriescast.llm.tables import written


def own(i, n=12):
    return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}x" for k in range(n))


def test_templates_go_and_copies_stay_whole(make_docs, odd_rows):
    rows = odd_rows + [(100 + i, f"{own(i)}\nAll rights reserved.\n\n{own(i + 50)}\nPosted on {i} May by our good reader {chr(65 + i)}x today") for i in range(8)]
    copied = f"{own(300)}\n{own(301)}\nAll rights  reserved."
    rows += [(200 + i, copied) for i in range(9)] + [(300 + i, f"{own(310 + i)}\nseldom seen line") for i in range(4)]
    got = drop_recurring_lines(make_docs(rows).withColumn("lines_dropped", F.lit("x"))).collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: r.text for r in got}
    for i in range(8):
        assert texts[100 + i] == f"{own(i)}\n\n{own(i + 50)}"
    for i in range(9):
        assert texts[200 + i] == f"{own(300)}\n{own(301)}"
    for i in range(4):
        assert texts[300 + i] == f"{own(310 + i)}\nseldom seen line"
    odd = sorted(((r.doc_id, r.text) for r in got if r.doc_id is None or r.doc_id < 100), key=str)
    assert odd == sorted(odd_rows, key=str)
    assert {r.lines_dropped for r in got} == {0, 1, 2}


def test_long_notices_go_from_short_posts_and_edited_copies_stay_whole(make_docs):
    """A notice of 60 words under, above or between posts of 40; copies in which single lines were edited."""
    notice = own(600, 60)
    shapes = [lambda i: [own(i, 40), notice], lambda i: [notice, own(i, 40)], lambda i: [own(i, 40), notice, own(i + 300, 5)]]
    posts = [(i, "\n".join(shapes[i % 3](i))) for i in range(200)]
    article = [own(700 + k, 20) for k in range(10)]
    copies = [(1000 + i, "\n".join(line + f" edit{chr(97 + i)}" if k == i % 10 else line for k, line in enumerate(article))) for i in range(24)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(make_docs(posts + copies)).collect()}
    for doc_id, text in posts:
        assert got[doc_id] == "\n".join(line for line in text.split("\n") if line != notice)
    assert all(got[doc_id] == text for doc_id, text in copies)


def test_recurring_short_lines_go(make_docs):
    rows = [(i, f"{own(i)}\nRead more\nShare\n{i} 12\nonly {own(i, 1)}\n{own(i + 40)}") for i in range(9)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(make_docs(rows)).collect()}
    assert got == {i: f"{own(i)}\n{i} 12\nonly {own(i, 1)}\n{own(i + 40)}" for i in range(9)}


def test_empty_table(make_docs):
    assert drop_recurring_lines(make_docs([])).count() == 0


def test_texts_are_parsed_once_to_count_lines(make_docs, monkeypatch):
    plans = {}

    def kept(df, name):
        plans.setdefault(name, df._jdf.queryExecution().optimizedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(line_templates, "written", kept)
    line_templates.recurring_lines(make_docs([(1, "a line\nof two")]))
    assert plans["line-leaves"].count("split(text") == 1
