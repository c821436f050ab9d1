import pytest
from pyspark.sql import functions as F

from seriescast.llm.language import identify_languages, train_language_model
from seriescast.llm.queries import languages_held_out
from seriescast.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_held_out_accuracy(spark, data_root, size):
    found = languages_held_out(spark, f"{data_root}/{size}")
    docs = read_table(spark, f"{data_root}/{size}", "documents")
    tested = docs.where("lang IS NOT NULL").join(found.where("held_out"), "doc_id")
    assert tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.count() == docs.count()


def test_odd_rows(make_docs, odd_rows):
    known = make_docs([(i, t, lang) for i, (t, lang) in enumerate([("the end of it", "en"), ("das Ende davon", "de"), (None, "xx"), ("lost", None)])])
    model = train_language_model(known, texts_per_language=10)
    assert model.languages == ["de", "en"]
    rows = odd_rows + [(50, "The ending"), (51, "zum Ende, davor"), (52, "\u0301 \u0301\u0308")]
    got = {r.text: r for r in identify_languages(make_docs(rows).withColumn("score", F.lit("x")), model).collect()}
    for text in (None, "", " \n\t ", "...", "12 34  56", "\u0301 \u0301\u0308"):
        assert (got[text].lang_pred, got[text].score) == ("und", 0)
    assert got["The ending"].lang_pred == "en" and got["zum Ende, davor"].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = train_language_model(make_docs([]))
    assert {r.lang_pred for r in identify_languages(make_docs(rows), nothing).collect()} == {"und"}
