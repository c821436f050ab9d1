import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.llm.queries import toxicity_held_out
from seriescast.llm.toxicity import posterior_labels, score_toxicity, train_toxicity_model
from seriescast.sources.tables import read_table


@pytest.mark.parametrize("size, least_caught", [("sf0.01", 0.8), ("sf0.1", 0.85)])
def test_held_out_accuracy(spark, data_root, size, least_caught):
    found = toxicity_held_out(spark, f"{data_root}/{size}")
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    tested = found.where("held_out").join(read_table(spark, f"{data_root}/{size}", "labels"), "doc_id")
    rates = {r.toxic: r.rate for r in tested.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] >= least_caught and rates[0] <= 0.01
    assert found.count() == read_table(spark, f"{data_root}/{size}", "documents").count()


def test_label_model_tells_good_voters_from_bad_and_repeated_ones():
    draw = np.random.default_rng(3)
    truth = draw.random(20_000) < 0.2
    vote = lambda if_toxic, if_clean: draw.random(len(truth)) < np.where(truth, if_toxic, if_clean)
    repeated = vote(0.6, 0.05)
    votes = np.column_stack([vote(0.7, 0.01), vote(0.5, 0.02), vote(0.3, 0.3), repeated, repeated, repeated])
    labels = np.where(draw.random(len(truth)) < 0.05, ~truth, truth).astype(int)
    toxic, weights = posterior_labels(votes, labels)
    assert ((toxic > 0.5) == truth).mean() > (labels == truth).mean() + 0.01
    assert np.allclose(weights[3:], 1 / 3, atol=0.05) and weights[0] > 0.8


def test_odd_rows(spark, make_docs, odd_rows):
    """Sentences made up for the test; 'grobwort' stands for an insult."""
    draw = random.Random(1)
    text = lambda: " ".join(draw.choices(["the", "old", "house", "stands", "near", "water"], k=30))
    docs = [(i, text() + (" you grobwort! grobworts" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (3, None), (7000, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(make_docs(docs + odd_rows[7:]), labels)
    assert any(entry.startswith("grobw") for entry in model.lexicon)
    rows = odd_rows + [(900, "An old Grobwort stands near"), (901, "An old house stands near")]
    got = score_toxicity(make_docs(rows).withColumn("score", F.lit("x")), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[900].predicted == 1 and by_id[901].predicted == by_id[1].predicted == by_id[2].predicted == 0
    assert by_id[1].score == by_id[2].score


def test_nothing_to_learn_from(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    one_label = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for labels in (none, one_label):
        model = train_toxicity_model(make_docs([(1, "a text"), (2, "another")]), labels)
        assert all(r.score < 1e-9 for r in score_toxicity(make_docs([(1, "a text"), (2, None)]), model).collect())
    assert score_toxicity(make_docs([]), model).collect() == []
