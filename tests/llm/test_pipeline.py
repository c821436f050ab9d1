import corpus_pipeline


def test_stages_take_odd_rows(spark, make_docs, odd_rows, sf_small):
    docs = make_docs([(*r, "en") for r in odd_rows] + [(90, "the end of it all is near", "en"), (91, "the end of it all is near", None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = [r.doc_id for r in docs.collect()]
    assert sorted(i for i in kept if i) == [5, 5, 6, 8, 90]
    assert corpus_pipeline.STAGES[-1][1](spark, make_docs([]), sf_small).count() == 0


def test_columns_with_the_operators_names_are_kept(spark, make_docs, sf_small):
    names = ["lang_pred", "score", "lines_dropped"]
    rows = [(i, f"the end of the {chr(97 + i)}x story is {chr(98 + i)}y near to all of us", "en") for i in range(6)]
    docs = make_docs(rows).selectExpr("*", *[f"concat('own ', doc_id) AS {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
    got = docs.collect()
    assert got and all(r[name] == f"own {r.doc_id}" for r in got for name in names)
