import corpus_pipeline


def test_stages_take_effect(spark):
    good = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"term{i}" for i in range(80))
    rows = [(1, good, "en", "a", 0), (2, good + " more", "en", "a", 0), (3, "again and " * 50, "en", "a", 0),
            (4, other + " token=abcdefghijklmnop", "en", "b", 0), (5, None, None, None, None)]  # a made-up credential
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids = {r.doc_id for r in docs.collect()}
        assert ids == ({1, 2, 4} if name == "quality_rules" else {1, 4})
    assert all("abcdefghij" not in r.text and r.n_chars == len(r.text) for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()} == {1, 4}
