import corpus_pipeline


def test_stages_keep_the_columns(spark, small):
    docs = corpus_pipeline.documents(spark, small)
    mix = corpus_pipeline.run(spark, small)
    assert mix.columns == [*docs.columns, "copies"]
    ids = [r[0] for r in mix.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
