import corpus_pipeline


def test_stages_pass_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        path = corpus_pipeline.written(stage(spark, docs, small), "stage")
        if stage is not corpus_pipeline.mixture:
            assert path.columns == columns, name
            assert 0 < path.count() <= rows, name
            rows = path.count()
        docs = path
    assert docs.columns == [*columns, "copy", "taken"]
    assert docs.where("text RLIKE '@mail'").count() == 0


def test_no_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0
