import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= (2 * left if name == "source mix" else left)
        left = docs.count()
    pieces = corpus_pipeline.run(spark, small_dir)
    assert 0 < pieces.select("doc_id").distinct().count() <= left
