import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept < {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept) > 0.5 * docs.count()


def test_filters_keep_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
