import corpus_pipeline


def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, tmp_path):
    for docs in (odd_docs, odd_docs.limit(0)):
        docs.write.mode("overwrite").parquet(str(tmp_path / "in"))
        docs = spark.read.parquet(str(tmp_path / "in"))
        columns = docs.columns
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = str(tmp_path / name)
            stage(spark, docs, str(tmp_path)).write.mode("overwrite").parquet(out)
            docs = spark.read.parquet(out)
            assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        assert docs.columns == ["doc_id", "ids"]


def test_texts_are_cut_once_though_a_filter_reads_them(spark, odd_docs):
    cut = corpus_pipeline.without_repeated_lines(spark, odd_docs, "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
