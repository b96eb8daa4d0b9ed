import corpus_pipeline
from tidewater.llm.sequence_packing import SCHEMA


def test_stages_keep_columns_and_clean_documents(spark, tmp_path, prose):
    base, item = prose(1, 150), prose(2, 30)
    rows = [(i, prose(10 + i, 100), "aa", "web", 1) for i in range(12)]
    rows += [(50, base, "aa", "web", 1), (51, base, "aa", None, 1), (52, f"{prose(80, 60)} {item}", "aa", "web", 1), (53, "12 34", "aa", "web", 1), (54, None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, root = frame, str(tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == frame.columns, name
    assert sorted(r.doc_id for r in docs.collect()) == [*range(12), 50]
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {r.doc_id for r in packed.collect()} == {*range(12), 50}
