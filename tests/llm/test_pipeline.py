import corpus_pipeline
from tests.llm.corpus import table, texts


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    values = texts(9, 150)
    leak = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10"
    clean = " ".join(f"w{i} the" for i in range(60))
    values += [clean, clean + " end.", "x " + leak + " y"]
    table(spark, values).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, str(tmp_path)).cache()
    left = {r.doc_id: r for r in docs.collect()}
    assert len(values) - 3 in left and len(values) - 2 not in left and len(values) - 1 not in left
    assert all(0 < r.taken <= 2 * r.size and r.text for r in left.values())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left.keys()


def test_one_of_many_copies_stays(spark, tmp_path):
    copied = "\n".join(" ".join(f"w{i} the" for i in range(k, k + 20)) for k in range(0, 60, 20))
    values = texts(9, 150) + [copied] * 12
    table(spark, values).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = [r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id >= 150]
    assert left == [copied]
