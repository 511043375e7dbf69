import corpus_pipeline
from helpers_llm import numbered


def test_stages_take_effect(spark, work):
    passage = numbered(60, 9000)
    texts = [numbered(100, 200 * i) for i in range(40)]
    texts += [texts[3], texts[4] + " end", f"{texts[0][:0]}{numbered(30, 50000)} {numbered(12, 70000)}"]
    texts += [f"{numbered(40, 60000 + 100 * i)} {passage}" for i in range(2)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(1, numbered(12, 70000))], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{work}/labels.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, work).collect()}
    assert set(found) == set(range(len(texts))) - {40, 41}
    assert found[44] < 0.6 * found[43]


def test_odd_rows_pass_every_stage_when_no_label_is_known(spark, work):
    texts = [None, "", "!!!", "short", numbered(40), numbered(3000, 500), numbered(50, 9000), None]
    rows = [(i, t, "clash", 1.5) for i, t in enumerate(texts)] + [(None, numbered(30, 20000), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, score double").write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(None, None), (1, "")], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{work}/labels.parquet")
    found = corpus_pipeline.run(spark, work).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.n_tokens} == {0, 1, 7}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{work}/none/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{work}/{name}.parquet").write.parquet(f"{work}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{work}/none").count() == 0
