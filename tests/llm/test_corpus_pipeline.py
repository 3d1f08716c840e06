"""The corpus pipeline on rows made up for the tests."""

import corpus_pipeline


def test_rows_without_an_id_of_their_own_are_judged_alone(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    passage = text("asked")
    clean = [(None, text("one")), (None, text("two")), (7, text("three")), (7, text("four")), (8, text("five"))]
    rows = clean + [(None, passage), (7, text("five") + " more")]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_passages):
        docs = stage(spark, docs, str(tmp_path))
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len(left) == 5 and set(clean[:4]) < set(left)


def test_documents_without_letters_take_no_others_along(spark):
    rows = [(None, "the words of a plain text " * 9, "x"), (None, "12 3", "x"), (5, "the words of another text " * 9, "x"), (5, "...", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_languages(spark, docs, "")
    assert {r["text"] for r in left.collect()} == {rows[0][1], rows[2][1]}
