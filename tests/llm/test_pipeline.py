"""The corpus pipeline on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == source.columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.8 * kept[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == kept[-1]


def test_copies_go_though_ids_repeat(spark):
    words = lambda k: " ".join(f"w{k * n % 97}" for n in range(1, 60))
    rows = [(3, words(3)), (5, words(3)), (5, words(7)), (7, words(11)), (7, words(11)), (None, words(11)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact copies", "near copies"):
        kept = [r.text for r in stages[name](spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([words(3), words(7), words(11), None], key=str)


def test_odd_rows_pass(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0
