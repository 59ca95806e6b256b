"""The whole pipeline on a few built documents, odd rows among them."""

import random

import corpus_pipeline
from opsmetrics.runtime import work_dir


def test_pipeline_keeps_clean_documents(spark):
    rng = random.Random(12)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(30)
    clean = {i: text(60) for i in range(40)}
    key = "AKIA" + "Z" * 16  # made up
    toxic = {100 + i: f"{text(20)} idiot moron scum {text(5)}" for i in range(12)}
    texts = clean | toxic | {200: clean[3] + "", 201: f"{text(9)} {passage} end", 202: f"{text(40)} {key}", 203: None, 204: ""}
    path = work_dir(spark, "pipeline-test")
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, len(t or ""), "own", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, secrets int").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*clean, 202, 203}
    assert key not in kept[202] and all(kept[i] == clean[i] for i in clean)
    mixed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in mixed.collect()} <= set(kept) and mixed.count() > 20
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).count() == 0, name


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(5)
    first, second, third, passage = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    schema = "doc_id long, text string, copy_of long"
    rows = [(1, first, 0), (2, first, 0), (2, second, 0), (3, third, 0), (3, third, 0), (None, first, 0)]
    docs = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(0, first), (1, first), (2, second), (3, third)])

    path = work_dir(spark, "leak-test")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, first, 0), (1, passage, 0), (None, passage, 0), (None, None, 0)], schema)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, path)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, first), (None, None)}
