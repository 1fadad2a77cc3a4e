from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.paths.save_table(kept, "stage")
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] > 0.6 * left[0]
    assert stage is corpus_pipeline.mix_to_weights
    assert corpus_pipeline.encode(spark, docs, folder).count() == left[-1]


def test_one_of_repeated_rows_stays(spark, rows):
    text = "one two three four five six seven eight nine ten"
    docs = rows("doc_id long, text string, _gone long", (4, text, 1), (4, text, 1), (9, text, 2), (5, "another text", 3), (5, "and yet one more", 4), (6, None, None), (None, "no id", 5))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, "no id"), (4, text), (5, "and yet one more"), (5, "another text"), (6, "")]


def test_rows_are_judged_by_their_own_texts(spark, rows, tmp_path):
    # Made-up texts; the id 5 and the missing id stand for several documents each.
    a, b, leak = ("alpha beta gamma delta epsilon zeta eta theta", "one two three four five six seven eight", "what is the answer to this very question")
    docs = rows("doc_id long, text string", (3, b), (5, a), (5, b), (7, a), (5, leak), (None, leak), (None, b))
    rows("item_id long, text string", (1, leak)).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lambda kept: sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [(3, b), (5, a), (5, leak)]
    assert found(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == [(0, b), (3, b), (5, a), (5, b), (7, a)]


def test_no_documents(spark, data_dir, rows):
    folder = os.path.join(data_dir, "sf0.001")
    docs = rows("doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
