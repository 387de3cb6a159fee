import os

import pytest

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_shared_lines, drop_toxic, keep_one_of_each_group

A, B, C, D, E = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_copy_stays_whatever_the_ids(spark):
    docs = documents(spark, [(None, A), (5, A), (3, A), (None, A), (7, B), (7, B), (8, C), (8, D), (None, E), (None, E)])
    kept = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, A), (7, B), (8, C), (8, D), (None, E)], key=str)


def test_only_rows_with_benchmark_passages_go_whatever_the_ids(spark, tmp_path):
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, A), (None, B), (1, A), (2, A), (2, C)])
    kept = [tuple(r) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(None, B), (2, C)], key=str)


@pytest.fixture
def labelled(spark, tmp_path):
    """Made-up documents: every third one insults; input columns share names with results of the stages."""
    rows = [(i, f"{'you filthy idiot, shut up' if i % 3 == 0 else 'a calm note on gardens'} {i} " + A[i:i + 90], i / 2, -i, i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, n_lines int, n_chars long")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return docs, str(tmp_path)


def test_toxic_documents_go_and_columns_stay(spark, labelled):
    docs, folder = labelled
    kept = drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r.doc_id % 3)


def test_shared_lines_go_and_columns_stay(spark, labelled):
    shared = "this line stands in several documents"
    docs = spark.createDataFrame([(i, f"own line {i}\n{shared}", 0.5, 7 + i, 99) for i in range(4)] + [(None, shared, None, None, 1)],
                                 labelled[0].schema)
    kept = {r.doc_id: tuple(r)[1:] for r in drop_shared_lines(spark, docs, labelled[1]).collect()}
    assert kept == {i: (t := f"own line {i}" + f"\n{shared}" * (i == 3), 0.5, 7 + i, len(t)) for i in range(4)} | {None: (shared, None, None, len(shared))}


def test_all_stages_in_a_row(spark, labelled):
    docs, folder = labelled
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, B)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, folder).collect()
    assert kept and all(r.doc_id % 3 and r.piece_ids and r.score == r.doc_id / 2 for r in kept)
