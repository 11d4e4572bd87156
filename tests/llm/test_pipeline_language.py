"""The pipeline's first stage on documents without a single known language."""

import corpus_pipeline


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, docs, "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(1, None), (4, None)]
