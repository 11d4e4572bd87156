"""The token stage of the corpus pipeline."""

import corpus_pipeline


def test_encoding_and_decoding_share_no_task(spark):
    texts = {1: "Two words, two words.", 2: None, 3: "", 4: "Phở bò\n\n  và cà phê"}
    docs = spark.createDataFrame([(k, t, "vi", "web") for k, t in texts.items()], "doc_id long, text string, lang string, source string")
    coded = corpus_pipeline.as_tokens(spark, docs, "")
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    rows = {r.doc_id: r for r in coded.collect()}
    assert rows.keys() == texts.keys() and all(r.decodes_exactly for r in rows.values())
    assert all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == bool(texts[k]) for k, r in rows.items())
