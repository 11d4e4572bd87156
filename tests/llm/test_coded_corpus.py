"""The coded corpus that language-model scores are computed from."""

from pyspark.sql import functions as F

from leadledger.llm.fluency import code_corpus


def test_common_tokens_take_little_room(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two three "), 100).alias("text"), F.lit(True).alias("learn"))
    size = code_corpus(docs).agg(F.sum(F.octet_length("numbers"))).first()[0]
    assert size < 200 * 301  # less than a byte for each token
