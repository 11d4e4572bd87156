"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns what it keeps of `docs`, with
the same columns; the last one returns token ids.  `run` writes every stage's
result as Parquet under the cluster's checkpoint folder and gives the next stage the
written table, so a lost executor never sends work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.contamination import drop_contaminated
from leadledger.llm.copies import drop_copies
from leadledger.llm.language import UNKNOWN, identify_language, learn_profiles
from leadledger.llm.near import drop_near_duplicates
from leadledger.llm.tokens import decode_ids, encode_texts, read_default_tokenizer
from leadledger.sources.storage import work_dir


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in some language; those without a letter go.  A missing lang is filled with the predicted one,
    and stays null where no document has a lang to learn from."""
    found = identify_language(docs, learn_profiles(docs)).where(F.col("text").rlike(r"\p{L}"))
    known = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.

    The ids are written before they are decoded.  In one pass, every task would need two Python workers at a time, each
    with the vocabulary and a batch of texts, and an executor would keep them all for its later tasks."""
    tokenizer, folder = read_default_tokenizer(), work_dir(spark, "token-ids")
    encode_texts(docs, tokenizer).write.parquet(folder)
    coded = decode_ids(spark.read.parquet(folder), tokenizer)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
