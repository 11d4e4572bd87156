"""Exact duplicates by content-defined chunk recipes, in DataFrame functions only.

Each text, with A-Z lower-cased, is cut into chunks that end where a sentence or
line ends, so equal stretches of text give equal chunks wherever they stand.  A
chunk is known by a 64-bit identifier and a document by its recipe: the ordered list of its
chunks' identifiers.  Documents with equal recipes are candidates, and the
SHA-256 of the whole text verifies them, so clashing identifiers never join
different texts.  Only recipes and digests are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A chunk: 1,024 characters, then on to the end of the sentence or line, for 7,168 characters at most.
CHUNK = r"(?s).{1,1024}+[^.!?\n]{0,7168}+[.!?\n]?"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # ASCII only: lower() changes nothing but A-Z
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, recipe, text_sha256) of every row."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_text"))
    chunks = F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0))
    return texts.select("doc_id", F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"),
                        F.sha2("_text", 256).alias("text_sha256"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): keep_id, the largest doc_id among rows of equal text, group_size, their
    number, kept, whether this is the row that stays, and text_sha256.

    Rows without text are equal to those with an empty one.  A null doc_id is smaller than any other and stays only
    where its group has no other id.  Rows that repeat both text and doc_id are marked alike; `drop_copies` keeps one."""
    rows = materialize(recipes(docs))
    groups = rows.groupBy("text_sha256", "recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["text_sha256", "recipe"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, one for each distinct text, with all their columns."""
    stay = mark_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    keyed = docs.withColumn("_text_sha", F.sha2(normalised(F.col("text")), 256))
    same = keyed["doc_id"].eqNullSafe(stay["_id"]) & (keyed["_text_sha"] == stay["_sha"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_text_sha"]).drop("_text_sha")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
