"""Near duplicates by ProbMinHash signatures, banding and exact verification.

A document is its set of five-word shingles.  All weigh the same however often they are
repeated, as links are judged by the sets.
ProbMinHash lets every shingle arrive as a Poisson process with its weight as the
rate; each arrival falls on a random slot of the signature, which keeps its
earliest shingle.  A shingle stops once its next arrival is later than every
slot's first, so long documents cost little more than one arrival a shingle.  With equal
weights, two signatures agree in a slot with the Jaccard similarity of the sets.

Documents that agree in a whole band of slots share a bucket.  A pair links when the
Jaccard similarity of its shingle sets is 0.8 or more, and linked documents form a
class.  The hub of a bucket is the member that shares the most buckets with others, which
is where the original of a group of copies stands.  Each document is first compared with
its best hub alone.  While a bucket holds several classes, further members become hubs and
are compared with those outside their class.

Most members that stay apart need no such comparison.  A few documents hold each rare
shingle, so pairs that share one are counted and, if they share enough, compared.  Pairs that
share none can only have their common shingles in both, which bounds how large a set may be
that is still similar enough.  A copy with too many changes of its own drops out by that bound
instead of meeting the whole bucket.  In the end any two of a bucket are in one class, were
compared or are too different by their bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.graph import min_label_components
from ..sources.storage import materialize
from .contamination import bitmap, marked
from .text import add_columns, mix, pieces, ragged, shingle_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 the chance to share no band is (1 - 0.8 ** 4) ** 20, about 3 in 100,000.
BANDS, ROWS = 20, 4
BUCKET = ["band", "value"]
#: A bucket has one hub in the first round, and in each later one up to so many times as many as before.
MORE_HUBS = 64
#: A shingle is rare if at most so many of the documents that are still apart hold it.
RARE = 8
#: What the search keeps between its steps has one partition for so many documents, and one for so many shingles.
PARTITION_DOCS, PARTITION_SHINGLES = 5_000, 2_000_000


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and the text that each belongs to."""
    hashes, counts = shingle_hashes(*word_hashes(texts), words)
    row = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[first], row[first]


def prob_min_hash(hashes: np.ndarray, weights: np.ndarray, row: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """The signature (`slots` shingle hashes) of each of `rows` weighted sets; sets without shingles have zeros."""
    first, kept = np.full(rows * slots, np.inf), np.zeros(rows * slots, np.uint64)
    time, step = np.zeros(len(hashes)), 0
    while len(hashes):
        step += 1
        draw = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2 ** 64))
        time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52) / weights
        slot = row * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        kept[slot[won]] = hashes[won]
        going = time < first.reshape(rows, slots).max(1)[row]
        hashes, weights, row, time = hashes[going], weights[going], row[going], time[going]
    return kept.reshape(rows, slots)


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, words: int = WORDS) -> DataFrame:
    """(doc_id, text_key, shingle_set, size, bands): a hash of each document's text, of its shingle set, the size of that set and
    a hash of each band of its signature; the hashes of the set and the bands are null where the text has no words."""

    def sign(texts: pa.Array) -> list[pa.Array]:
        # Cutting the shingles takes the most memory, so it is done for less text at a time.
        found, before = [], 0
        for part in pieces([pa.record_batch({"text": texts})], "text"):
            hashes, row = shingle_sets(part.column("text"), words)
            found.append((hashes, row + before))
            before += part.num_rows
        hashes, row = (np.concatenate(arrays) for arrays in zip(*found))
        sizes = np.bincount(row, minlength=len(texts))
        ends = np.cumsum(sizes)
        sums = np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64)]).astype(np.uint64)
        whole = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).astype(np.int64)
        slots = prob_min_hash(hashes, np.ones(len(hashes)), row, len(texts), bands * rows).reshape(len(texts), bands, rows)
        key = np.zeros((len(texts), bands), np.uint64)
        for k in range(rows):
            key = mix(key * np.uint64(31) + slots[:, :, k] + np.uint64(k))
        lists = ragged(key.astype(np.int64).ravel(), np.full(len(texts), bands), pa.int64())
        none = pa.array(sizes == 0)
        return [pa.array(whole, pa.int64(), mask=sizes == 0), pa.array(sizes, pa.int64()), pa.compute.if_else(none, pa.scalar(None, lists.type), lists)]

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return add_columns(keyed, sign, "shingle_set long, size long, bands array<long>", keep=["doc_id", "text_key"], most=4 << 20)


def jaccard(pairs: DataFrame, words: int = WORDS) -> DataFrame:
    """`pairs` (left_text, right_text, ...) with similarity in place of the texts."""
    kept = [f.name for f in pairs.schema if f.name not in ("left_text", "right_text")]

    def compare(batches):
        for batch in pieces(batches, "left_text"):
            n = batch.num_rows
            sets = [shingle_sets(batch.column(c), words) for c in ("left_text", "right_text")]
            hashes, row = np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets])
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            both = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=n)
            similarity = both / np.maximum(np.bincount(row, minlength=n) - both, 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(similarity)], names=[*kept, "similarity"])

    return pairs.mapInArrow(compare, pairs.select(*kept).schema.add("similarity", "double"))


def bucket_members(sets: DataFrame, similarity: float, partitions: int) -> DataFrame:
    """(doc_id, band, value, size, reach, degree, label) for each row of `sets` (doc_id, size, bands) in each bucket that it
    shares.  reach is the size of the largest set that can be similar, degree grows with the members that it meets, and label is
    its class, so far its own doc_id."""
    entries = sets.select("doc_id", "size", F.posexplode("bands").alias("band", "value"))
    shared = entries.groupBy(*BUCKET).agg(F.count("*").alias("members")).where("members > 1").coalesce(partitions)
    members = materialize(entries.join(shared, BUCKET).coalesce(partitions))
    degree = members.groupBy("doc_id").agg(F.sum(F.log("members")).alias("degree")).coalesce(partitions)
    return members.drop("members").join(degree, "doc_id").withColumn("label", F.col("doc_id")).withColumn(
        "reach", reach(F.col("size"), F.col("size"), similarity))


def reach(common: Column, size: Column, similarity: float) -> Column:
    """The size of the largest set that can be similar to one of `size` shingles, of which `common` may be shared: with m
    shingles in the other, the similarity is at most common / (size + m - common)."""
    return common * (1 + similarity) / similarity - size + 0.001


def rare_shingles(texts: DataFrame, words: int = WORDS, most: int = RARE) -> DataFrame:
    """(shingle, doc_id, holders) for each shingle that at most `most` of `texts` (doc_id, text) hold."""

    def cut(batches):
        for batch in pieces(batches, "text"):
            hashes, row = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), batch.column("doc_id").take(pa.array(row))],
                                             names=["shingle", "doc_id"])

    shingles = texts.select("doc_id", "text").mapInArrow(cut, StructType().add("shingle", "long").add(texts.schema["doc_id"]))
    return shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= most), "shingle")


def pairs_by_rare_shingles(rare: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(left, right): the pairs of `docs` (doc_id, size, common, label) that share rare shingles, are of different classes and
    would be similar if they shared all their common ones too."""
    held = rare.where("holders > 1")
    both = held.select("shingle", F.col("doc_id").alias("left")).join(
        held.select("shingle", F.col("doc_id").alias("right")), "shingle").where("left < right").groupBy("left", "right").agg(
        F.count("*").alias("shared"))
    for side in ("left", "right"):
        of_side = docs.select(F.col("doc_id").alias(side), F.struct("size", "common", "label").alias(f"{side}_doc"))
        both = both.join(of_side, side)
    most = F.col("shared") + F.least("left_doc.common", "right_doc.common")
    enough = F.col("right_doc.size") <= reach(most, F.col("left_doc.size"), similarity)
    return both.where(enough & (F.col("left_doc.label") != F.col("right_doc.label"))).select("left", "right")


def unsettled(members: DataFrame) -> DataFrame:
    """The members that another one of their bucket can be similar to, in buckets with more than one class, with `main`, the
    number of members and label of the bucket's largest class."""
    classes = members.groupBy(*BUCKET, "label").agg(
        F.count("*").alias("members"), F.min("size").alias("shortest"), F.max("reach").alias("farthest"))
    mixed = classes.groupBy(*BUCKET).agg(
        F.max(F.struct("members", "label")).alias("main"), F.count("*").alias("classes"),
        F.min("shortest").alias("shortest"), F.max("farthest").alias("farthest")).where("classes > 1")
    reached = (F.col("shortest") <= F.col("reach")) & (F.col("size") <= F.col("farthest"))
    return members.drop("main").join(mixed, BUCKET).where(reached).drop("classes", "shortest", "farthest")


def hubs_of(members: DataFrame, most: int) -> DataFrame:
    """(band, value, hub): up to `most` hubs of each bucket of unsettled members, with their other columns.  The largest class
    gives none, as the others are compared with all of it."""
    free = members.where("main.members = 1 or label != main.label")
    best = free.groupBy(*BUCKET, F.pmod(F.xxhash64("doc_id"), F.lit(most)).alias("part")).agg(
        F.max(F.struct("degree", "doc_id", "label", "size", "reach")).alias("hub"))
    return best.select(*BUCKET, "hub")


def possible_pairs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """(doc_id, hub) for members and hubs of one bucket that are of different classes and can be similar by their bounds."""
    near = (F.col("size") <= F.col("hub.reach")) & (F.col("hub.size") <= F.col("reach"))
    return members.join(hubs, BUCKET).where(near & (F.col("label") != F.col("hub.label"))).select("doc_id", "hub")


def find_links(docs: DataFrame, sets: DataFrame, similarity: float, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Links (left, right) between rows of `sets` (doc_id, size, bands), whose texts are in `docs`, and (doc_id, label), the
    class of each linked document.  Any two documents of a bucket are in one class, were compared or cannot be similar.

    There are many steps, so each keeps its rows in `partitions` at most: else every shuffle of a few rows would
    start as many tasks, and leave as many files, as the session has shuffle partitions."""

    def keep(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(partitions))

    members = keep(bucket_members(sets, similarity, partitions))
    texts = keep(texts_of(docs, members.select("doc_id").distinct().coalesce(partitions)))
    left, right = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")) for side in ("left", "right"))
    links = members.select(F.col("doc_id").alias("left"), F.col("doc_id").alias("right")).limit(0)
    classes = members.select("doc_id", "label").limit(0)

    def compare(pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Add the links among `pairs`, and return `members` with their classes after that."""
        nonlocal links, classes
        both = pairs.coalesce(partitions).join(left, "left").coalesce(partitions).join(right, "right").coalesce(partitions)
        found = materialize(jaccard(both).where(F.col("similarity") >= similarity))
        if found.isEmpty():
            return members
        links = links.union(found.select("left", "right")).distinct().coalesce(partitions)
        ends = links.select(F.explode(F.array("left", "right")).alias("doc_id"), F.struct("left", "right").alias("key"))
        classes = min_label_components(ends.select("doc_id", F.col("doc_id").alias("label")).distinct(), ends, ["doc_id"],
                                       partitions=partitions)
        return members.drop("label").join(classes, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))

    # At first, each document meets only the best of its buckets' hubs.
    best = possible_pairs(members, hubs_of(unsettled(members), 1)).groupBy("doc_id").agg(F.max("hub").alias("hub"))
    members = keep(unsettled(compare(ordered(best), members)))

    apart = members.select("doc_id", "size", "label").distinct()
    rare = keep(rare_shingles(texts.join(apart, "doc_id", "left_semi")))
    common = F.col("size") - F.coalesce("rare", F.lit(0))
    apart = keep(apart.join(rare.groupBy("doc_id").agg(F.count("*").alias("rare")), "doc_id", "left").withColumn("common", common))
    bounds = apart.select("doc_id", reach(F.col("common"), F.col("size"), similarity).alias("reach"))
    members = members.drop("reach").join(bounds, "doc_id").where(F.col("reach") >= similarity * F.col("size"))
    by_rare, most = pairs_by_rare_shingles(rare, apart, similarity), 1

    while not (members := keep(unsettled(members))).isEmpty():
        hubs = keep(hubs_of(members, most))
        pairs = ordered(possible_pairs(members, hubs))
        pairs = pairs.union(by_rare).distinct() if most == 1 else pairs
        members = members.join(hubs.select(*BUCKET, F.col("hub.doc_id").alias("doc_id")), [*BUCKET, "doc_id"], "left_anti")
        members, most = compare(pairs, members), most * MORE_HUBS
    if most == 1:  # no bucket was left for the hubs
        compare(by_rare, members)
    return links, classes


def ordered(pairs: DataFrame) -> DataFrame:
    """(left, right) for `pairs` (doc_id, hub), each once with the smaller id first."""
    return pairs.select(F.least("doc_id", "hub.doc_id").alias("left"), F.greatest("doc_id", "hub.doc_id").alias("right")).distinct()


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in `ids`, each once.  A bitmap of fixed size drops nearly all others before the join."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64("doc_id").alias("shingle"))))

    def choose(batches):
        for batch in batches:
            yield batch.take(pa.array(marked(shared.value, batch.column("key").to_numpy())))

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return keyed.mapInArrow(choose, keyed.schema).drop("key").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, links, text_key) for every row of `docs` (doc_id, text).

    class_id is the smallest doc_id of the documents joined by links, and links counts the document's own links
    found to documents with another shingle set; two documents that others have joined already are not compared.  Documents of fewer than five words have one shingle of all their words;
    those without words are alone in their class, as are those without a doc_id unless another has the same
    shingles.  Rows that repeat a doc_id should repeat its text too."""
    signed = materialize(signatures(docs))
    all_docs = signed.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("shingles")).first()
    partitions = all_docs["n"] // PARTITION_DOCS + all_docs["shingles"] // PARTITION_SHINGLES + 1
    sets = signed.where("shingle_set is not null and doc_id is not null").groupBy("shingle_set").agg(
        F.min(F.struct("doc_id", "size", "bands")).alias("first"))
    sets = materialize(sets.select("shingle_set", "first.*").coalesce(partitions))
    links, classes = find_links(docs, sets.select("doc_id", "size", "bands"), similarity, partitions)
    linked = links.select(F.explode(F.array("left", "right")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    of_set = sets.select("shingle_set", "doc_id").join(classes, "doc_id", "left").join(linked, "doc_id", "left").select(
        "shingle_set", F.coalesce("label", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    # Texts without words would all meet in one task as null keys, so they pass the join by.
    columns = ["doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "text_key"]
    named = signed.where("shingle_set is not null").select("doc_id", "text_key", "shingle_set").join(of_set, "shingle_set", "left")
    alone = signed.where("shingle_set is null").select("doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(0).alias("links"))
    return named.select(*columns).unionByName(alone.select(*columns))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of `docs`, with all its columns, for each class of near duplicates: the one whose doc_id names the class."""
    stay = near_duplicates(docs, similarity).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(stay["_id"]) & (keyed["_text_key"] == stay["_key"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
