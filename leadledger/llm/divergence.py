"""How far the sources of a corpus differ in their words, language by language.

Words are counted by chunk factorisation.  A chunk is a run between white space,
without case and with all punctuation and digits alike, as no term depends on them; it is
counted in each document, every distinct chunk of the corpus is
cut into its terms once, and the terms take over the counts.  A document may hold
one term in several chunks ("tea-time" and "tea"), so a source's documents with a term
number at least those of its most widespread chunk and at most those of all its
chunks together.  Where the threshold lies between the two, the documents that hold
the term's chunks are read again and counted one by one.

A term is a longest run of letters and non-ASCII characters, with A-Z lower-cased.
Null texts, languages and sources count as empty ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize, work_dir
from .contamination import bitmap, marked
from .text import pieces, stretches, utf8

#: A term is kept where that many documents of its language hold it; the report lists that many terms of each source.
MIN_DOCS, TOP_TERMS = 30, 50
#: Shares are whole billionths, of counts to which SMOOTHING is added for each kept term.
SMOOTHING = 5
PIECE_BYTES = 8 << 20

#: Letters and non-ASCII bytes, with A-Z folded to a-z; a blank for all else.
TERM_BYTES = np.full(256, 0x20, np.uint8)
TERM_BYTES[0x61:0x7B] = TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
#: The same within chunks, where only white space is a blank and a full stop stands for all else.
CHUNK_BYTES = np.where(TERM_BYTES == 0x20, np.uint8(0x2E), TERM_BYTES)
CHUNK_BYTES[[0x20, *range(0x09, 0x0E)]] = 0x20
#: So many full stops are cut off either end of a chunk; more of them stay and make it a chunk of its own.
TRIMMED = 3


def with_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts whose bytes stand end to end in `data`."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def as_chunks(texts: pa.Array) -> pa.Array:
    """The texts with their chunks as they are counted, between blanks."""
    data, bounds = utf8(texts)
    data = CHUNK_BYTES[data]
    stop = data == 0x2E
    for _ in range(TRIMMED):
        blank = data == 0x20
        data[1:][stop[1:] & blank[:-1]] = 0x20
        data[:-1][stop[:-1] & blank[1:]] = 0x20
    return with_bytes(data, bounds)


def count_runs(texts: pa.Array, choose: Callable[[pa.Array], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The runs between white space of each text: (text, run, how often) for each pair, and the runs that the numbers stand for.
    `choose` tells which of some distinct runs count; by default all do."""
    found = []
    for part in stretches(texts):
        runs = pc.ascii_split_whitespace(part)
        coded = pc.list_flatten(runs).dictionary_encode()
        size = max(len(coded.dictionary), 1)
        text, run = pc.list_parent_indices(runs).to_numpy(), coded.indices.to_numpy()
        if choose:
            chosen = choose(coded.dictionary)[run]
            text, run = text[chosen], run[chosen]
        pairs = np.sort(text.astype(np.int64) * size + run)
        at = np.flatnonzero(np.diff(pairs, prepend=-1))
        text, run = np.divmod(pairs[at], size)
        times = np.diff(at, append=len(pairs))
        filled = run != coded.dictionary.index("").as_py()  # white space at an end leaves an empty run beside it
        found.append((text[filled], run[filled], times[filled], coded.dictionary))
    if len(found) == 1:
        return found[0]
    coded = pa.concat_arrays([names.take(pa.array(run)) for _, run, _, names in found]).dictionary_encode()
    times = np.bincount(coded.indices.to_numpy(), np.concatenate([n for _, _, n, _ in found])).astype(np.int64)
    return np.zeros(len(times), np.int64), np.arange(len(times)), times, coded.dictionary


def count_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, uses) for every distinct chunk: its occurrences n and its documents in each (lang, source) that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 * PIECE_BYTES):  # the more at once, the fewer rows to shuffle
            text, run, times, names = count_runs(as_chunks(batch.column("text")))
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys = group[text] * len(names) + run
            order = np.argsort(keys, kind="stable")
            at = np.flatnonzero(np.diff(keys[order], prepend=-1))
            group, run = np.divmod(keys[order][at], max(len(names), 1))
            of_lang, of_source = np.divmod(group, len(source.dictionary))
            columns = [names.take(pa.array(run)), lang.dictionary.take(pa.array(of_lang)), source.dictionary.take(pa.array(of_source)),
                       pa.array(np.add.reduceat(times[order], at) if len(at) else times), pa.array(np.diff(at, append=len(keys)))]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "lang", "source", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "chunk string, lang string, source string, n long, docs long")
    # Both groupings find a chunk's rows in one task, so they are shuffled once; few of a task's rows could be summed before that.
    by_group = counted.repartition("chunk").groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_group.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "docs")).alias("uses"))


def cut_into_terms(chunks: DataFrame) -> DataFrame:
    """(chunk, term, lang, source, n, docs): the counts of each chunk, given to each term in it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "chunk", PIECE_BYTES):
            data, bounds = utf8(batch.column("chunk"))
            chunk, term, times, names = count_runs(with_bytes(TERM_BYTES[data], bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk").take(pa.array(chunk)), names.take(pa.array(term)), pa.array(times),
                 batch.column("uses").take(pa.array(chunk))], names=["chunk", "term", "times", "uses"])

    schema = f"chunk string, term string, times long, uses {chunks.schema['uses'].dataType.simpleString()}"
    cut_up = chunks.mapInArrow(cut, schema).select("chunk", "term", "times", F.inline("uses"))
    return cut_up.withColumn("n", F.col("n") * F.col("times")).drop("times")


def count_documents(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """(lang, term, docs): the documents of the language that hold a chunk of the term, by `parts` (lang, chunk, term)."""
    seen = docs.sparkSession.sparkContext.broadcast(bitmap(parts.select(F.xxhash64("chunk").alias("shingle"))))

    def wanted(names: pa.Array) -> np.ndarray:
        hashes = np.array([xxhash.xxh64_intdigest(name, 42) for name in names.to_pylist()], np.uint64).view(np.int64)
        found = np.zeros(len(names), bool)
        found[marked(seen.value, hashes)] = True
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = TaskContext.get().partitionId() << 40
        for batch in pieces(batches, "text", 2 * PIECE_BYTES):
            text, run, _, names = count_runs(as_chunks(batch.column("text")), wanted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text)), names.take(pa.array(run)), pa.array(before + text)], names=["lang", "chunk", "doc"])
            before += batch.num_rows

    held = docs.select("lang", "text").mapInArrow(find, "lang string, chunk string, doc long")
    return held.join(parts, ["lang", "chunk"]).groupBy("lang", "term").agg(F.count_distinct("doc").alias("docs"))


def count_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, n): the occurrences of each kept term in each source that has it.  A term is kept where at
    least `min_docs` documents of the language hold it."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "chunks")
    count_chunks(docs).write.parquet(path)
    terms = cut_into_terms(spark.read.parquet(path))
    by_source = materialize(terms.groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.max("docs").alias("least"), F.sum("docs").alias("most")))
    bounds = by_source.groupBy("lang", "term").agg(F.sum("least").alias("least"), F.sum("most").alias("most"))
    doubtful = bounds.where((F.col("least") < min_docs) & (F.col("most") >= min_docs)).select("lang", "term")
    parts = materialize(terms.join(doubtful, ["lang", "term"]).select("lang", "chunk", "term").distinct())
    counted = count_documents(docs, parts).where(F.col("docs") >= min_docs).select("lang", "term")
    kept = bounds.where(F.col("least") >= min_docs).select("lang", "term").union(counted)
    return by_source.join(kept, ["lang", "term"], "left_semi").select("lang", "source", "term", "n")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole billionths, one at least, computed without rounding."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(10 ** 9).cast("decimal(10,0)")
    return F.call_function("div", above, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the sum over all kept terms of the difference between the shares of two sources.

    `terms` has (lang, source, term, p) and `groups` (lang, source, p), the share of a term that the source lacks.  The
    list of sources goes to the workers; it is short beside the result, which has a row for each pair of them."""
    sources: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").collect():
        sources.setdefault(row.lang, []).append((row.source, row.p))
    shared = terms.sparkSession.sparkContext.broadcast(sources)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        places = {lang: {name: k for k, (name, _) in enumerate(found)} for lang, found in shared.value.items()}
        for batch in batches:
            for row in batch.to_pylist():
                p = np.array([p for _, p in shared.value[row["lang"]]], np.int64)
                for use in row["uses"]:
                    p[places[row["lang"]][use["source"]]] = use["p"]
                total = sums.setdefault(row["lang"], np.zeros((len(p), len(p)), np.int64))
                total += np.abs(p[:, None] - p)
        for lang, total in sums.items():
            names = [name for name, _ in shared.value[lang]]
            for name, values in zip(names, total):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(values)],
                                                 names=["lang", "source", "item", "value"])

    by_term = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses")).select("lang", "uses")
    sums = by_term.mapInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, "value")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of `docs` (lang, source, text) differ: (lang, source, part, item, value, rank).

    Part 'pair' has every other source of the language, the most distant first.  Part 'term' has the `top` terms whose
    share in the source exceeds their share in the whole language by most.  Ties go by item.  Sources without any kept
    term take part in the pairs; no documents give no rows."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = materialize(count_terms(docs, min_docs))
    by_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                         .fillna(0, ["total", "terms", "all"]))
    shares = terms.join(F.broadcast(groups), ["lang", "source"]).select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    of_lang = by_lang.join(F.broadcast(langs), "lang").select("lang", "term", share(F.col("n"), F.col("all"), F.col("terms")).alias("q"))
    absent = groups.select("lang", "source", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("p"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(shares, absent).withColumn("rank", F.row_number().over(order))
    above = shares.join(of_lang, ["lang", "term"]).where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    ranked = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(ranked.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
