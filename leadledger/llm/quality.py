"""Text quality by a small convolutional network over bytes.

Learned filters look at every run of five bytes of a document.  Their responses
are max-pooled within overlapping chunks that cover the whole text; the mean and
the maximum over the chunks are combined into one probability.  Filters weigh
the 256 byte values at each place directly, so a response is a sum of five table rows and
scoring needs only numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import add_columns, in_fold, utf8

WIDTH, FILTERS = 5, 16
#: Chunks are 256 bytes long and start every 128 bytes.
STEP = 128
#: The network learns from at most this many labelled documents, and from at most so many characters of each.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 16_384


class Network(NamedTuple):
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    output: np.ndarray  # (2 * FILTERS + 1,): for the mean, the maximum and a constant


class Pass:
    """One run of the network over a batch of texts, with what the gradient needs."""

    def __init__(self, net: Network, data: np.ndarray, bounds: np.ndarray):
        # Zero bytes after each text let a run start at every byte, and give empty texts one run.
        rows, sizes = len(bounds) - 1, np.diff(bounds)
        self.data = np.zeros(len(data) + rows * WIDTH, np.uint8)
        self.data[np.arange(len(data)) + np.repeat(np.arange(rows) * WIDTH, sizes)] = data
        self.responses = np.zeros((len(self.data), FILTERS), np.float32)
        for k in range(WIDTH):
            self.responses[:len(self.data) - k] += net.filters[k].take(self.data[k:], axis=0)
        firsts = bounds[:-1] + np.arange(rows) * WIDTH
        self.blocks = -(-(sizes + WIDTH) // STEP)
        self.first = np.cumsum(self.blocks) - self.blocks
        row = np.repeat(np.arange(rows), self.blocks)
        self.starts = firsts[row] + (np.arange(len(row)) - self.first[row]) * STEP
        self.peaks = np.maximum.reduceat(self.responses, self.starts, axis=0)
        # A chunk is a block and the next one of the same text.
        self.next = np.arange(len(row)) + (np.arange(len(row)) + 1 < (self.first + self.blocks)[row])
        self.left = self.peaks >= self.peaks[self.next]
        self.chunks = np.maximum(np.where(self.left, self.peaks, self.peaks[self.next]) + net.bias, 0)
        mean = np.add.reduceat(self.chunks, self.first, axis=0) / self.blocks[:, None]
        self.most = np.maximum.reduceat(self.chunks, self.first, axis=0)
        self.features = np.hstack([mean, self.most, np.ones((rows, 1))]).astype(np.float32)
        self.score = 1 / (1 + np.exp(-np.clip(self.features @ net.output, -30, 30)))

    def gradient(self, net: Network, error: np.ndarray) -> Network:
        """Of the log loss, for `error`, the score less the label."""
        row = np.repeat(np.arange(len(self.blocks)), self.blocks)
        back = error[:, None] * net.output[None, :-1] / len(error)
        mean, most = back[:, :FILTERS] / self.blocks[:, None], back[:, FILTERS:]
        chunk = (mean[row] + most[row] * (self.chunks == self.most[row])) * (self.chunks > 0)
        block = chunk * self.left
        np.add.at(block, self.next, chunk * ~self.left)
        sizes = np.diff(self.starts, append=len(self.data))
        at, k = np.nonzero(self.responses == np.repeat(self.peaks, sizes, axis=0))
        of = np.searchsorted(self.starts, at, "right") - 1
        _, once = np.unique(of * FILTERS + k, return_index=True)  # the first of equal responses
        at, k, of = at[once], k[once], of[once]
        filters = np.zeros_like(net.filters)
        for place in range(WIDTH):
            within = at + place < len(self.data)
            np.add.at(filters[place], (self.data[(at + place)[within]], k[within]), block[of, k][within])
        return Network(filters, chunk.sum(0), self.features.T @ error / len(error))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """A network fitted to labels 0 and 1 by Adam.  The same texts in the same order give the same network."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32))
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    while len(texts) and step < steps:
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            part, step = order[start:start + batch], step + 1
            run = Pass(net, *utf8(texts.take(pa.array(part))))
            for p, g, a, b in zip(net, run.gradient(net, run.score - labels[part]), first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, most: int = SAMPLE_CHARS) -> Network:
    """The network for `docs` (doc_id, text) and `labels` (doc_id, quality), fitted on the driver to a sample of bounded
    size: the `rows` labelled documents whose ids have the smallest hashes, and of a text longer than `most` characters
    a stretch of that length from anywhere in it.  Rows without a label teach nothing."""
    at = F.xxhash64("doc_id")
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality", at.alias("at")).orderBy("at", "quality").limit(rows)
    text = F.coalesce("text", F.lit(""))
    start = F.pmod("at", F.greatest(F.length(text) - most + 1, F.lit(1))) + 1
    # The chosen labels are few, so they go to the documents and only their texts move.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("at", F.substring(text, start.cast("int"), F.lit(most)).alias("text"), "quality")
    found = sample.orderBy("at", "text").toArrow()
    return train(found["text"].combine_chunks(), found["quality"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """`docs` with score, the probability that the whole text is of good quality.  Null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))
    return add_columns(docs, lambda texts: [Pass(Network(*shared.value), *utf8(texts)).score.astype(float)], "score double",
                       keep=keep, most=256 << 10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    net = learn_quality(docs, labels.where(~held_out))
    scored = score_quality(docs, net, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
