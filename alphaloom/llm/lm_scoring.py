"""Scoring documents by masked pseudo-likelihood.

A small network sees ``SIDE`` words on each side of a masked one and predicts it; the
log-probabilities of all words of a document, each given its neighbours, add up to
its score.  Fluent text scores high, shuffled or garbled text low.

Every word of the corpus can be predicted.  The most frequent words have a class
each, all others share classes by their ending; a word's probability is that of its
class, from the network, times the word's share of all that the corpus has in the
class.  Spark counts the words.  The common ones, a bounded number, go to every task;
the counts of all others are joined to the documents that hold them.

Training masks some words of every document, so it grows with the corpus.  In each
round every task trains on its documents, and the means of the tasks' parameters
start the next round.

A null text has no words.  A document without words has a log-likelihood of 0 and
no mean.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .batches import keep_batches_small

CLASSES = 128  # fit in a byte
FREQUENT_WORDS = 63
EDGE = 0  # the class of what lies before and after a text
SIDE = 3
HIDDEN = 32
ROUNDS, MASKED = 3, 0.05  # the share of words masked in a round
LEAST_MASKED = 20_000  # of a thousand documents, if they have as many words
BATCH, RATE = 512, 0.01
# A word is common if it is at least this part of the corpus, so there are never more than four million.
COMMON = 1 / 4_000_000
COUNTED_WORDS = 500_000  # held by a task at a time

SHAPES = ((2 * SIDE, CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,))
OFFSETS = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update((text or b"").lower().split())
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def ending_class(word: bytes) -> int:
    return 1 + FREQUENT_WORDS + zlib.crc32(word[-3:]) % (CLASSES - 1 - FREQUENT_WORDS)


class CommonWords(dict):
    """The number of each common word; any other word has that of its class, counted on from there."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + ending_class(word)


def class_sizes(counts: DataFrame, frequent: dict[bytes, int]) -> np.ndarray:
    """How many words of the corpus are in each class."""
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % (CLASSES - 1 - FREQUENT_WORDS) + 1 + FREQUENT_WORDS
    sizes = np.zeros(CLASSES)
    for row in counts.groupBy(ending.cast("int").alias("class")).agg(F.sum("n").alias("n")).collect():
        sizes[row["class"]] = row["n"]
    for i, (word, n) in enumerate(frequent.items()):
        sizes[ending_class(word)] -= n
        sizes[i + 1] = n
    return sizes


def _parts(params: np.ndarray) -> list[np.ndarray]:
    """Views of the neighbours' weights, the words' weights and the words' biases."""
    ends = np.cumsum([np.prod(s) for s in SHAPES])
    return [p.reshape(s) for p, s in zip(np.split(params, ends[:-1]), SHAPES)]


def _forward(params: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden state and scores of all classes, for rows of neighbours."""
    near, out, bias = _parts(params)
    hidden = near[0][around[:, 0]]
    for k in range(1, 2 * SIDE):
        hidden += near[k][around[:, k]]
    np.tanh(hidden, out=hidden)
    scores = hidden @ out
    scores += bias
    return hidden, scores


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts of classes with edges around each, and the places of their words."""
    edge = bytes([EDGE]) * SIDE
    joined = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
    return joined, np.flatnonzero(joined != EDGE)


def log_probabilities(params: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The log-probability of the class of every word, one text after the other."""
    joined, places = _joined(texts)
    found = np.empty(len(places))
    for at in range(0, len(places), 2048):
        own = places[at:at + 2048]
        scores = _forward(params, joined[own[:, None] + OFFSETS])[1]
        true = scores[np.arange(len(own)), joined[own]]
        top = scores.max(axis=1, keepdims=True)
        scores -= top
        found[at:at + 2048] = true - top[:, 0] - np.log(np.exp(scores, out=scores).sum(axis=1))
    return found


def slopes(params: np.ndarray, around: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log-likelihood of ``words``."""
    hidden, error = _forward(params, around)
    error = np.exp(error - error.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(words)), words] -= 1
    error /= len(words)
    back = (error @ _parts(params)[1].T) * (1 - hidden ** 2)
    seen = np.eye(CLASSES, dtype=np.float32)[around].reshape(len(words), -1)
    return np.concatenate([(seen.T @ back).ravel(), (hidden.T @ error).ravel(), error.sum(axis=0)])


def train_network(classes: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """Fit the network to the single BINARY column of ``classes``, a byte per word."""
    params = np.random.default_rng(11).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES)).astype(np.float32)
    _parts(params)[2][:] = np.log(sizes + 1.0) - np.log(sizes.sum() + 1.0)
    for turn in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = params, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
            chance, step, n = np.random.default_rng(turn), 0, 0
            for batch in batches:
                joined, places = _joined(batch.column(0).to_pylist())
                masked = chance.choice(places, min(len(places), max(LEAST_MASKED, int(MASKED * len(places)))), replace=False)
                n += len(masked)
                for at in range(0, len(masked), BATCH):
                    some, step = masked[at:at + BATCH], step + 1
                    slope = slopes(own, joined[some[:, None] + OFFSETS], joined[some])
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    own -= RATE / 2 ** turn * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own), dtype=np.int32)), pa.array(own * float(n), pa.float64()),
                                                  pa.array(np.full(len(own), n))], names=["at", "value", "n"])

        # One row per parameter, however many tasks there are.
        means = (classes.mapInArrow(learn, "at int, value double, n long").groupBy("at")
                 .agg((F.sum("value") / F.sum("n")).alias("value")).toArrow())
        params = params.copy()
        params[means["at"].to_numpy()] = means["value"].to_numpy()
    return params


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every row."""
    spark = docs.sparkSession
    keep_batches_small(spark)
    store = Warehouse.for_run(spark, "lm-scoring")
    text = F.col(text_col).cast("binary")
    counts = store.save(docs.select(text.alias("text")).mapInArrow(_count_words, "word binary, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= total * COMMON).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, times = common["word"].to_pylist(), common["n"].to_numpy()
    sizes = class_sizes(counts, dict(zip(words[:FREQUENT_WORDS], times.tolist())))
    shared = spark.sparkContext.broadcast((words, times))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, times = shared.value
        numbers = CommonWords(zip(words, range(len(words))))
        classes = np.array([*range(1, 1 + len(words[:FREQUENT_WORDS])), *map(ending_class, words[FREQUENT_WORDS:]), *range(CLASSES)], np.uint8)
        # What other words add is joined later.
        log_times = np.concatenate([np.log(times), np.zeros(CLASSES)]) - np.log(np.maximum(sizes, 1))[classes]
        for batch in batches:
            found, shares, others, ends = [], [], [], [0]
            for text in batch.to_pylist():
                own = (text or b"").lower().split()
                number = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
                found.append(classes[number].tobytes())
                shares.append(float(log_times[number].sum()))
                others += [own[i] for i in np.flatnonzero(number >= len(words)).tolist()]
                ends.append(len(others))
            yield pa.StructArray.from_arrays(
                [pa.array(found, pa.binary()), pa.array(shares, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others, pa.binary()))], names=["classes", "shares", "others"])

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    encoded = F.arrow_udf(encode, "classes binary, shares double, others array<binary>")(text)
    encoded = store.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), encoded.alias("e"))
                         .select("row", "doc_id", "e.*"), "encoded")
    network = spark.sparkContext.broadcast(train_network(encoded.select("classes"), sizes))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            of_text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            yield pa.array(np.bincount(of_text, log_probabilities(network.value, texts), len(texts)), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # A word that occurs once adds the logarithm of 1.
    others = (encoded.select("row", F.explode("others").alias("word")).join(counts.where("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("others")))
    scored = encoded.select("row", "doc_id", F.length("classes").cast("long").alias("n_words"),
                            (F.arrow_udf(score, "double")(F.col("classes")) + F.col("shares")).alias("own"))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_words", (F.col("own") + F.coalesce("others", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "mean_log_likelihood", F.expr("try_divide(log_likelihood, n_words)"))
