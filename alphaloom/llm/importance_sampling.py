"""Draw the documents that read most like a target collection.

Importance resampling on hashed word n-grams: runs of one to three words fall into
a fixed number of buckets.  A bucket's gain is the logarithm of how much more
frequent it is in the target than in the documents, a document's weight the sum of
the gains of its runs.  Gumbel noise from a hash of the id turns "the highest
weights" into a weighted draw without replacement that is the same on every run.

Texts are read in groups: joined with a byte that UTF-8 never has, searched for
words in one pass, and counted at once, leaving out runs that cross documents.
Counting leaves one small row per bucket and task; then only ids and scores are
shuffled, by range, to rank them.

Words are lower-cased (A-Z) runs of ASCII letters, digits and characters beyond
ASCII.  A null text has none and weighs 0.  Documents with equal scores rank by id.
Repeated rows are ranked one by one.  A null id has the noise of an empty one.
Without target texts every document of a length still has a defined weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_row_number
from ..sources.warehouse import Warehouse
from .batches import keep_batches_small, text_groups

BUCKETS = 10_000
LONGEST_RUN = 3
# Bytes of text counted at once: under 200 MB with all runs.
GROUP_BYTES = 4_000_000
BETWEEN_TEXTS = b"\xff"
WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def hashed_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of words, and each text's number of words."""
    words = WORDS.findall(BETWEEN_TEXTS.join(texts).lower())
    hashes = list(map(crc32, words))
    ends: list[int] = []
    while len(ends) < len(texts) - 1:
        ends.append(words.index(BETWEEN_TEXTS, ends[-1] + 1 if ends else 0))
    owners = np.searchsorted(ends, np.arange(len(words)), side="right")
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    spaced = [b" " + w for w in words]
    buckets, texts_of = [], []
    for length in range(1, LONGEST_RUN + 1):
        if length > 1:
            # The checksum of a run goes on from that of the run without its last word.
            hashes = list(map(crc32, spaced[length - 1:], hashes))
        last = len(words) - len(hashes)
        # A run lies in one text if no separator is its first word and its ends have the same owner.
        inside = is_word[:len(hashes)] & is_word[last:] & (owners[:len(hashes)] == owners[last:])
        buckets.append(np.array(hashes, np.uint32)[inside] % BUCKETS)
        texts_of.append(owners[:len(hashes)][inside])
    return np.concatenate(buckets), np.concatenate(texts_of), np.bincount(owners[is_word], minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of the task's texts fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in text_groups(batch.column("text"), GROUP_BYTES):
            total += np.bincount(hashed_runs(texts)[0], minlength=BUCKETS)
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], names=["bucket", "n"])


def _binary_text(text_col: str) -> Column:
    return F.col(text_col).cast("binary").alias("text")


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    rows = docs.select(_binary_text(text_col)).mapInArrow(_count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log ratio of each bucket's shares, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.empty(0, np.int64)] for _ in range(3)]
            for texts in text_groups(batch.column("text"), GROUP_BYTES):
                buckets, owners, n_words = hashed_runs(texts)
                # Sums of whole numbers far below 2**53 are exact.
                sums = np.bincount(owners, gains[buckets], len(texts))
                for column, values in zip(columns, (n_words, np.bincount(owners, minlength=len(texts)), sums)):
                    column.append(values.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(c)) for c in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("doc_id"), _binary_text(text_col))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weights, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the seed and the id alone, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digits = F.substring(F.sha2(name.cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row; the rank is null where a row is not drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    """
    keep_batches_small(docs.sparkSession)
    store = Warehouse.for_run(docs.sparkSession, "importance-sampling")
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = weigh(docs, gains, id_col, text_col)
    scored = store.save(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = global_row_number(scored, [~enough, -F.col("score"), "doc_id"], store, "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
