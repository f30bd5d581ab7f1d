"""A quality classifier for graded ratings: ordinal cumulative-link regression on hashed text.

Ratings are ordered: ``JUNK``, ``HARMFUL`` (well-formed but toxic) and ``GOOD``.
One weight vector scores a text and ordered thresholds cut the score into grades,
so a text gets an expected grade and the probability of the best grade, by which
documents are selected.

Features are the distinct words of a text without case and outer punctuation,
and its binned rates of symbols, capitals, repeats and long words, all hashed into
one table.  The model is fitted in numpy on at most ``MAX_RATED`` rated documents,
taken in the order of a hash of their ids; every document is scored, over its whole
text.  A null or empty text has rates only.  Ratings without a known document, with
nulls or with other values are ignored; of repeated ratings the lowest counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import keep_batches_small
from .quality_rules import MEASURES, RULES, measure

JUNK, HARMFUL, GOOD = range(3)
MAX_RATED = 20_000
TABLE_BITS = 20
# Words seen in very few rated documents say nothing about others; those in a large share only tell the language.
MIN_DOCUMENTS, MAX_SHARE = 10, 0.05
STEM_BYTES = 4
EPOCHS, BATCH, RATE, DECAY = 15, 256, 0.2, 1e-5
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
REMEMBERED_WORDS = 500_000


def _slot(name: bytes) -> int:
    return zlib.crc32(name) & ((1 << TABLE_BITS) - 1)


RATE_SLOTS = {rule: [_slot(f"{rule}: {tenth}".encode()) for tenth in range(21)] for rule in RULES}


def text_slots(text: bytes) -> list[int]:
    """The distinct features of a text."""
    return list({*rate_slots(text), *(s for w in set(text.lower().split()) for s in word_slots(w))})


def rate_slots(text: bytes) -> list[int]:
    """One slot for each rate of a text, by the tenth that it lies in."""
    m = dict(zip(MEASURES, measure(text)))
    rates = {rule: m[part] / max(m[whole], 1) for rule, (part, whole) in RULES.items()}
    rates["word_length"] /= 10
    return [RATE_SLOTS[rule][min(int(10 * rate), 20)] for rule, rate in rates.items()]


def word_slots(word: bytes) -> tuple[int, int]:
    """The slots of a word and of its beginning, which inflected and compound words share."""
    core = word.strip(PUNCTUATION)
    return _slot(core), _slot(core[:STEM_BYTES] + b"-")


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade (columns) for each score."""
        below = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(below, axis=1, prepend=0.0, append=1.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(flat: np.ndarray, sizes: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps.

    ``flat`` holds the slots of all documents one after another, ``sizes`` how many each has.
    """
    weights = np.zeros(1 << TABLE_BITS)
    documents = np.zeros(1 << TABLE_BITS, np.int64)
    for at in range(0, len(flat), 1 << 20):
        documents += np.bincount(flat[at:at + (1 << 20)], minlength=1 << TABLE_BITS)
    telling = (documents >= MIN_DOCUMENTS) & (documents <= max(MIN_DOCUMENTS, MAX_SHARE * len(sizes)))
    telling[np.concatenate(list(RATE_SLOTS.values()))] = True
    slots = [s[telling[s]] for s in np.split(flat, np.cumsum(sizes)[:-1])] if len(sizes) else []
    # The second threshold lies above the first by the exponential of a free value.
    first, gap = -2.0, 0.0
    squares, cut_squares = np.full(1 << TABLE_BITS, 1e-2), np.full(2, 1e-2)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS if slots else 0):
        shuffled = order.permutation(len(slots))
        for batch in np.split(shuffled, range(BATCH, len(slots), BATCH)):
            sizes = [len(slots[i]) for i in batch]
            flat, row = np.concatenate([slots[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            scores = np.bincount(row, weights[flat], len(batch))
            cuts = np.array([-np.inf, first, first + np.exp(gap), np.inf])
            low, high = _sigmoid(cuts[grades[batch]] - scores), _sigmoid(cuts[grades[batch] + 1] - scores)
            likelihood = np.maximum(high - low, 1e-9)
            used, where = np.unique(flat, return_inverse=True)
            slope = np.bincount(where, (low + high - 1)[row], len(used)) / len(batch) - DECAY * weights[used]
            squares[used] += slope ** 2
            weights[used] += RATE * slope / np.sqrt(squares[used])
            at_low, at_high = -low * (1 - low) / likelihood, high * (1 - high) / likelihood
            by_cut = [(at_low[grades[batch] == k + 1].sum() + at_high[grades[batch] == k].sum()) / len(batch) for k in (0, 1)]
            cut_slope = np.array([by_cut[0] + by_cut[1], by_cut[1] * np.exp(gap)])
            cut_squares += cut_slope ** 2
            step = RATE * cut_slope / np.sqrt(cut_squares)
            first, gap = first + step[0], gap + step[1]
    return OrdinalModel(weights.astype(np.float32), np.array([first, first + np.exp(gap)]))


def _document_slots(text: Column) -> Column:
    def slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_slots(t or b"") for t in texts.to_pylist()], pa.list_(pa.int32()))

    slots.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(slots, "array<int>")(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on ``labels`` (``doc_id, quality, toxic``, each 0 or 1) of ``docs``."""
    keep_batches_small(docs.sparkSession)
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("toxic") == 1, HARMFUL).otherwise(GOOD)
    rated = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1) AND toxic IN (0, 1)")
             .groupBy("doc_id").agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))
    # Broadcast: max_rated rows of two numbers.
    rows = (docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
            .select("doc_id", "grade", _document_slots(F.col("text")).alias("slots")).toArrow().sort_by("doc_id"))
    slots = rows["slots"].combine_chunks()
    return fit(slots.flatten().to_numpy(), np.diff(slots.offsets.to_numpy()), rows["grade"].to_numpy().astype(np.int64))


def grade_text(text: Column, model: OrdinalModel) -> Column:
    """A struct of the expected grade (0 to 2) and the probability of the best grade."""

    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, known = model.weights.tolist(), {}

        def score(text: bytes) -> float:
            words = set(text.lower().split())
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    # Most words carry no weight, so few slots are left to count once each.
                    known[word] = [s for s in word_slots(word) if weights[s]]
            used = set(rate_slots(text)).union(*map(known.__getitem__, words))
            return sum(weights[s] for s in used)

        for texts in batches:
            scores = [score(t or b"") for t in texts.to_pylist()]
            chances = model.grade_probabilities(np.array(scores, float))
            yield pa.StructArray.from_arrays([pa.array(chances @ np.arange(3)), pa.array(chances[:, GOOD])],
                                             names=["expected_grade", "good_probability"])

    graded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(graded, "expected_grade double, good_probability double")(text.cast("binary"))


def select_good(docs: DataFrame, labels: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, good_probability, kept`` of every document."""
    grades = docs.select("doc_id", grade_text(F.col("text"), train(docs, labels)).alias("g")).select("doc_id", "g.*")
    return grades.withColumn("kept", F.col("good_probability") >= least_probability)
