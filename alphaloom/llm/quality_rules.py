"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects a document when one measure of its text exceeds a cutoff.  The
cutoffs are chosen per language on labelled documents: a rule may take a cutoff
only if the exact (Clopper-Pearson) upper bound on the share of good documents
it rejects stays within the rule's part of the allowed risk.  The error is split
over all languages and rules (Bonferroni) and the cutoffs of a rule are tested
in a fixed order, so with the stated confidence no language loses more than
``max_false_rejection`` of its good documents to these rules.  A language with
too few labels to prove anything gets no cutoffs and keeps its documents.

Words are runs of characters other than ASCII white space.  A null text has no
words; documents of under ``MIN_WORDS`` words, or with over half of their words
in repeated three-word windows, fail whatever the cutoffs say.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .batches import keep_batches_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = UPPER.lower()

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")

#: Rules: a name and the share or rate that a document may not exceed.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "n_letters"),
    "word_length": ("word_chars", "n_words"),
}
#: Cutoffs tried for each rule, ascending; fixed before any label is seen.
CUTOFFS = {
    "symbols_per_word": [round(0.05 * i, 2) for i in range(1, 41)],
    "repeated_words": [round(0.025 * i, 3) for i in range(1, 21)],
    "repeated_lines": [round(0.05 * i, 2) for i in range(1, 20)],
    "capitals": [round(0.05 * i, 2) for i in range(1, 20)],
    "word_length": [round(5 + 0.5 * i, 1) for i in range(41)],
}


@dataclass(frozen=True)
class RiskLimits:
    """Share of good documents that a language may lose, and the confidence of that promise.

    Within that limit, losing one percent of the good documents has to buy the
    rejection of ``loss_weight`` percent of the bad ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    loss_weight: float = 10.0


def _without(text: bytes, dropped: bytes) -> int:
    return len(text.translate(None, dropped))


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Number of words inside windows of ``width`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    marked = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            marked[i:i + width] = b"\x01" * width
    return sum(marked)


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_upper = len(text) - _without(text, UPPER)
    return (len(words), _without(text, WHITE_SPACE + CONTINUATION), len(text) - _without(text, SYMBOLS),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines),
            n_upper, n_upper + len(text) - _without(text, LOWER))


def text_measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of a text column."""

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([measure(t or b"") for t in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(MEASURES))

    measured.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measured, ", ".join(f"{m} long" for m in MEASURES))(text.cast("binary"))


def _fails_base(m: Column) -> Column:
    return ((m.n_words < MIN_WORDS)
            | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words))


def _rate(m: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return m[part] / F.greatest(m[whole], F.lit(1))


def upper_risk_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper bound, wrong with probability ``error``, on a rate seen as ``rejected`` of ``total``."""
    if rejected >= total:
        return 1.0
    k = np.arange(rejected + 1)
    log_choose = math.lgamma(total + 1) - np.array([math.lgamma(i + 1) + math.lgamma(total - i + 1) for i in k])
    low, high = rejected / total, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        terms = log_choose + k * math.log(rate) + (total - k) * math.log1p(-rate)
        top = terms.max()
        if top + math.log(np.exp(terms - top).sum()) > math.log(error):
            low = rate
        else:
            high = rate
    return high


def certified_cutoff(cutoffs: list[float], good: Counter, bad: Counter, allowed: float, error: float,
                     loss_weight: float = 10.0) -> float | None:
    """The most useful cutoff of one rule that provably rejects at most ``allowed`` of the good documents.

    ``good`` and ``bad`` count documents by how many of the ascending ``cutoffs``
    they exceed.  Cutoffs are tested from the loosest on and testing stops at the
    first that fails, so the whole sequence is wrong with probability ``error`` at
    most.  Of those that pass, the one that best separates bad from good wins; of
    equal ones the loosest.
    """
    n_good, n_bad = good.total(), bad.total()
    best, best_gain = None, 0.0
    for i in range(len(cutoffs) - 1, -1, -1):
        lost = sum(n for k, n in good.items() if k > i)
        if not n_good or lost > allowed * n_good or upper_risk_bound(lost, n_good, error) > allowed:
            break
        gain = sum(n for k, n in bad.items() if k > i) / max(n_bad, 1) - loss_weight * lost / n_good
        if gain > best_gain:
            best, best_gain = cutoffs[i], gain
    return best


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()
                   ) -> dict[str | None, dict[str, float]]:
    """Cutoffs by language and rule.

    ``measured`` has ``doc_id, lang, m`` (the measures) for all documents;
    ``labels`` has ``doc_id, quality`` with 1 for a good document and 0 for a bad
    one.  All labelled documents count, but for those that fail the base rules
    anyway.  The driver receives counts only: one row per language, rule, label
    and cutoff.
    """
    marks = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    held_out = measured.where(~_fails_base(F.col("m"))).join(marks, "doc_id")
    # The number of cutoffs that a document exceeds says which of them reject it.
    exceeded = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"),
                 sum((_rate(F.col("m"), rule) > c).cast("int") for c in CUTOFFS[rule]).alias("exceeded"))
        for rule in RULES)))
    counts: dict[tuple[str | None, str], tuple[Counter, Counter]] = {}
    for row in (held_out.select("lang", "quality", exceeded.alias("r"))
                .groupBy("lang", "quality", "r.rule", "r.exceeded").count()).collect():
        counts.setdefault((row["lang"], row["rule"]), (Counter(), Counter()))[row["quality"]][row["exceeded"]] = row["count"]

    error, allowed = (1 - limits.confidence) / max(1, len(counts)), limits.max_false_rejection / len(RULES)
    chosen: dict[str | None, dict[str, float]] = {}
    for (lang, rule), (bad, good) in counts.items():
        cutoff = certified_cutoff(CUTOFFS[rule], good, bad, allowed, error, limits.loss_weight)
        if cutoff is not None:
            chosen.setdefault(lang, {})[rule] = cutoff
    return chosen


def passes(lang: Column, m: Column, cutoffs: dict[str | None, dict[str, float]]) -> Column:
    """Whether measures pass the base rules and the cutoffs of the document's language."""
    rejected = F.lit(False)
    for name, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            rejected = rejected | (lang.eqNullSafe(F.lit(name)) & (_rate(m, rule) > cutoff))
    return ~_fails_base(m) & ~rejected


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, m`` of every row, stored so that the texts are read once."""
    keep_batches_small(docs.sparkSession)
    store = Warehouse.for_run(docs.sparkSession, "quality-rules")
    return store.save(docs.select("doc_id", "lang", text_measures(F.col("text")).alias("m")), "measures")


def judge(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """Measures and verdict (``base_failed``, ``kept``) of every document."""
    measured = measure_documents(docs)
    cutoffs = choose_cutoffs(measured, labels, limits)
    return measured.select("doc_id", "m.*", _fails_base(F.col("m")).alias("base_failed"),
                           passes(F.col("lang"), F.col("m"), cutoffs).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    cutoffs = choose_cutoffs(measure_documents(docs), labels, limits)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        text_measures(F.col("text")).alias("m"))
    return whole.where(passes(F.col("doc.lang"), F.col("m"), cutoffs)).select("doc.*")
