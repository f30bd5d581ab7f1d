"""Quality rules, quality classifier, document scores and the source mix."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alphaloom.llm import lm_scoring, quality_classifier, quality_rules, source_mixing


def _table(spark, data_root, size, name):
    return spark.read.parquet(f"{data_root}/{size}/{name}.parquet")


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_regular_expressions(odd_docs, odd_rows, labels):
    judged = quality_rules.judge(odd_docs, labels).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in judged) == Counter((r[0], *_measures(r[1])) for r in odd_rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in judged)
    assert all(r.kept != r.base_failed for r in judged)  # so few labels prove no cutoff


def test_risk_bound_is_exact():
    for rejected, total, error in ((0, 50, 0.05), (3, 200, 0.01), (20, 400, 0.001)):
        bound = quality_rules.upper_risk_bound(rejected, total, error)
        tail = sum(math.comb(total, k) * bound ** k * (1 - bound) ** (total - k) for k in range(rejected + 1))
        assert tail == pytest.approx(error, rel=1e-6)
    assert quality_rules.upper_risk_bound(5, 5, 0.05) == 1


def test_cutoffs_hold_back_where_good_documents_would_go():
    good, bad = Counter({0: 2000, 1: 100}), Counter({2: 50})
    assert quality_rules.certified_cutoff([1, 2, 3], good, bad, 0.01, 0.01) == 2
    assert quality_rules.certified_cutoff([1, 2, 3], Counter({0: 20}), bad, 0.01, 0.01) is None


def test_rules_keep_held_out_good_documents(spark, data_root):
    docs, marks = (_table(spark, data_root, "sf0.1", n) for n in ("documents", "labels"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    measured = quality_rules.measure_documents(docs)
    cutoffs = quality_rules.choose_cutoffs(measured, marks.where(fold != 0))
    assert cutoffs
    passes = quality_rules.passes(F.col("lang"), F.col("m"), cutoffs)
    base = quality_rules.passes(F.col("lang"), F.col("m"), {})
    held = measured.where(base).join(marks.where(fold == 0), "doc_id").groupBy("quality").agg(F.avg(passes.cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in held.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.6


def test_classifier_on_held_out_labels(spark, data_root):
    docs, marks = (_table(spark, data_root, "sf0.1", n) for n in ("documents", "labels"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    model = quality_classifier.train(docs, marks.where(fold != 0))
    graded = marks.where(fold == 0).join(docs, "doc_id").select(
        "quality", "toxic", quality_classifier.grade_text(F.col("text"), model).alias("g")).collect()
    shares = defaultdict(list)
    for r in graded:
        shares[r.quality, r.toxic].append(r.g.good_probability >= 0.5)
    rate = {k: sum(v) / len(v) for k, v in shares.items()}
    assert rate[1, 0] > 0.97 and rate[0, 0] < 0.15 and rate[1, 1] < 0.6


def test_scores_prefer_text_in_order(spark, data_root):
    docs = _table(spark, data_root, "sf0.1", "documents").where("lang = 'en' AND n_chars > 500").select("doc_id", "text")
    mixed = docs.limit(300).select((-1 - F.col("doc_id")).alias("doc_id"),
                                   F.array_join(F.shuffle(F.split("text", " ")), " ").alias("text"))
    scores = {r.doc_id: r.mean_log_likelihood for r in lm_scoring.score_documents(docs.unionByName(mixed)).collect()}
    pairs = [(scores[-1 - i], s) for i, s in scores.items() if i < 0]
    assert sum(a > b for a, b in pairs) > 0.85 * len(pairs)


def test_scores_tell_real_words_from_garbled_ones(spark):
    # Made-up text: 'qxzing' ends like 'morning', but only the latter is a word of the corpus.
    rows = ["good morning to you all", "good qxzing to you all"] + ["good morning to you all"] * 300 + [" ".join(f"f{i}" for i in range(70))] * 900
    found = {r.doc_id: r for r in lm_scoring.score_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert found[0].n_words == found[1].n_words == 5
    assert found[0].log_likelihood > found[1].log_likelihood + 3


def test_scores_depend_on_words_further_away(spark):
    # Made-up text: the first word settles the fourth, and those between them say nothing.
    rows = ["red is the apple", "red is the plum"] + ["red is the apple", "blue is the plum"] * 5_000
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.log_likelihood for r in lm_scoring.score_documents(docs).where("doc_id < 2").collect()}
    assert found[0] > found[1] + 1


def test_word_probabilities_add_up_to_one(spark, monkeypatch):
    # Made-up words, each alone in its text: given equal surroundings, their probabilities are those of one choice.
    words = [f"w{i}" for i in range(300)]
    rows = [(i, w) for i, w in enumerate(words) for _ in range(1 + i % 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in lm_scoring.score_documents(docs).collect()}
    assert 0.9 < sum(map(math.exp, scores.values())) < 1.000001
    # Joined counts give what counts held by the tasks give.
    monkeypatch.setattr(lm_scoring, "COMMON", 1 / 250)
    joined = {r.doc_id: r.log_likelihood for r in lm_scoring.score_documents(docs).collect()}
    assert len(joined) == 300 and 0.9 < sum(map(math.exp, joined.values())) < 1.000001


def test_targets_are_reshared_up_to_the_limit():
    assert source_mixing.word_targets([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    assert source_mixing.word_targets([10, 1000, 0]) == pytest.approx([30, 980, 0])
    assert source_mixing.word_targets([]) == []


def test_sources_meet_their_targets(spark, data_root):
    sized = _table(spark, data_root, "sf0.1", "documents").select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    mixed = source_mixing.mix_sources(sized)
    assert mixed.count() == sized.count() and {r[0] for r in mixed.select("copies").distinct().collect()} <= {0, 1, 2, 3}
    by_source = mixed.groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("doc.size") * F.col("copies")).alias("taken"))
    assert all(r.taken == pytest.approx(r.target, rel=0.02) for r in by_source.collect())


def test_odd_and_empty_tables(odd_docs, no_docs, odd_rows, labels):
    mixed = source_mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and {tuple(r) for r in mixed.collect()} <= set(odd_rows)
    assert quality_rules.keep_good_documents(odd_docs, labels).columns == odd_docs.columns
    scores = lm_scoring.score_documents(odd_docs).collect()
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) for r in scores) and len(scores) == len(odd_rows)
    assert quality_classifier.select_good(odd_docs, labels).count() == len(odd_rows)
    for empty in (source_mixing.mixed_documents(no_docs), quality_rules.keep_good_documents(no_docs, labels),
                  lm_scoring.score_documents(no_docs), quality_classifier.select_good(no_docs, labels)):
        assert empty.count() == 0
