"""Jobs over the landed text tables: each takes (spark, data_dir) and returns its whole result.

They read ``documents`` and the tables beside it in ``data_dir``, apply one
operator with production parameters and reduce long outputs to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import table_path
from ..sources.warehouse import Warehouse
from . import (byte_bpe, exact_dedup, importance_sampling, lm_scoring, ngram_join, personal_data, quality_classifier,
               quality_rules, repeated_text, source_mixing, token_alignment, vector_join, warc_archive)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays in place of each one whose text is equal but for white space."""
    found = exact_dedup.duplicate_groups(_read(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    found = quality_rules.judge(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of what they decode to."""
    ranks = byte_bpe.load_ranks(spark, rank_file())
    found = byte_bpe.round_trip_digests(F.col("text"), ranks)
    return _read(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = _read(spark, data_dir, "documents")
    sizes = Warehouse.for_run(spark, "word-counts").save(
        docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")), "sizes")
    return source_mixing.mix_sources(sizes).select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("copies")).alias("taken"))


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return ngram_join.near_duplicate_classes(_read(spark, data_dir, "documents"))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    folder = Warehouse.for_run(spark, "web-archive").root
    index = warc_archive.write_archive(_read(spark, data_dir, "pages"), folder)
    return warc_archive.read_archive(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of being good, and whether that keeps it."""
    return quality_classifier.select_good(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts the words of each."""
    return lm_scoring.score_documents(_read(spark, data_dir, "documents"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the plain spans, and all spans."""
    docs = _read(spark, data_dir, "documents")
    tagger = personal_data.train(docs)

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s.kind == kind)

    def listed(spans: Column) -> Column:
        # Spans are listed by kind, in the order of KINDS, then by place.
        by_kind = [F.array_sort(of_kind(spans, kind)) for kind in personal_data.KINDS]
        return F.array_join(F.transform(F.concat(*by_kind), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), tagger).alias("found"))
    return found.select(
        "doc_id",
        *(F.size(of_kind(F.col("found.plain"), kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(F.col("found.plain")), 256).alias("base_sha256"),
        listed(F.concat("found.plain", "found.added")).alias("spans"))


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = repeated_text.remove_repeated_text(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept_text")).alias("n_removed"), "n_spans",
                        F.sha2("kept_text", 256).alias("kept_sha256"))


def importance_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for how much they read like the benchmark texts, with the weight and score of each."""
    drawn = importance_sampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """A byte-level and a sentencepiece tokenizer in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    files = token_alignment.load_tokenizers(spark, *tokenizer_files())
    aligned = token_alignment.align_documents(_read(spark, data_dir, "documents"), files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rated = token_alignment.rate_alignments(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate vectors that every embedding belongs to, and its number of links."""
    return vector_join.similar_vector_classes(_read(spark, data_dir, "embeddings"))
