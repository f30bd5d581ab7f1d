"""From raw documents to a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one adds token ids.  ``run`` stores
every stage's result as Parquet in the shared checkpoint folder and reads it back
for the next one, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import byte_bpe, exact_dedup, jobs, ngram_join, quality_rules, source_mixing
from alphaloom.sources.raw import table_path
from alphaloom.sources.warehouse import Warehouse


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Quality rules with cutoffs certified on the labelled documents."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out or repeated until the sources have their target shares."""
    return source_mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_bpe.load_ranks(spark, jobs.rank_file())
    # Executors still hold memory of the earlier stages, so the tokenizer gets less of it.
    found = byte_bpe.encode(F.col("text"), ranks, remembered_words=200_000)
    return (docs.select("doc_id", "source", "lang", found.alias("found"))
            .select("doc_id", "source", "lang", F.size("found.token_ids").alias("n_tokens"), "found.token_ids", "found.intact"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    store = Warehouse.for_run(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (name, stage) in enumerate(STAGES):
        docs = store.save(stage(spark, docs, data_dir), f"{i + 1}-{name.replace(' ', '-')}")
    return docs
