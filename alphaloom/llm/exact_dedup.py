"""Exact deduplication of documents by a two-pass Bloom filter.

Pass one builds a filter of text hashes that may be repeated.  Pass
two sends only the rows that the filter names through a shuffle; every other
row is known to be unique and passes straight through.

Two texts are equal when they are identical after all ASCII white space is
deleted.  Of equal texts the row with the longest original text stays (in code
points), then the smallest id.  A null text counts as an empty one, so all empty
texts form one group; a null id sorts after every other id.  Repeated rows are
rows like any others: exactly one row of a group stays.  Other columns pass
through unread, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .repeat_filter import build_repeat_filter, may_repeat

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_fingerprint(text: Column) -> Column:
    """SHA-256 (binary) of a text without its ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def _stays_first(text_length: Column, doc_id: Column) -> Column:
    """Sort key of the rows of a group: the smallest one stays."""
    return F.struct((-text_length).alias("length"), doc_id.isNull().alias("no_id"), doc_id.alias("id"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id of the row that stays in its place, and whether that is itself.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256`` (binary).
    """
    store = Warehouse.for_run(docs.sparkSession, "exact-dedup")
    rows = store.save(docs.select(
        F.col(id_col).alias("doc_id"), text_fingerprint(F.col(text_col)).alias("text_sha256"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("text_length"),
        F.monotonically_increasing_id().alias("row_key")), "fingerprints")
    key = F.xxhash64("text_sha256")
    repeated = build_repeat_filter(rows.select(key))
    flagged = rows.withColumn("may_repeat", may_repeat(key, repeated))
    candidates = flagged.where("may_repeat").drop("may_repeat")
    order = F.struct(_stays_first(F.col("text_length"), F.col("doc_id")), F.col("row_key"))
    # Stored, so that the join below reads two plain tables and Spark can split a hot group.
    groups = store.save(candidates.groupBy("text_sha256").agg(
        F.min_by(F.struct("doc_id", "row_key"), order).alias("keep"), F.count(F.lit(1)).alias("group_size")), "groups")
    grouped = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("keep.row_key")).alias("kept"), "text_sha256")
    unique = flagged.where("NOT may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Only possibly repeated rows are shuffled.  They are first reduced within each
    task, so a group that holds a third of all rows reaches its reducer as one row
    per task.
    """
    key = F.xxhash64(text_fingerprint(F.col(text_col)))
    repeated = build_repeat_filter(docs.select(key))
    flagged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                          text_fingerprint(F.col(text_col)).alias("text_sha256"))
    flagged = flagged.withColumn("may_repeat", may_repeat(F.xxhash64("text_sha256"), repeated))
    text, doc_id = F.col("doc").getField(text_col), F.col("doc").getField(id_col)
    order = _stays_first(F.coalesce(F.length(text), F.lit(0)), doc_id)
    kept = (flagged.where("may_repeat").groupBy("text_sha256").agg(F.min_by("doc", order).alias("doc"))
            .select("doc.*"))
    return flagged.where("NOT may_repeat").select("doc.*").unionByName(kept)
