"""Where the tokens of two tokenizers fall on the same text, and which tokens stand for each other.

Every text is encoded by a byte-level BPE tokenizer (A), after a leading space, and
by a sentencepiece one (B), which adds that space itself.  Places where tokens of
both end cut the text into groups of corresponding tokens; within a group, two
tokens are linked when they share bytes.

Most of a text aligns one to one.  Such a stretch lies on a diagonal of the two
lists of token ends: the lists agree at the current shift between their indexes.
It is measured by comparing stretches of doubling length and jumped at once; a
group of another shape is walked token by token, which gives the next shift.

Special tokens are not added, and their strings in a text are ordinary text.  A
text that is null or empty, or whose tokens of either side don't spell it exactly
(as when a tokenizer normalises characters), has no tokens here.  Repeated rows
count each time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ..sources.warehouse import Warehouse
from .batches import keep_batches_small, text_groups
from .byte_bpe import WORD_PATTERN

# Bytes of text encoded at once: under 200 MB with all tokens.
GROUP_BYTES = 1_000_000
# Pairs of tokens whose counts are sent to every executor: under 200 MB.  Beyond, Spark shuffles the join.
MOST_SENT_PAIRS = 2_000_000
# Token ends are compared as bytes, so many for each, and so many ends at first.
WIDTH = 4
FIRST_PROBE = 8


def load_tokenizers(spark: SparkSession, byte_level_file: str, piece_file: str) -> Broadcast:
    """Broadcast both tokenizers' files (a few megabytes)."""
    contents = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    return spark.sparkContext.broadcast(tuple(contents))


class Side(NamedTuple):
    """The tokens of one tokenizer in a text: their ids and where they end, in bytes."""

    ids: np.ndarray
    ends: np.ndarray


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers and the bytes of their tokens, within one Python worker."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        # Ids of merged tokens follow the order of the merges, which makes them the ranks that tiktoken needs.
        # It splits texts in the same way as the library that the file is for, at a quarter of its time.
        content, values = json.loads(byte_level), byte_of_character()
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.a = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = sorted(ranks, key=ranks.get)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t)), np.int32) for t in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[bytes]) -> Iterator[tuple[Side, Side]]:
        """The tokens of both sides for each text; none where they don't spell the text."""
        strings = [t.decode(errors="replace") for t in texts]
        for text, string, b in zip(texts, strings, self.b.encode(strings, num_threads=1)):
            # Byte-level tokens always spell their text, pieces only if nothing was normalised.
            same = text and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text
            ids = [np.array(x if same else [], np.int32) for x in (self.a.encode_ordinary(" " + string) if same else [], b)]
            yield tuple(Side(x, np.cumsum(lengths[x], dtype=np.int32)) for x, lengths in zip(ids, (self.a_lengths, self.b_lengths)))


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The worker's tokenizers, made once for all its tasks."""
    return TokenizerPair(byte_level, pieces)


def _agreement(a: bytes, b: bytes, i: int, j: int) -> int:
    """How many bytes from ``i`` and ``j`` on agree, in whole numbers of ``WIDTH`` bytes."""
    start, step = i, FIRST_PROBE * WIDTH
    while i < len(a) and a[i:i + step] == b[j:j + step]:
        i, j, step = i + step, j + step, 2 * step
    while step > WIDTH and i < len(a):
        step //= 2
        if a[i:i + step] == b[j:j + step]:
            i, j = i + step, j + step
    return min(i, len(a)) - start


def align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Align two arrays of token ends over the same bytes.

    Returns rows ``i, k, j, m``, in turns: tokens ``i`` to ``k`` of A and ``j`` to ``m`` of B (exclusive) first
    correspond one to one, in a stretch that may be empty, then form a single group of another shape.
    """
    bytes_a, bytes_b = a.tobytes(), b.tobytes()
    a, b = a.tolist(), b.tolist()
    i = j = 0
    found = []
    while i < len(a):
        run = _agreement(bytes_a, bytes_b, i * WIDTH, j * WIDTH) // WIDTH
        k, m = i + run, j + run
        found.append((i, k, j, m))
        i, j = k, m
        if i < len(a):
            while a[k] != b[m]:
                if a[k] < b[m]:
                    k += 1
                else:
                    m += 1
            found.append((i, k + 1, j, m + 1))
            i, j = k + 1, m + 1
    return np.array(found, np.int64).reshape(-1, 4)


class Alignment(NamedTuple):
    n_groups: int
    groups: bytes
    linked_a: np.ndarray
    linked_b: np.ndarray


def _link_group(a: Side, b: Side, groups: np.ndarray) -> tuple[list[int], list[int]]:
    """Tokens that share bytes within each group, by their place in the text."""
    ends_a, ends_b = a.ends.tolist(), b.ends.tolist()
    linked_a, linked_b = [], []
    for i, k, j, m in groups.tolist():
        linked_a.append(i)
        linked_b.append(j)
        while i < k - 1 or j < m - 1:
            # The token that ends first makes way for the next one of its side, which meets the same other token.
            if ends_a[i] < ends_b[j]:
                i += 1
            else:
                j += 1
            linked_a.append(i)
            linked_b.append(j)
    return linked_a, linked_b


@lru_cache(maxsize=None)
def _decimals(n: int) -> np.ndarray:
    """The decimal digits of all ids below ``n`` (ten million at most), as eight characters each with zero bytes at the end."""
    return np.arange(n).astype("S8").view("<u8")


def _spell(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
    """Eight characters per token: its id, then ``end`` after the last one of a group and a comma after others."""
    ends = np.where(last, np.uint64(ord(end)), np.uint64(ord(",")))
    return _decimals(1 << int(ids.max(initial=0)).bit_length())[ids] | ends << np.uint64(56)


def align_tokens(a: Side, b: Side) -> Alignment:
    """The groups of a text, spelled ``a1,a2|b1;a3|b2,b3`` with the ids of each, and the ids that are linked."""
    stretches = align(a.ends, b.ends)
    other = stretches[1::2]
    sides, starts = [], []
    for side, (low, high) in ((a, (0, 1)), (b, (2, 3))):
        in_other = np.repeat(np.arange(len(stretches)) % 2 == 1, stretches[:, high] - stretches[:, low])
        first = ~in_other
        first[other[:, low]] = True
        sides.append(in_other)
        starts.append(np.flatnonzero(first))
    n_groups = len(starts[0])
    # In the spelling, a token follows all earlier tokens of its side and those of the other side's groups before it.
    text = np.zeros(len(a.ids) + len(b.ids), "<u8")
    sizes = [np.diff(s, append=len(side.ids)) for s, side in zip(starts, (a, b))]
    for side, own, before, end in ((a, 0, starts[1], "|"), (b, 1, starts[0] + sizes[0], ";")):
        last = np.zeros(len(side.ids), bool)
        last[starts[own] + sizes[own] - 1] = True
        text[np.arange(len(side.ids)) + np.repeat(before, sizes[own])] = _spell(side.ids, last, end)
    linked_a, linked_b = _link_group(a, b, other)
    return Alignment(n_groups, text.tobytes().translate(None, b"\0")[:-1],
                     np.concatenate([a.ids[~sides[0]], a.ids[linked_a]]), np.concatenate([b.ids[~sides[1]], b.ids[linked_b]]))


def _align_texts(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    pair = tokenizer_pair(*files.value)
    for batch in batches:
        sizes, spelled, links, times = [], [], [], []
        for texts in text_groups(batch.column("text"), GROUP_BYTES):
            for a, b in pair.encode(texts):
                found = align_tokens(a, b)
                linked = found.linked_a.astype(np.int64) << 32 | found.linked_b
                different, counts = np.unique(linked, return_counts=True)
                sizes.append((len(a.ids), len(b.ids), found.n_groups, len(linked)))
                spelled.append(found.groups)
                links.append(different)
                times.append(counts.astype(np.int32))
        offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
        columns = [pa.array([s[i] for s in sizes], pa.int64()) for i in range(4)]
        lists = [pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, t), *x]))
                 for x, t in ((links, np.int64), (times, np.int32))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(spelled, pa.binary()).cast(pa.string()), *lists],
                                         names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])


def align_documents(docs: DataFrame, files: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links, times`` of every row.

    ``links`` holds each different pair of linked ids once, A's in the upper 32 bits, and ``times`` how often it occurs.
    """
    keep_batches_small(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _align_texts(batches, files),
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>")


def _each_link(aligned: DataFrame, *columns: str) -> DataFrame:
    return aligned.select(*columns, F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often each pair of ids is linked in all documents, and whether no other pair with its B id beats it."""
    counts = _each_link(aligned).groupBy("link").agg(F.sum("times").alias("n"))
    b_id = F.col("link").bitwiseAND(F.lit(2**32 - 1)).alias("b_id")
    counts = counts.select("link", "n", b_id)
    most = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    return counts.join(most, "b_id").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_alignments(aligned: DataFrame) -> DataFrame:
    """Adds to every aligned document ``n_best``, its links that are the commonest for their B id, and ``count_sum``,
    how often its links occur in all documents together.  ``links`` and ``times`` are dropped."""
    store = Warehouse.for_run(aligned.sparkSession, "token-alignment")
    aligned = store.save(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = store.save(link_counts(aligned), "counts")
    if counts.count() <= MOST_SENT_PAIRS:
        counts = F.broadcast(counts)
    rated = _each_link(aligned, "row").join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("links", "times").join(rated, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
