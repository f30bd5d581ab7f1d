"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is split into words by the tokenizer's pattern and every distinct word of
a batch becomes rows (word, position, token), one per byte at first.  A recursive
query joins neighbouring tokens with the merge table and contracts the leftmost
pair of lowest rank of each word, until no word has a pair left.  Decoding joins
a document's token rows with the vocabulary and concatenates their bytes in order.

Spark splits the documents over tasks and nothing is shuffled.  Words already
encoded by a Python worker are remembered, up to a fixed number.  A null text
encodes as an empty one, to no tokens.  A word that is a token by itself is that
token, even where merging would give another result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the words that are encoded separately.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded at a time, and words remembered between batches: together under 350 MB.
BATCH_CHARS = 6_000_000
REMEMBERED_WORDS = 1_000_000
# From this length on, contracting one pair at a time takes too many steps.
LONG_WORD_BYTES = 100

# A key holds the word's number in its upper and the position in its lower 32 bits, so that one ordered pass
# over all rows finds every neighbour; a hit holds the rank and the position in the same way.
CONTRACT_LEFTMOST = """
WITH RECURSIVE state(key, token, done) AS (
  SELECT word::BIGINT << 32 | pos, token, false FROM bytes_of_words
  UNION ALL
  (WITH paired AS (
     SELECT key, token, lead(token) OVER w AS next_token, lead(key) OVER w AS next_key, lag(key) OVER w AS previous_key
     FROM state WHERE NOT done WINDOW w AS (ORDER BY key)),
   ranked AS (
     SELECT p.*, m.rank::BIGINT << 32 | (p.key & 4294967295) AS hit
     FROM paired p LEFT JOIN merges m
       ON m.left_token = p.token AND m.right_token = p.next_token AND p.next_key >> 32 = p.key >> 32),
   best AS (SELECT key >> 32 AS word, min(hit) AS hit FROM ranked GROUP BY ALL)
   SELECT r.key, CASE WHEN r.hit = b.hit THEN (b.hit >> 32)::INT ELSE r.token END, b.hit IS NULL
   FROM ranked r JOIN best b ON r.key >> 32 = b.word
   WHERE b.hit IS NULL OR r.previous_key IS DISTINCT FROM (b.word << 32 | (b.hit & 4294967295)))
)
SELECT (key >> 32)::INT AS word, token FROM state WHERE done ORDER BY key
"""

# Contracts every occurrence of a word's lowest pair at once, left to right without overlap, where the merged
# token takes part in no pair of lower rank ("calm"): one at a time would come to the same.
CONTRACT_ALL = """
WITH RECURSIVE state(word, pos, token, done) AS (
  SELECT word, pos, token, false FROM bytes_of_words
  UNION ALL
  (WITH paired AS (
     SELECT word, pos, token, lead(token) OVER w AS next_token, row_number() OVER w AS i
     FROM state WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)),
   ranked AS (
     SELECT p.*, m.rank, m.calm
     FROM paired p LEFT JOIN merges m ON m.left_token = p.token AND m.right_token = p.next_token),
   best AS (
     SELECT word, min(rank) AS rank, arg_min(i, rank::BIGINT << 32 | i) AS i, arg_min(calm, rank) AS calm
     FROM ranked GROUP BY word),
   hits AS (SELECT r.word, r.i FROM ranked r JOIN best b ON r.word = b.word AND r.rank = b.rank AND (b.calm OR r.i = b.i)),
   runs AS (SELECT word, i, i - row_number() OVER (PARTITION BY word ORDER BY i) AS run FROM hits),
   merged AS (SELECT word, i FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY i) % 2 = 1)
   SELECT r.word, r.pos, CASE WHEN m.i IS NULL THEN r.token ELSE r.rank END, b.rank IS NULL
   FROM ranked r JOIN best b USING (word) LEFT JOIN merged m ON m.word = r.word AND m.i = r.i
   WHERE NOT EXISTS (FROM merged x WHERE x.word = r.word AND x.i = r.i - 1))
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

# Tokens decoded at a time; a sequence may go on in the next part.
DECODED_TOKENS = 500_000
# The vocabulary spells each byte as the character of that number.
DECODE = "SELECT string_agg(spelling, '' ORDER BY pos) FROM tokens JOIN vocabulary USING (token)"


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a rank file: one line per token, its base64 bytes and its rank (under a megabyte)."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


class Codec:
    """Encodes and decodes within one Python worker."""

    _loaded: dict[str, Codec] = {}

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_tokens = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        # The token ids (int32) of each word.  Words used since the last turnover are in ``recent``, those of the
        # turn before in ``older``.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered_words = REMEMBERED_WORDS
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._add_table("merges", self._merges())
        self._add_table("vocabulary", pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                                                "spelling": [t.decode("latin-1") for t in self.ranks]}))
        # Bytes of each token; the last entry stands for ids that are none.
        self.token_sizes = np.zeros(max(self.ranks.values()) + 2, np.int64)
        self.token_sizes[list(self.ranks.values())] = list(map(len, self.ranks))

    @classmethod
    def of(cls, rank_file: bytes) -> Codec:
        """The worker's codec for a rank file, made once."""
        key = hashlib.sha1(rank_file).hexdigest()
        if key not in cls._loaded:
            cls._loaded[key] = cls(rank_file)
        return cls._loaded[key]

    def _add_table(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows_to_add", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_to_add")
        self.db.unregister("rows_to_add")

    def _merges(self) -> pa.Table:
        """Every pair of tokens that joins to a token, with that token as its rank."""
        pairs = np.array([(left, right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                          if (left := self.ranks.get(token[:i])) is not None
                          and (right := self.ranks.get(token[i:])) is not None], np.int32).reshape(-1, 3)
        lowest = np.full(max(self.ranks.values()) + 1, np.iinfo(np.int32).max, np.int32)
        np.minimum.at(lowest, pairs[:, 0], pairs[:, 2])
        np.minimum.at(lowest, pairs[:, 1], pairs[:, 2])
        left, right, rank = pairs.T.copy()
        return pa.table({"left_token": left, "right_token": right, "rank": rank, "calm": lowest[rank] > rank})

    def _contract(self, words: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in order, and how many each word has."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        self.db.register("bytes_of_words", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            "token": self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]}))
        found = self.db.execute(query).fetchnumpy()
        return np.asarray(found["token"], np.int32), np.bincount(found["word"], minlength=len(words))

    def decode(self, tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each token sequence; the sequences follow one another in ``tokens``.

        Ids that are no token decode to nothing.
        """
        parts = [b""]
        for at in range(0, len(tokens), DECODED_TOKENS):
            part = tokens[at:at + DECODED_TOKENS]
            self.db.register("tokens", pa.table({"pos": np.arange(len(part), dtype=np.int32), "token": part}))
            parts.append((self.db.execute(DECODE).fetchall()[0][0] or "").encode("latin-1"))
        decoded = b"".join(parts)
        nothing = len(self.token_sizes) - 1
        token_ends = np.append(0, np.cumsum(self.token_sizes[np.where((tokens >= 0) & (tokens < nothing), tokens, nothing)]))
        ends = token_ends[np.append(0, np.cumsum(sizes)).astype(np.int64)].tolist()
        return [decoded[i:j] for i, j in zip(ends, ends[1:])]

    def _learn(self, words: set[str]) -> None:
        """Encode new words."""
        whole, short, long = [], [], []
        for word in words:
            data = word.encode("utf-8", "replace")
            (whole if data in self.ranks else short if len(data) < LONG_WORD_BYTES else long).append((word, data))
        for part, query in ((whole, None), (short, CONTRACT_LEFTMOST), (long, CONTRACT_ALL)):
            if not part:
                continue
            if query:
                tokens, sizes = self._contract([data for _, data in part], query)
            else:
                tokens, sizes = np.array([self.ranks[data] for _, data in part], np.int32), np.ones(len(part), np.int64)
            names, packed, ends = [word for word, _ in part], tokens.tobytes(), np.cumsum(4 * sizes).tolist()
            self.recent.update(zip(names, (packed[i:j] for i, j in zip([0, *ends], ends))))

    def _recall(self, words: set[str]) -> None:
        """Have all ``words`` in ``recent``."""
        if len(self.recent) > self.remembered_words // 2:
            self.older, self.recent = self.recent, {}
        missing = {w for w in words if w not in self.recent}
        known = {w for w in missing if w in self.older}
        self.recent.update((w, self.older[w]) for w in known)
        self._learn(missing - known)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, bytes]]:
        """Token ids of each text, and the bytes they decode to."""
        split = regex.compile(WORD_PATTERN).findall
        at = 0
        while at < len(texts):
            batch, chars = [], 0
            while at < len(texts) and (not batch or chars < BATCH_CHARS):
                batch.append(split(texts[at] or ""))
                chars += len(texts[at] or "")
                at += 1
            self._recall(set().union(*batch))
            ids = [np.frombuffer(b"".join(map(self.recent.__getitem__, words)), np.int32) for words in batch]
            yield from zip(ids, self.decode(np.concatenate(ids), np.array(list(map(len, ids)))))


def encode(text: Column, ranks: Broadcast, remembered_words: int = REMEMBERED_WORDS) -> Column:
    """A struct of the token ids of a text (``token_ids``) and whether they decode to just that text (``intact``).

    Fewer ``remembered_words`` cost time and save about 200 bytes each in every Python worker.
    """

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(ranks.value)
        codec.remembered_words = remembered_words
        for texts in batches:
            given = texts.to_pylist()
            ids, decoded = zip(*codec.encode(given)) if given else ((), ())
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids])),
                 pa.array([d == (t or "").encode() for d, t in zip(decoded, given)], pa.bool_())],
                names=["token_ids", "intact"])

    encoded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encoded, "token_ids array<int>, intact boolean")(text)


def decode(token_ids: Column, ranks: Broadcast) -> Column:
    """The text of a column of token ids; bytes that are no UTF-8 are replaced.  Null ids decode to an empty text."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(ranks.value)
        for ids in batches:
            sizes = np.array([len(i) if i else 0 for i in ids.to_pylist()], np.int64)
            texts = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())

    decoded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decoded, "string")(token_ids)


def round_trip_digests(text: Column, ranks: Broadcast) -> Column:
    """Encode and decode a text column, keeping digests of both instead of the long results.

    A struct of the number of tokens, the SHA-256 of the decimal ids joined by one
    space, and the SHA-256 of the decoded bytes.
    """

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(ranks.value)
        names = np.array([str(i) for i in range(max(codec.ranks.values()) + 1)], object)
        for texts in batches:
            rows = [(len(ids), hashlib.sha256(" ".join(names[ids]).encode()).hexdigest(),
                     hashlib.sha256(decoded).hexdigest()) for ids, decoded in codec.encode(texts.to_pylist())]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [[], [], []], (pa.int64(), pa.string(), pa.string()))],
                names=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
