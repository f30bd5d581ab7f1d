"""Tokens, web archives and personal data, and the pipeline over all stages."""

import hashlib
import os
import re

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from alphaloom.llm import byte_bpe, jobs, personal_data, warc_archive
from alphaloom.sources.warehouse import Warehouse


def _encoding(ranks):
    codec = byte_bpe.Codec(ranks.value)
    return tiktoken.Encoding("test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_tokens_match_the_tokenizer_library(spark, data_root, odd_rows):
    ranks = byte_bpe.load_ranks(spark, jobs.rank_file())
    texts = [(r[1],) for r in odd_rows] + [("naïve 日本語 🙂 it's  <|endoftext|>\n\n 12345",), ("=" * 700 + "ha" * 900,)]
    texts += [(r.text,) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(50).collect()]
    encoded = spark.createDataFrame(texts, "text string").select("text", byte_bpe.encode(F.col("text"), ranks).alias("e"))
    library = _encoding(ranks)
    for r in encoded.select("text", "e.*", byte_bpe.decode(F.col("e.token_ids"), ranks).alias("decoded")).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "") and r.intact and r.decoded == (r.text or "")


def test_decoding_reads_the_ids(spark, monkeypatch):
    codec = byte_bpe.Codec(byte_bpe.load_ranks(spark, jobs.rank_file()).value)
    texts = ["the cat", None, "naïve cat", "", "a cat and the cat"]
    monkeypatch.setattr(byte_bpe, "DECODED_TOKENS", 3)
    assert [decoded for _, decoded in codec.encode(texts)] == [(t or "").encode() for t in texts]
    # One wrong id shows in every text that holds it.
    codec.recent[" cat"] = codec.recent["the"]
    assert [decoded.decode() for _, decoded in codec.encode(texts)] == ["thethe", "", "naïvethe", "", "athe and thethe"]


def test_digests_cover_ids_and_decoded_bytes(spark, odd_rows):
    ranks = byte_bpe.load_ranks(spark, jobs.rank_file())
    library = _encoding(ranks)
    texts = spark.createDataFrame([(r[1],) for r in odd_rows], "text string")
    found = texts.select("text", byte_bpe.round_trip_digests(F.col("text"), ranks).alias("d"))
    for r in found.select("text", "d.*").collect():
        ids = library.encode_ordinary(r.text or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256((r.text or "").encode()).hexdigest())
    assert found.where("false").select("d.*").count() == 0


def test_archives_round_trip(spark):
    # Made-up pages: the long payload occurs three times, once without a page id.
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/x y", long), (2, None, long), (3, "http://b/", None), (3, "http://b/", None), (None, "http://c/", long), (4, "u", "short")]
    folder = Warehouse.for_run(spark, "archive-test").root
    index = warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = warc_archive.read_archive(index, folder).collect()
    expected = sorted(str((i, u, "revisit" if t == long and i != 2 else "response", 2 if t == long and i != 2 else None,
                           hashlib.sha1((t or "").encode()).hexdigest())) for i, u, t in rows)
    assert sorted(str(tuple(r[:5])) for r in records) == expected
    assert all(bytes(r.payload).decode() == (long if r.page_id == 2 else "short" if r.page_id == 4 else "")
               for r in records if r.payload is not None)
    picked = warc_archive.read_archive(index.where("page_id = 4"), folder).collect()
    assert [bytes(r.payload) for r in picked] == [b"short"]
    assert warc_archive.read_archive(index.where("page_id = 77"), folder).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made-up personal data, well formed or broken on purpose.
TEXTS = ["a.b@c.de_x@y.z.w@q @a.b x@y", "1.2.3.4.5.6.7.8 300.1.1.1 01.02.03.004", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (555) 010-9999 +12 +1234567890123456", "é🙂 mail me: é.ü@mail.example.com", "", "no digits at all", "9" * 3000, "x" * 3000 + "@"]


def test_plain_spans_match_the_patterns():
    for text in TEXTS:
        expected = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text)]
        assert personal_data.candidates(text) == expected


def test_address_with_thousands_of_leading_zeros():
    assert personal_data.is_valid("ip", "0" * 5_000 + ".1.2.255") and not personal_data.is_valid("ip", "0" * 5_000 + "256.1.2.3")


def test_tagger_finds_numbers_that_run_together(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    tagger = personal_data.train(docs)
    clean = "Version 2.0 of chapter 12 has 340 pages and costs 19.99 in 2024."
    both = "My cards are 4111111111111111 4012888888881881 thanks"  # made-up test numbers
    (plain, added), (none, nothing) = personal_data.find_spans([both, clean], tagger)
    assert not plain and {both[s:e] for _, s, e in added} == {"4111111111111111", "4012888888881881"}
    assert not none and not nothing
    # Made-up addresses and numbers in forms that no pattern has.
    for kind, found in (("phone", "(555) 010-9999"), ("phone", "555-010-9999"), ("card", "4111.1111.1111.1111"),
                        ("email", "jane.doe (at) example (dot) com"), ("email", "bob at example dot org")):
        text = f"Please write or call: {found}, thanks a lot."
        assert personal_data.find_spans([text], tagger) == [([], [(kind, 22, 22 + len(found))])]
    for harmless in ("born on 2024-01-02 10:30:59 there", "order 123456789 of 4111.1111.1111.1112", "look at the dot on the map", "look at the dot in it"):
        assert personal_data.find_spans([harmless], tagger) == [([], [])]


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = Warehouse.for_run(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = store.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens.count() == docs.count() and tokens.where("NOT intact").count() == 0


def test_rank_file_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert jobs.rank_file() == os.path.join("/somewhere", "byte_bpe_50k.tiktoken")
