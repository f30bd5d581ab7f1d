"""Draws by importance, tokens aligned across tokenizers and similar vectors, each against a brute-force version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from alphaloom.llm import importance_sampling, jobs, token_alignment, vector_join

from .conftest import invented_words


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def _draw(rows, target):
    found = [(doc_id, *_runs(text)) for doc_id, text in rows]
    corpus, wanted = Counter(b for f in found for b in f[2]), Counter(b for t in target for b in _runs(t)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((n + 1) * t_all))) for b, n in corpus.items()}
    result = {}
    for doc_id, n_words, buckets in found:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        result[doc_id] = (n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((d for d in result if result[d][0] >= 20), key=lambda d: (-result[d][3], d))
    ranks = {d: i + 1 for i, d in enumerate(order[:5 * len(order) // 100])}
    return {d: (*r, ranks.get(d)) for d, r in result.items()}


def test_draw_matches_brute_force(spark):
    # Made-up texts: odd separators, upper case, characters beyond ASCII, null and empty ones, one very long word.
    texts = [("Été" if i % 9 == 0 else "-").join(invented_words(i, i % 60)) for i in range(300)]
    texts += [None, "", "...", "\0a\0B c", "z" * 70_000 + " y", "日本 語 " * 30, " ".join(invented_words(9, 50_000))]
    rows = list(enumerate(texts))
    target = [" ".join(invented_words(i, 40)).upper() for i in range(5)] + [None]
    found = importance_sampling.resample(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()} \
        == _draw(rows, target)


def test_draw_from_odd_and_empty_tables(odd_docs, no_docs, odd_rows):
    ranked = importance_sampling.resample(odd_docs, no_docs, percent=100).collect()
    assert len(ranked) == len(odd_rows)
    assert sorted(r["rank"] for r in ranked if r["rank"]) == list(range(1, 1 + sum(_runs(r[1])[0] >= 20 for r in odd_rows)))
    assert importance_sampling.resample(no_docs, odd_docs).count() == 0


def _overlaps(a_ends, b_ends):
    """Linked tokens and group starts by comparing every pair of tokens."""
    spans_a, spans_b = (list(zip([0, *ends], ends)) for ends in (a_ends, b_ends))
    links = [(i, j) for i, a in enumerate(spans_a) for j, b in enumerate(spans_b) if max(a[0], b[0]) < min(a[1], b[1])]
    cuts = sorted({0, *a_ends} & {0, *b_ends})[:-1]
    return links, [([s for s, _ in spans_a].index(c), [s for s, _ in spans_b].index(c)) for c in cuts]


def test_alignment_matches_all_pairs_of_tokens():
    chance = random.Random(4)
    for _ in range(400):
        length = chance.randint(1, 60)
        ends = [sorted({length, *(x for x in range(1, length) if chance.random() < share)})
                for share in (chance.random(), chance.random())]
        if chance.random() < 0.5:
            ends[1] = sorted({*ends[0]} ^ {x for x in ends[0][:-1] if chance.random() < 0.1})
        found = token_alignment.align_tokens(*(token_alignment.Side(np.arange(len(e)), np.array(e, np.int32)) for e in ends))
        links, groups = _overlaps(*ends)
        assert sorted(zip(found.linked_a, found.linked_b)) == sorted(links) and found.n_groups == len(groups)
        assert [tuple(int(side.split(",")[0]) for side in g.split("|")) for g in found.groups.decode().split(";")] == groups


@pytest.mark.parametrize("most_sent", [token_alignment.MOST_SENT_PAIRS, 0])
def test_alignments_of_odd_documents(spark, odd_docs, odd_rows, monkeypatch, most_sent):
    monkeypatch.setattr(token_alignment, "MOST_SENT_PAIRS", most_sent)
    files = token_alignment.load_tokenizers(spark, *jobs.tokenizer_files())
    pair = token_alignment.TokenizerPair(*files.value)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_files()[0])
    tokenizer.encode_special_tokens = True
    # Made-up texts: special tokens' strings, characters that the tokenizers split into bytes or normalise.
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 2_000]
    texts += ["<|endoftext|></s> it's", "na\u00efve \u65e5\u672c \U0001f642\U0001f9ff", "a \u2581 b", "\ufb01ne \u2126", "two  blanks ", "\0\r\n\tx"]
    expected, counts = [], Counter()
    for doc_id, text in enumerate(texts):
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pair.b.encode(text or "")
        wanted = (" " + (text or "")).encode()
        if not text or any(b"".join(names[t] for t in ids) != wanted for names, ids in ((pair.a_bytes, a), (pair.b_bytes, b))):
            expected.append((doc_id, 0, 0, "", []))
            continue
        ends = [[sum(len(names[t]) for t in ids[:n + 1]) for n in range(len(ids))] for names, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        links, groups = _overlaps(*ends)
        spelled = ";".join(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m]))
                           for (i, j), (k, m) in zip(groups, [*groups[1:], (len(a), len(b))]))
        links = [(a[i], b[j]) for i, j in links]
        counts.update(links)
        expected.append((doc_id, len(a), len(b), spelled, links))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = token_alignment.rate_alignments(token_alignment.align_documents(docs, files))
    assert sorted(tuple(r) for r in found.select("doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum").collect()) == [
        (*e[:4], len(e[4]), sum(counts[x] == most[x[1]] for x in e[4]), sum(counts[x] for x in e[4])) for e in expected]
    assert sum(e[1] > 0 for e in expected) >= 8


def test_alignment_keeps_odd_rows_and_empty_tables(spark, odd_docs, no_docs, odd_rows):
    files = token_alignment.load_tokenizers(spark, *jobs.tokenizer_files())
    assert token_alignment.rate_alignments(token_alignment.align_documents(odd_docs, files)).count() == len(odd_rows)
    assert token_alignment.rate_alignments(token_alignment.align_documents(no_docs, files)).count() == 0


def _vector_classes(rows):
    """Links and classes by comparing all pairs of rows."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, classes = [0] * len(rows), list(range(len(rows)))
    for n, i in enumerate(usable):
        for j in usable[:n]:
            a, b = (np.array(rows[k][1], np.float64) for k in (i, j))
            if len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.95:
                links[i] += 1
                links[j] += 1
                classes = [classes[j] if c == classes[i] else c for c in classes]
    least = {c: min(r[0] for r, d in zip(rows, classes) if d == c) for c in set(classes)}
    return sorted((r[0], n, least[c], r[0] == least[c]) for r, n, c in zip(rows, links, classes))


def _invented_vectors():
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(40, 12))
    vectors = [(centres[i % 40] + chance.normal(size=12) * chance.choice([0.05, 0.2, 1.0])).astype(np.float32).tolist() for i in range(400)]
    vectors += vectors[:30] + [[x * 3 for x in v] for v in vectors[:5]]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11,
                [1.0, 2.0], [1.0, 2.1], [1e-30] * 12, [1e30] * 12]
    return [(1000 - i, v) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("interval, block", [(vector_join.INTERVAL, vector_join.BLOCK), (60, 8)])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, interval, block):
    monkeypatch.setattr(vector_join, "INTERVAL", interval)
    monkeypatch.setattr(vector_join, "BLOCK", block)
    rows = _invented_vectors()
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, node int")
    found = vector_join.similar_vector_classes(table)
    assert sorted(tuple(r) for r in found.select("vec_id", "n_links", "component_id", "kept").collect()) == _vector_classes(rows)


def test_blocks_far_apart_are_skipped(monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 50)
    chance = np.random.default_rng(1)
    rows = [np.eye(20)[i // 50 % 4] + chance.normal(size=20) * 0.02 for i in range(400)]
    basis = vector_join.principal_dimensions(np.array(rows))
    rows.sort(key=lambda v: tuple(np.floor(vector_join._lead([v / np.linalg.norm(v)], basis)[0] / vector_join.EPSILON)))
    sequence = vector_join.Sequence(list(range(400)), [1] * 400, rows, basis)
    blocks = list(vector_join._close_blocks(sequence, sequence, 0, 400, 0, 400))
    assert 8 <= len(blocks) < 20  # of 36 pairs of blocks
    vector_join.join_sequences(sequence, sequence)
    assert (sequence.links == 99).all() and len(set(sequence.classes.tolist())) == 4


def test_vectors_of_an_empty_table(spark):
    assert vector_join.similar_vector_classes(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
