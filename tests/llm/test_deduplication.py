"""Exact copies, near copies and repeated passages, each against a brute-force version."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaloom.llm import exact_dedup, ngram_join, repeat_filter, repeated_text
from alphaloom.llm.suffix_order import suffix_array

from .conftest import invented_words

SPACE = r"[\x20\x09-\x0D]"


def test_suffix_array_sorts_suffixes():
    chance = random.Random(3)
    for _ in range(500):
        text = bytes(chance.randint(1, chance.choice((1, 2, 3, 20))) for _ in range(chance.randint(0, 40))) + b"\0"
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("n", [0, 1_000, 2_000_000])
def test_filters_grow_with_their_keys(spark, n):
    # Every thousandth number comes twice.
    numbers = spark.range(n).unionByName(spark.range(0, n, 1_000))
    key = F.xxhash64("id")
    repeated = repeat_filter.build_repeat_filter(numbers.select(key))
    named = numbers.distinct().where(repeat_filter.may_repeat(key, repeated))
    assert named.where("id % 1000 = 0").count() == -(-n // 1_000)
    assert named.where("id % 1000 <> 0").count() <= n / 100


def test_exact_groups_match_a_dictionary(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    found = exact_dedup.duplicate_groups(odd_docs).collect()
    assert len(found) == len(odd_rows)
    expected = {hashlib.sha256(k.encode()).digest(): (len(v), None if min(v)[1] else min(v)[2]) for k, v in groups.items()}
    assert all((r.group_size, r.keep_id) == expected[bytes(r.text_sha256)] for r in found)
    assert sum(r.kept for r in found) == len(groups)


def test_exact_copies_leave_one_whole_row(odd_docs, odd_rows):
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert len({re.sub(SPACE, "", r.text or "") for r in kept.collect()}) == kept.count()
    assert {tuple(r) for r in kept.collect()} <= set(odd_rows)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_search_finds_the_classes_of_all_pairs():
    chance, sets = random.Random(5), []
    for base in range(12):
        words = invented_words(base, chance.randint(1, 80))
        for _ in range(chance.randint(1, 12)):
            copy = [w if chance.random() > 0.03 else "x" + w for w in words]
            sets.append(np.unique([hash(s) for s in _shingles(" ".join(copy))]))
    classes = list(range(len(sets)))
    for a, b in ngram_join.search_links(sets):
        assert _similar(set(sets[a].tolist()), set(sets[b].tolist()))
        classes = [classes[b] if c == classes[a] else c for c in classes]
    for a in range(len(sets)):
        for b in range(a):
            if _similar(set(sets[a].tolist()), set(sets[b].tolist())):
                assert classes[a] == classes[b]


def test_near_duplicates_of_odd_documents(odd_docs, odd_rows):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in ngram_join.near_duplicate_classes(odd_docs).collect()}
    assert {k[1] for k in found if k[0] == 6} == {0} and found[6, 0] == 6 and found[5, 0] == 5
    sizes = {(doc_id, len(_shingles(text))) for doc_id, text, *_ in odd_rows}
    assert set(found) == sizes
    plain = len(_shingles(odd_rows[0][1]))
    # The near copy, the copy with a blank and the one without an id all belong to document 1.
    assert found[1, plain] == found[2, plain] == found[None, plain] == 1
    assert {v for (doc_id, _), v in found.items() if doc_id == 3} == {1}
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 4, 5, 6, 7, 8, 8, 9]


def _brute_force(rows):
    seen, result = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                covered[start:start + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", bytes(covered)))
        result[doc_id] = (len(data), spans, bytes(c for c, gone in zip(data, covered) if not gone))
    return result


@pytest.mark.parametrize("most_stretches", [repeated_text.MOST_STRETCHES, 5])
def test_repeated_text_is_cut_as_by_comparing_all_windows(spark, most_stretches):
    chance = random.Random(8)
    passages = [" ".join(invented_words(100 + i, 40)) for i in range(4)]
    rows = []
    for doc_id in range(60):
        parts = [" ".join(invented_words(doc_id, chance.randint(0, 30)))] + chance.sample(passages, chance.randint(0, 3))
        if doc_id % 7 == 0:
            parts.append("abc" * 90 + "\0" + "é" * 120)
        text = " ".join(parts)
        at = chance.randint(0, len(text))
        rows.append((doc_id, text[:at] + chance.choice(("", "#")) + text[at:]))
    rows += [(60, None), (61, ""), (62, passages[0][:100]), (63, passages[0][:99])]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), most_stretches=most_stretches)
    assert {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept_text)) for r in found.collect()} == _brute_force(rows)


def test_only_texts_with_a_common_window_can_meet():
    own = [" ".join(invented_words(i, 60)).encode() for i in range(40)]
    phrase = " ".join(invented_words(99, 40)).encode()

    def met(shared):
        sides = [set(repeated_text.stretches(text[:150] + shared + text[150:])[1].tolist()) for text in own]
        return [bool(a & b) for a, b in zip(sides, sides[1:])]

    # A phrase too short for its anchor and the bytes beside it brings nothing together.
    assert not any(met(phrase[:repeated_text.ANCHOR + repeated_text.REACH - 2]))
    assert all(met(phrase[:100]))


def test_large_meetings_are_split_without_losing_windows(monkeypatch):
    text = " ".join(invented_words(1, 40)).encode()
    found = []
    for i in range(30):
        copy = text[:i * 3] + b"#" + text[i * 3:]
        at = copy.find(text[100:116])
        found.append(((False, i, i, at - 60), 60, copy[at - 60:at + 100]))
    whole = {(p[2], at) for p, end in repeated_text.repeated_windows(found) for at in range(p[3], end)}
    monkeypatch.setattr(repeated_text, "MAX_ARRAY", 500)
    parts = {(p[2], at) for p, end in repeated_text.repeated_windows(found) for at in range(p[3], end)}
    assert whole and parts == whole


def test_empty_tables(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert ngram_join.near_duplicate_classes(no_docs).count() == 0
    assert ngram_join.drop_near_duplicates(no_docs).count() == 0
    assert repeated_text.remove_repeated_text(no_docs).count() == 0


def test_shards_with_the_same_members_are_searched_once(spark):
    members = {1: "ab", 2: "ab", 3: "abc", 4: "d", 5: "bc"}
    rows = [(key, ord(name), 10) for key, names in members.items() for name in names]
    shards = ngram_join._distinct_shards(spark.createDataFrame(rows, "key long, set_name long, n_shingles long"))
    assert sorted((r.key, r.blocks) for r in shards.collect()) == [(1, 1), (3, 1), (5, 1)]
