"""Removing text that repeats, anywhere in the corpus, over ``LENGTH`` bytes or more.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document of smaller id, or further ahead in the same one.  The rule
reads the input as it is, not what is left of it.

Every window of ``LENGTH`` bytes is named by the smallest hash of the short strings
inside it, its anchor.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so texts fall into stretches of windows with a common anchor.  A
window reaches at least ``REACH`` bytes further than its anchor on one side.  A Bloom
filter picks the anchors that may occur twice together with those bytes; only windows
around them are shuffled, equal stretches reduced to the first within each task.  The
stretches that meet at their anchors are then ordered in suffix arrays, where equal
windows have one rank, and all but the first of each are removed.  An anchor inside a
very common phrase can bring a stretch from every document.  Beyond ``MOST_STRETCHES``, its
windows become rows named by a digest, and Spark finds the first of each as a minimum.

A null text is an empty one.  Rows that share both id and text are one document; a
null id comes after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .ngram_join import BYTE_VALUES, base_powers, mix_bits
from .repeat_filter import build_repeat_filter, is_named, may_repeat, unpack
from .suffix_order import prefix_ranks

LENGTH = 100
ANCHOR = 16
WINDOWS = LENGTH - ANCHOR + 1  # strings of ANCHOR bytes in a window
REACH = (LENGTH - ANCHOR) // 2
# Longer texts are searched in slices, whose windows follow one another.
SLICE = 1 << 22
# Bytes ordered in one suffix array, which takes some fifty times as much memory.  Stretches of many anchors share an
# array; those of one anchor that are longer together are split by the distance of their windows from it.
MAX_ARRAY = 1 << 20

# Different stretches at one anchor that a task holds at once: a few megabytes.
MOST_STRETCHES = 20_000

# What a task knows of a document's place in the order, and where in it a stretch starts.
Place = tuple[bool, int, int, int]


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of a text, each parted by the side of the anchor on which its windows reach further.

    Of each part: its anchor, the hash of the anchor with ``REACH`` bytes on that side, the first window, the number of
    windows and the place of the anchor.
    """
    found = []
    for base in range(0, len(text) - LENGTH + 1, SLICE):
        part = np.frombuffer(text, np.uint8, min(len(text) - base, SLICE + LENGTH - 1), base)
        powers, inverse = base_powers(1 << max(16, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[:len(part)], out=sums[1:])
        hashes = mix_bits((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(part) - ANCHOR + 1])
        # The place in the lower bits: the smallest value then says where it is, and the first of equals wins.
        low_bits = np.uint64((1 << 24) - 1)
        least, width = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < WINDOWS:
            step = min(width, WINDOWS - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = (least & low_bits).astype(np.int64)
        before = np.arange(len(at)) < at - REACH
        first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | np.diff(before, prepend=False))
        count, at, before = np.diff(first, append=len(at)), at[first], before[first]
        begin = at - REACH * before
        sides = mix_bits((sums[begin + ANCHOR + REACH] - sums[begin]) * inverse[begin])
        sides[before] = ~sides[before]  # one string before an anchor and after another does not repeat
        found.append((hashes[at].view(np.int64), sides.view(np.int64), first + base, count, at + base))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty(0, np.int64), *(stretches(text.as_py() or b"")[1] for text in batch.column("text"))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["side"])


SCHEMA = "anchor long, no_id boolean, doc_id long, row_name long, start long, stop long, lead int, stretch binary"
TYPES = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(TYPES)],
                                      names=[f.split()[0] for f in SCHEMA.split(", ")])


def _removed(place: Place, stop: int) -> tuple:
    return None, None, None, place[2], place[3], stop, None, None


def _meeting(batches: Iterator[pa.RecordBatch], repeated: Broadcast) -> Iterator[pa.RecordBatch]:
    """Stretches whose windows may occur twice, the first of equal ones; what the others cover is removed."""
    named = unpack(repeated)
    firsts: dict[bytes, tuple[Place, int, int]] = {}
    for batch in batches:
        removed = []
        for doc_id, row_name, text in zip(batch.column("doc_id").to_pylist(), batch.column("row_name").to_pylist(),
                                          (t.as_py() or b"" for t in batch.column("text"))):
            anchors, sides, starts, counts, at = stretches(text)
            keep = is_named(sides, named)
            anchors, starts, counts, at = (x[keep] for x in (anchors, starts, counts, at))
            # Both parts of a stretch go as one.
            whole = np.flatnonzero(np.diff(at, prepend=-1))
            counts = np.add.reduceat(counts, whole) if len(whole) else counts
            for anchor, start, count, place_of_anchor in zip(
                    anchors[whole].tolist(), starts[whole].tolist(), counts.tolist(), at[whole].tolist()):
                stretch = text[start:start + count + LENGTH - 1]
                place = (doc_id is None, doc_id or 0, row_name, start)
                first = firsts.setdefault(stretch, (place, anchor, place_of_anchor - start))
                if first[0] > place:
                    firsts[stretch] = (place, anchor, place_of_anchor - start)
                    place = first[0]
                elif first[0] == place:
                    continue
                stop = place[3] + len(stretch)
                last = removed[-1] if removed else None
                if last and last[3] == place[2] and last[4] <= place[3] <= last[5]:
                    removed[-1] = (*last[:5], max(stop, last[5]), None, None)
                else:
                    removed.append(_removed(place, stop))
        yield _batch(removed)
    rows = []
    for stretch, (place, anchor, lead) in firsts.items():
        rows.append((anchor, *place, None, lead, stretch))
        if len(rows) == 20_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def repeated_windows(found: list[tuple[Place, int, bytes]]) -> Iterator[tuple[Place, int]]:
    """Ranges of text covered by windows that occur earlier, in stretches (place, lead, text) around their anchors."""
    firsts: dict[tuple[int, bytes], Place] = {}
    for place, lead, stretch in found:
        yield from _later_copy(firsts, place, lead, stretch)
    if len(firsts) < 2:
        return
    if sum(len(stretch) for _, stretch in firsts) > MAX_ARRAY:
        # Equal windows are equally far from their anchor, so that far and near ones can be told apart first.
        most, least = max(lead for lead, _ in firsts), min(lead - len(stretch) + LENGTH for lead, stretch in firsts)
        if most == least:
            return  # single windows, and all different
        middle = (least + most) // 2
        parts = [(place, lead, stretch) for (lead, stretch), place in firsts.items()]
        yield from repeated_windows([(place, lead, stretch[:lead - middle - 1 + LENGTH])
                                     for place, lead, stretch in parts if lead > middle])
        yield from repeated_windows(
            [((*place[:3], place[3] + max(0, lead - middle)), min(lead, middle), stretch[max(0, lead - middle):])
             for place, lead, stretch in parts if lead - len(stretch) + LENGTH <= middle])
        return

    # In the order of their places, so that the first of equal windows is the one to stay.
    parts = sorted((place, stretch) for (_, stretch), place in firsts.items())
    sizes = np.array([len(stretch) for _, stretch in parts])
    begins = np.cumsum(sizes) - sizes
    ranks = prefix_ranks(np.frombuffer(b"".join(stretch for _, stretch in parts), np.uint8), LENGTH)
    windows = np.flatnonzero(np.arange(len(ranks)) <= np.repeat(begins + sizes - LENGTH, sizes))
    first = np.full(len(ranks) + 1, len(ranks))
    np.minimum.at(first, ranks[windows], windows)
    later = windows[first[ranks[windows]] < windows]
    # Windows that follow one another cover one range.
    begins_run = np.diff(later, prepend=-2) != 1
    ends_run = np.diff(later, append=len(ranks) + 1) != 1
    for start, last in zip(later[begins_run].tolist(), later[ends_run].tolist()):
        i = int(np.searchsorted(begins, start, "right")) - 1
        place, begin = parts[i][0], int(begins[i])
        yield (*place[:3], place[3] + start - begin), place[3] + last - begin + LENGTH


def _later_copy(firsts: dict[tuple[int, bytes], Place], place: Place, lead: int, stretch: bytes) -> Iterator[tuple[Place, int]]:
    """Note a stretch in ``firsts``; of two equal ones the later is covered as a whole."""
    first = firsts.setdefault((lead, stretch), place)
    if first != place:
        firsts[lead, stretch] = min(first, place)
        later = max(first, place)
        yield later, later[3] + len(stretch)


def _merged(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Ranges (row, start, stop) without overlaps or gaps of nothing."""
    merged: list[tuple[int, int, int]] = []
    for row, start, stop in sorted(ranges):
        if merged and merged[-1][0] == row and start <= merged[-1][2]:
            merged[-1] = (row, merged[-1][1], max(stop, merged[-1][2]))
        else:
            merged.append((row, start, stop))
    return merged


def _windows(place: Place, stretch: bytes) -> Iterator[tuple]:
    """Each window of a stretch as an open question: it goes if another one of its name comes earlier."""
    no_id, doc_id, row_name, start = place
    for i in range(len(stretch) - LENGTH + 1):
        name = hashlib.blake2b(stretch[i:i + LENGTH], digest_size=16).digest()
        yield row_name, start + i, start + i + LENGTH, no_id, doc_id, name


SETTLED = "row_name long, start long, stop long, no_id boolean, doc_id long, window binary"


def _settled(batches: Iterator[pa.RecordBatch], most_stretches: int) -> Iterator[pa.RecordBatch]:
    """Ranges to remove, from rows in the order of their anchors, and the windows of anchors with too many stretches."""

    def output(ranges: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] if i < len(r) else None for r in ranges], t) for i, t in enumerate(types)],
            names=[f.split()[0] for f in SETTLED.split(", ")])

    def settle() -> list[tuple]:
        return _merged([(p[2], p[3], end) for p, end in repeated_windows(waiting)])

    anchor, firsts, too_many = None, {}, False  # the different stretches at the current anchor
    waiting, size = [], 0  # those of anchors before
    for batch in batches:
        ranges = []
        columns = [batch.column(i).to_pylist() for i in range(7)]
        for own, no_id, doc_id, row_name, start, stop, lead, stretch in zip(*columns, batch.column("stretch")):
            if own is None:
                ranges.append((row_name, start, stop))
                continue
            if own != anchor:
                if len(firsts) > 1:
                    waiting += [(place, lead, text) for (lead, text), place in firsts.items()]
                    size += sum(len(text) for _, text in firsts)
                if size > MAX_ARRAY // 2:
                    ranges += settle()
                    waiting, size = [], 0
                anchor, firsts, too_many = own, {}, False
            place = no_id, doc_id, row_name, start
            ranges += [(p[2], p[3], end) for p, end in _later_copy(firsts, place, lead, stretch.as_py())]
            if too_many or len(firsts) > most_stretches:
                too_many = True
                for (_, text), first in firsts.items():
                    ranges += _windows(first, text)
                    if len(ranges) > 50_000:
                        yield output(ranges)
                        ranges = []
                firsts = {}
        yield output(ranges)
    waiting += [(place, lead, text) for (lead, text), place in firsts.items()]
    yield output(settle())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            text, kept, at = text.as_py(), [], 0
            spans = _merged([(0, r["start"], r["stop"]) for r in ranges.as_py() or []])
            for _, start, stop in spans:
                kept.append(text[at:start])
                at = stop
            rows.append((len(text), len(spans), b"".join([*kept, text[at:]])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary())))],
            names=["doc_id", "n_bytes", "n_spans", "kept_text"])


def _later_windows(windows: DataFrame) -> DataFrame:
    """All but the first of the windows of each name."""
    place = F.struct("no_id", "doc_id", "row_name", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"))
    return windows.join(firsts, "window").where(place != F.col("first")).select("row_name", "start", "stop")


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept_text`` (BINARY, as cuts may part characters) of every row."""
    store = Warehouse.for_run(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("row_name", F.xxhash64("doc_id", "text"))
    # A window's smallest hash changes about twice in as many bytes as it has hashes; about half of the stretches have two parts.
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    repeated = build_repeat_filter(texts.select("text").mapInArrow(_sides, "side long"), n_keys=3 * n_bytes // WINDOWS)
    met = texts.mapInArrow(lambda batches: _meeting(batches, repeated), SCHEMA)
    # Rows that are settled already have no anchor; they are dealt by document.
    dealt = F.coalesce("anchor", "row_name")
    settled = store.save(met.repartition(dealt).sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _settled(batches, most_stretches), SETTLED), "settled")
    ranges = settled.where("window IS NULL").select("row_name", "start", "stop").unionByName(
        _later_windows(settled.where("window IS NOT NULL")))
    ranges = store.save(ranges.groupBy("row_name").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")), "ranges")

    changed = build_repeat_filter(ranges.select("row_name"), times=1)
    flagged = texts.withColumn("changed", may_repeat(F.col("row_name"), changed))
    cut = (flagged.where("changed").join(ranges, "row_name", "left").select("doc_id", "text", "ranges")
           .mapInArrow(_cut, "doc_id long, n_bytes long, n_spans long, kept_text binary"))
    return cut.unionByName(flagged.where("NOT changed").select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept_text")))
