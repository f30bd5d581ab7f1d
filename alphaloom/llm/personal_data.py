"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain cases.  A character-level tagger, a bidirectional
LSTM under a CRF, adds what the patterns miss: numbers that run into one another,
phone numbers without a plus sign, cards and IP addresses with other separators and
spelled-out e-mail addresses.  It is trained in numpy on the spans that the patterns
label in a bounded sample of documents, also set side by side, and on invented ones
in the forms that the patterns miss.  It reads only the surroundings of digits, @
signs and their spelled-out forms, as each kind has one of them.  Windows overlap,
every character takes its tag from the window it is most central in, and spans are
then read off the whole text.  An added span must satisfy the digit rules of its
kind, touch no other, and be as certain as held-out spans showed to be needed.

Whole texts are read.  A null text has no spans.  Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import keep_batches_small

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Looking behind and possessive repeats keep long runs of digits from being scanned again from each digit.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# What every address or number has one of: a digit, an @ sign, or a spelled-out sign.
SPELLED = r"[(\[{] ?(?:at|dot|AT|DOT) ?[)\]}]| (?:dot|DOT) "
TELLING = re.compile(rf"[0-9@]|{SPELLED}")
DOUBTFUL = re.compile(rf"[0-9](?:[^A-Za-z0-9\n]{{0,3}}[0-9]){{7,}}|{SPELLED}")
AT_SIGN = re.compile(r"@| ?[(\[{] ?at ?[)\]}] ?| at ", re.IGNORECASE)
TOP_LEVEL = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "de", "fr", "es", "it", "nl", "ch", "at", "us", "ca"}
DOT = re.compile(r"\.| ?[(\[{] ?dot ?[)\]}] ?| dot ", re.IGNORECASE)

# Characters that the tagger tells apart; letters, digits, other white space and all others are classes too.
MARKS = "@.-+()% _/,:[]{}atdo"
N_CLASSES = len(MARKS) + 5
PAD = N_CLASSES - 1
TAGS = 1 + 2 * len(KINDS)  # outside, then beginning and inside of each kind
WINDOW, STRIDE, MARGIN = 64, 32, 16
HIDDEN = 24
# Bounds of the training sample, and its length.
MAX_DOCUMENTS, STEPS, BATCH, RATE = 5_000, 400, 128, 0.02
INVENTED, HELD_OUT = 6_000, 1_500
PRECISION = 0.99  # of added spans, on held-out texts


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """Whether text of a kind's form satisfies its rules on digits."""
    if kind == "email":
        return True
    if kind == "ip":
        # Leading zeros go first, as Python converts no number of thousands of digits.
        parts = [p.lstrip("0") or "0" for p in found.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = re.sub(r"[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def satisfies_rules(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a span of any form satisfies the rules of its kind and is no part of a longer word or number."""
    found = text[start:end]
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum() or not found[-1].isalnum():
        return False
    if kind == "email":
        parts = AT_SIGN.split(found)
        domain = DOT.split(parts[-1])
        # Plain words can spell the signs by accident, as in "look at the dot in it".
        plain = re.search(" at ", found, re.IGNORECASE) and domain[-1].lower() not in TOP_LEVEL
        return len(parts) == 2 and bool(parts[0]) and len(domain) > 1 and all(domain) and not plain
    numbers = re.findall(r"[0-9]+", found)
    if re.search(r"[^\W\d_]", found):
        return False
    return len(numbers) == 4 and is_valid(kind, ".".join(numbers)) if kind == "ip" else is_valid(kind, found)


def _emails(text: str) -> Iterator[Span]:
    """Addresses from the left, each grown from its @ sign."""
    last, at = 0, text.find("@")
    while at >= 0:
        # No local part is looked for beyond the run of its characters that ends at the sign.
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            last = domain.end()
        at = text.find("@", max(last, at + 1))


def candidates(text: str) -> list[Span]:
    """Everything of the form of a kind, in the order of ``KINDS`` and then of place."""
    if not TELLING.search(text):
        return []
    return [*_emails(text), *((kind, *m.span()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text))]


def plain_spans(text: str) -> list[Span]:
    return [s for s in candidates(text) if is_valid(s[0], text[s[1]:s[2]])]


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = np.full(129, len(MARKS) + 3)
    for i in range(128):
        c = chr(i).lower()
        table[i] = (MARKS.index(c) if c in MARKS else len(MARKS) if c.isdigit() else len(MARKS) + 1 if c.isalpha()
                    else len(MARKS) + 2 if c.isspace() else len(MARKS) + 3)
    table[128] = len(MARKS) + 1  # letters of other scripts, for the most part
    return table[np.minimum(codes, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """A bidirectional LSTM over character classes with a CRF over its tags."""

    params: dict[str, np.ndarray]
    least_certainty: float = 1.0

    @classmethod
    def new(cls) -> Tagger:
        start = np.random.default_rng(3)
        shapes = {"out": (2 * HIDDEN, TAGS), "bias": (TAGS,), "moves": (TAGS, TAGS)}
        for side in ("ahead", "back"):
            shapes |= {f"{side}_in": (N_CLASSES, 4 * HIDDEN), f"{side}_state": (HIDDEN, 4 * HIDDEN)}
        return cls({k: start.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()})

    def _run(self, side: str, chars: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what going back through it needs."""
        state = cell = np.zeros((len(chars), HIDDEN), np.float32)
        states, kept = np.empty((*chars.shape, HIDDEN), np.float32), []
        for t in range(chars.shape[1]) if side == "ahead" else reversed(range(chars.shape[1])):
            gates = self.params[f"{side}_in"][chars[:, t]] + state @ self.params[f"{side}_state"]
            keep, add, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, keep * cell + add * new
            kept.append((t, state, before, cell, keep, add, show, new))
            state = states[:, t] = show * np.tanh(cell)
        return states, kept

    def emissions(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, back = self._run("ahead", chars), self._run("back", chars)
        states = np.concatenate([ahead[0], back[0]], axis=2)
        return states @ self.params["out"] + self.params["bias"], states, [ahead[1], back[1]]

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-sums over all ways to each tag, from each tag, and in total."""
        moves, length = self.params["moves"], scores.shape[1]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in reversed(range(length - 1)):
            back[:, t] = _log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        return ahead, back, _log_sum(ahead[:, -1], 1)[:, None, None]

    def certainty(self, text: str, span: Span) -> float:
        """The least probability of a tag in a span, read with the span in the middle."""
        kind, start, end = span
        first = max(0, min(start, (start + end - WINDOW) // 2))
        part = _classes(text[first:max(end, first + WINDOW)])
        chars = np.pad(part, (0, max(0, WINDOW - len(part))), constant_values=PAD)[None]
        ahead, back, total = self._sums(self.emissions(chars)[0])
        tags = _tags([(kind, start - first, end - first)], end - first)[start - first:]
        return float(np.exp(ahead + back - total)[0, np.arange(start - first, end - first), tags].min())

    def slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``tags``."""
        scores, states, kept = self.emissions(chars)
        moves, n = self.params["moves"], len(chars)
        ahead, back, total = self._sums(scores)
        error = (np.exp(ahead + back - total) - np.eye(TAGS, dtype=np.float32)[tags]) / np.float32(n)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        slopes = {"moves": pairs / n, "bias": error.sum(axis=(0, 1)), "out": states.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, TAGS)}
        by_state = error @ self.params["out"].T
        for side, part, steps in zip(("ahead", "back"), np.split(by_state, 2, axis=2), kept):
            d_in, d_state = np.zeros_like(self.params[f"{side}_in"]), np.zeros_like(self.params[f"{side}_state"])
            d_h = d_cell = np.zeros((n, HIDDEN), np.float32)
            for t, state, before, cell, keep, add, show, new in reversed(steps):
                d_h, bent = d_h + part[:, t], np.tanh(cell)
                d_cell = d_cell + d_h * show * (1 - bent ** 2)
                gates = np.concatenate([d_cell * before * keep * (1 - keep), d_cell * new * add * (1 - add),
                                        d_h * bent * show * (1 - show), d_cell * add * (1 - new ** 2)], axis=1)
                d_in += np.eye(N_CLASSES, dtype=np.float32)[chars[:, t]].T @ gates
                d_state += state.T @ gates
                d_h, d_cell = gates @ self.params[f"{side}_state"].T, d_cell * keep
            slopes |= {f"{side}_in": d_in, f"{side}_state": d_state}
        return slopes

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        scores, moves = self.emissions(chars)[0], self.params["moves"]
        best, came = scores[:, 0], []
        for t in range(1, chars.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(chars)), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def _tags(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def invent_card(chance: np.random.Generator) -> str:
    start = "".join(map(str, (chance.integers(3, 7), *chance.integers(0, 10, 14))))
    return next(start + d for d in "0123456789" if _luhn(start + d))


def invent(kind: str, chance: np.random.Generator) -> str:
    """A made-up address or number in a form that the patterns miss."""

    def pick(*options: str) -> str:
        return options[chance.integers(len(options))]

    def digits(n: int) -> str:
        return "".join(map(str, chance.integers(0, 10, n)))

    def name() -> str:
        return "".join(map(chr, chance.integers(97, 123, chance.integers(2, 10))))

    if kind == "email":
        at, dot = (" at ", " dot ") if chance.random() < 0.5 else (
            pick("(at)", " (at) ", "[at]", " [at] ", "{at}"), pick(".", ".", " dot ", "(dot)", " (dot) ", "[dot]", " [dot] "))
        return name() + pick("", "." + name(), digits(2)) + at + dot.join([name(), *([name()] if chance.random() < 0.3 else []), pick("com", "org", "net", "de", "fr", "es")])
    if kind == "ip":
        return pick("[.]", "(.)", " . ").join(map(str, chance.integers(0, 256, 4)))
    if kind == "card":
        whole = invent_card(chance)
        return pick(".", ".", "/", "_", "  ").join(whole[i:i + 4] for i in range(0, 16, 4))
    a, b, c = digits(3), digits(3), digits(4)
    return pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"1-{a}-{b}-{c}", f"1 ({a}) {b}-{c}", f"00{digits(2)} {a} {b}{c}", f"0{a}/{b}{c}")


def invent_harmless(chance: np.random.Generator) -> str:
    """Made-up text with digits or spelled-out signs that is no personal data."""
    n = chance.integers(1, 29, 6)
    whole = "".join(map(str, chance.integers(0, 10, 24)))
    return (f"20{n[0]:02}-{n[1] % 12 + 1:02}-{n[2]:02}", f"20{n[0]:02}-{n[1] % 12 + 1:02}-{n[2]:02} {n[3] % 24:02}:{n[4]:02}:{n[5]:02}",
            f"{n[0]:02}.{n[1] % 12 + 1:02}.20{n[2]:02}", f"{n[0]},{whole[:3]},{whole[3:6]}.{whole[6:8]}", whole[:chance.integers(1, 16)],
            f"978-{whole[0]}-{whole[1:3]}-{whole[3:9]}-{whole[9]}", f"{n[0]}.{n[1]}.{n[2]}", f"19{whole[:2]}-20{whole[2:4]}",
            "the dot on the", "%x" % int("1" + whole))[chance.integers(10)]


def invented_texts(texts: list[str], n: int, chance: np.random.Generator) -> list[tuple[str, list[Span]]]:
    """Made-up spans and harmless numbers between pieces of ``texts``, with the spans."""
    found = []
    for i in range(n):
        around = []
        for _ in range(2):
            text = texts[chance.integers(len(texts))]
            at = int(chance.integers(0, len(text) + 1))
            around.append(TELLING.split(text[at:at + int(chance.integers(0, 30))])[0])
        lead = around[0] + (" ", ": ", "\n")[chance.integers(3)] if around[0] else ""
        rest = (" ", ", ", ". ", "\n")[chance.integers(4)] + around[1].lstrip()
        if i % 7 == 6:  # two cards that run into one another
            lead = lead[-20:]
            at = len(lead)
            found.append((f"{lead}{invent_card(chance)} {invent_card(chance)}{rest}", [("card", at, at + 16), ("card", at + 17, at + 33)]))
            continue
        kind = KINDS[i % 7] if i % 7 < 4 else None
        middle = invent(kind, chance) if kind else invent_harmless(chance)
        found.append((lead + middle + rest, [(kind, len(lead), len(lead) + len(middle))] if kind else []))
    return found


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and @ signs with the tags of the plain spans.

    Windows with other long numbers or spelled-out signs are left out, as they may
    hold personal data that the patterns miss.  Spans that overlap another kind's are
    labelled by the longer one.  Pairs of spans side by side teach their borders,
    and invented ones the forms that the patterns miss.
    """
    chars, tags, seen = [], [], []

    def add(text: str, spans: list[Span], start: int) -> None:
        part = _classes(text[start:start + WINDOW])
        chars.append(np.pad(part, (0, WINDOW - len(part)), constant_values=PAD))
        tags.append(np.pad(_tags(spans, max(len(text), start + WINDOW))[start:start + WINDOW], (0, 0)))

    chance = np.random.default_rng(9)
    for text in texts:
        found = candidates(text)
        plain = sorted((s for s in found if is_valid(s[0], text[s[1]:s[2]])), key=lambda s: s[1] - s[2])
        spans = [s for i, s in enumerate(plain) if all(s[2] <= o[1] or o[2] <= s[1] for o in plain[:i])]
        doubtful = [s for s in (*found, *((None, *m.span()) for m in DOUBTFUL.finditer(text)))
                    if s not in plain and (s[0] is None or s[2] - s[1] >= 8) and all(s[2] <= o[1] or o[2] <= s[1] for o in spans)]
        seen += [(s[0], text[s[1]:s[2]]) for s in spans]
        for place in {m.start() // STRIDE for m in TELLING.finditer(text)}:
            start = max(0, place * STRIDE - int(chance.integers(0, STRIDE)))
            if all(s[2] <= start or s[1] >= start + WINDOW for s in doubtful):
                add(text, spans, start)
    for _ in range(len(seen)):
        (kind, one), (other, two) = (seen[i] for i in chance.integers(0, len(seen), 2))
        lead, gap = " on the "[:chance.integers(0, 9)], ("  ", " ", ", ", "\n")[chance.integers(0, 4)]
        at = len(lead) + len(one) + len(gap)
        add(lead + one + gap + two + " and", [(kind, len(lead), len(lead) + len(one)), (other, at, at + len(two))], 0)
    for text, spans in invented_texts(texts, INVENTED if texts else 0, chance):
        add(text, spans, max(0, len(text) - WINDOW) if chance.random() < 0.5 else 0)
    return np.array(chars).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def fit(texts: list[str]) -> Tagger:
    """Train a tagger on the plain spans in ``texts`` and on invented ones, and set how certain its spans must be."""
    tagger, (chars, tags) = Tagger.new(), training_windows(texts)
    mean, square = ({k: np.zeros_like(v) for k, v in tagger.params.items()} for _ in range(2))
    chance = np.random.default_rng(4)
    for step in range(1, STEPS + 1 if len(chars) else 1):
        batch = chance.integers(0, len(chars), BATCH)
        for k, slope in tagger.slopes(chars[batch], tags[batch]).items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope ** 2 - square[k])
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            tagger.params[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    if texts:
        tagger.least_certainty = needed_certainty(tagger, invented_texts(texts, HELD_OUT, np.random.default_rng(5)))
    return tagger


def needed_certainty(tagger: Tagger, held_out: list[tuple[str, list[Span]]]) -> float:
    """The least certainty from which on ``PRECISION`` of the spans found in held-out texts are right."""
    found = tagged_spans([text for text, _ in held_out], tagger)
    graded = sorted(((tagger.certainty(text, s), s in spans) for (text, spans), own in zip(held_out, found)
                     for s in own if satisfies_rules(s[0], text, s[1], s[2])), reverse=True)
    right, least = 0, 1.0
    for n, (certainty, is_right) in enumerate(graded, 1):
        right += is_right
        if right >= PRECISION * n:
            least = certainty
    return least


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text, valid or not."""
    places = [(i, start) for i, text in enumerate(texts) for start in sorted(
        {max(0, k * STRIDE - MARGIN) for m in TELLING.finditer(text)
         for k in range(max(0, (m.start() - WINDOW) // STRIDE), (m.start() + WINDOW) // STRIDE + 1)}) if start < len(text)]
    tags: list[dict[int, int]] = [{} for _ in texts]
    for at in range(0, len(places), 2048):
        batch = places[at:at + 2048]
        parts = [_classes(texts[i][start:start + WINDOW]) for i, start in batch]
        chars = np.stack([np.pad(p, (0, WINDOW - len(p)), constant_values=PAD) for p in parts])
        for (i, start), found in zip(batch, tagger.decode(chars)):
            # The margins belong to the neighbouring windows, but at the beginning of the text.
            first = MARGIN if start else 0
            tags[i].update((start + int(t), int(found[t])) for t in np.flatnonzero(found)
                           if first <= t < (MARGIN + STRIDE if start else STRIDE - MARGIN + MARGIN))
    return [_read_off(t) for t in tags]


def _read_off(tags: dict[int, int]) -> list[Span]:
    spans: list[Span] = []
    for place in sorted(tags):
        kind, begins = KINDS[(tags[place] - 1) // 2], tags[place] % 2 == 1
        if not begins and spans and spans[-1][0] == kind and spans[-1][2] == place:
            spans[-1] = (kind, spans[-1][1], place + 1)
        else:
            spans.append((kind, place, place + 1))
    return spans


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """The plain spans of each text, and those that the tagger adds."""
    telling = [i for i, text in enumerate(texts) if TELLING.search(text)]
    result: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    for i, tagged in zip(telling, tagged_spans([texts[i] for i in telling], tagger)):
        text, plain = texts[i], plain_spans(texts[i])
        added = [s for s in tagged if satisfies_rules(s[0], text, s[1], s[2])
                 and all(s[2] <= o[1] or o[2] <= s[1] for o in plain) and tagger.certainty(text, s) >= tagger.least_certainty]
        result[i] = plain, added
    return result


def train(docs: DataFrame, text_col: str = "text") -> Tagger:
    """Fit a tagger on at most ``MAX_DOCUMENTS`` documents that hold a digit or an @ sign."""
    keep_batches_small(docs.sparkSession)
    texts = (docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
             # Only the surroundings of the signs are needed, and no more than a few of them.
             .select(F.slice(F.regexp_extract_all("text", F.lit(r"(?s)(.{0,80}[0-9@].{0,80})"), F.lit(1)), 1, 8).alias("parts"))
             .select(F.array_join("parts", "\n").alias("text"))
             .orderBy(F.xxhash64("text"), "text").limit(MAX_DOCUMENTS))
    return fit([r["text"] for r in texts.collect()])


def personal_data(text: Column, tagger: Tagger) -> Column:
    """A struct of two arrays of spans (kind, start, end): ``plain`` and ``added``."""
    kind = "array<struct<kind: string, start: long, end: long>>"

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            both = find_spans([t or "" for t in texts.to_pylist()], tagger)
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in b[k]] for b in both], spans) for k in (0, 1)],
                names=["plain", "added"])

    found.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(found, f"plain {kind}, added {kind}")(text)
