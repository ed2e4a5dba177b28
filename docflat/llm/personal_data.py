"""Personal data in texts: patterns with checksums, extended by a conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers exactly.  A linear-chain conditional random field over word shapes
learns from a small labelled table how such data looks in running text and adds
spans that the patterns can't express (an unusual separator, a missing prefix).
Pattern spans always stay; the field adds only spans that touch none of them and
pass the checksum or range check of their own kind.

Only words near a digit, ``@`` or ``+`` are decoded when the trained weights prove
that every other word is ordinary in any best labelling; otherwise all words are.

Null and empty texts have no spans.  Each row gives one row, whatever its other
columns hold; texts are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["ordinary", *KINDS]

# Possessive repeats and the looks behind keep the search linear on long runs of digits; they find
# the same leftmost matches as the plain patterns.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def holds(kind: int, text: str) -> bool:
    """Whether the text of a span passes the check of its kind."""
    if kind == 0:
        return "@" in text
    numbers = _NUMBER.findall(text)
    if kind == 1:
        return len(numbers) == 4 and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in numbers)
    digits = "".join(numbers)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """One try for each ``@``: its local part is the run before it, its domain the labels behind it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """``(kind, start, end)`` of all pattern matches: those that pass their check, and the refused."""
    passed = [(0, *span) for span in emails(text)]
    refused = []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        if kind != 3 or "+" in text:
            for found in pattern.finditer(text):
                (passed if holds(kind, found[0]) else refused).append((kind, *found.span()))
    return passed, refused


# --- word shapes -----------------------------------------------------------------------------

SLOTS = 4096
_TELLING = re.compile(r"[0-9@+]")
_WORD = re.compile(r"\S+")
_RUNS = [(re.compile(r"[0-9]+"), lambda m: "9" * min(len(m[0]), 5)), (re.compile(r"[^\W\d_]+"), lambda m: "a")]


def shape(word: str) -> str:
    """Digits become runs of up to five 9s and letters one ``a``: ``(017)`` is ``(999)``."""
    if not _TELLING.search(word):
        return "a"
    for pattern, short in _RUNS:
        word = pattern.sub(short, word[:64])
    return word


def features(shapes: list[str], digits: list[int]) -> np.ndarray:
    """Hashed features of each word: own shape, digit count, and the shapes around it."""
    n = len(shapes)
    around = ["", *shapes, ""]
    rows = [(f"s{around[i + 1]}", f"d{min(digits[i], 20)}", f"p{around[i]}", f"n{around[i + 2]}",
             f"b{around[i]} {around[i + 1]}") for i in range(n)]
    return np.array([[crc32(f.encode()) % SLOTS for f in row] for row in rows], dtype=np.int32).reshape(n, -1)


@dataclass
class Field:
    """Weights of the random field: per feature and label, and per pair of neighbouring labels."""

    emit: np.ndarray
    move: np.ndarray

    def ordinary_is_certain(self) -> bool:
        """Whether a plain word among plain words is ordinary in every best labelling."""
        plain = self.emit[features(["a"] * 3, [0] * 3)[1]].sum(axis=0)
        gain = plain[0] - plain[1:]
        leave = [min(self.move[a, 0] + self.move[0, b] - self.move[a, y] - self.move[y, b]
                     for a in range(len(LABELS)) for b in range(len(LABELS))) for y in range(1, len(LABELS))]
        return bool((gain + np.minimum(leave, self.move[:, 0].min() - self.move[:, 1:].max()) > 0).all())


def sections(text: str, everywhere: bool = False) -> list[list[tuple[int, int]]]:
    """Runs of words to decode: each telling word with two words on either side, joined where they meet."""
    if not everywhere and not _TELLING.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    if everywhere:
        return [words] if words else []
    out: list[list[tuple[int, int]]] = []
    done = 0
    for i, (start, end) in enumerate(words):
        if _TELLING.search(text, start, end):
            first = max(done, i - 2)
            if not out or first > done or done == 0:
                out.append([])
            out[-1] += words[first:i + 3]
            done = min(len(words), i + 3)
    return out


def section_features(text: str, section: list[tuple[int, int]]) -> np.ndarray:
    words = [text[start:end] for start, end in section]
    return features([shape(w) for w in words], [sum(c.isdigit() for c in w[:64]) for w in words])


def batches_by_length(lengths: list[int], cells: int = 200_000) -> Iterator[list[int]]:
    """Positions of sequences of similar length, few enough that a padded batch stays small."""
    chosen: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if chosen and lengths[i] * (len(chosen) + 1) > cells:
            yield chosen
            chosen = []
        chosen.append(i)
    if chosen:
        yield chosen


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), lengths.max(), *sequences[0].shape[1:]), dtype=np.int32)
    for row, s in zip(out, sequences):
        row[:len(s)] = s
    return out, lengths


def viterbi(sequences: list[np.ndarray], field: Field) -> list[np.ndarray]:
    """Best labels of each sequence of feature rows, many sequences at a time."""
    out: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(sequences)
    for chosen in batches_by_length([len(s) for s in sequences]):
        x, lengths = padded([sequences[i] for i in chosen])
        steps = x.shape[1]
        score = field.emit[x[:, 0]].sum(axis=1)
        came = np.zeros((steps, len(chosen), len(LABELS)), dtype=np.int8)
        for t in range(1, steps):
            ways = score[:, :, None] + field.move
            came[t] = ways.argmax(axis=1)
            there = ways.max(axis=1) + field.emit[x[:, t]].sum(axis=1)
            going = (t < lengths)[:, None]
            score = np.where(going, there, score)
            came[t] = np.where(going, came[t], np.arange(len(LABELS)))
        label = score.argmax(axis=1)
        path = np.zeros((steps, len(chosen)), dtype=int)
        for t in range(steps - 1, -1, -1):
            path[t] = label
            label = np.take_along_axis(came[t], label[:, None], axis=1)[:, 0] if t else label
        for k, i in enumerate(chosen):
            out[i] = path[:lengths[k], k]
    return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(labelled: list[tuple[str, list[Span]]], steps: int = 80, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit the field to texts with known spans: forward and backward sums, then Adam on the likelihood."""
    xs, ys = [], []
    for text, spans in labelled:
        for section in sections(text):
            xs.append(section_features(text, section))
            ys.append(np.array([next((1 + kind for kind, a, b in spans if a < end and start < b), 0)
                                for start, end in section]))
        plain = [m.span() for _, m in zip(range(12), _WORD.finditer(text)) if not _TELLING.search(m[0])]
        if plain:
            xs.append(section_features(text, plain))
            ys.append(np.zeros(len(plain), dtype=int))
    size = len(LABELS)
    field = Field(np.zeros((SLOTS, size)), np.zeros((size, size)))
    if not xs:
        field.emit[:, 0] = 1.0
        return field
    parts = [(*padded([xs[i] for i in chosen]), padded([ys[i] for i in chosen])[0])
             for chosen in batches_by_length([len(x) for x in xs])]
    state = [np.zeros_like(p) for p in (field.emit, field.move) for _ in range(2)]
    for step in range(1, steps + 1):
        emit_g, move_g = decay * len(xs) * field.emit, decay * len(xs) * field.move
        for x, lengths, y in parts:
            n, length = x.shape[:2]
            here = field.emit[x].sum(axis=2)
            real = np.arange(length) < lengths[:, None]
            ahead, back = np.zeros_like(here), np.zeros_like(here)
            ahead[:, 0] = here[:, 0]
            for t in range(1, length):
                ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + field.move, 1) + here[:, t]
            for t in range(length - 2, -1, -1):
                after = log_sum(field.move + (here[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(real[:, t + 1, None], after, 0)
            whole = log_sum(ahead[np.arange(n), lengths - 1], 1)
            wrong = np.exp(ahead + back - whole[:, None, None]) - np.eye(size)[y]
            wrong[~real] = 0
            for slot in range(x.shape[2]):
                np.add.at(emit_g, x[:, :, slot], wrong)
            if length > 1:
                pairs = np.exp(ahead[:, :-1, :, None] + field.move + (here + back)[:, 1:, None, :]
                               - whole[:, None, None, None])
                pairs -= np.eye(size)[y[:, :-1]][..., None] * np.eye(size)[y[:, 1:]][:, :, None, :]
                move_g += pairs[real[:, 1:]].sum(axis=0)
        for k, (p, g) in enumerate(((field.emit, emit_g / len(xs)), (field.move, move_g / len(xs)))):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return field


# --- over a table ----------------------------------------------------------------------------

def field_spans(text: str, section: list[tuple[int, int]], labels: np.ndarray) -> Iterator[Span]:
    """Neighbouring words of one kind as a span, without the punctuation around it."""
    i = 0
    while i < len(section):
        j = i + 1
        while j < len(section) and labels[j] == labels[i]:
            j += 1
        if labels[i]:
            start, end = section[i][0], section[j - 1][1]
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start < end:
                yield int(labels[i]) - 1, start, end
        i = j


def find_all(texts: list[str | None], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and all its spans, both ordered by kind and start."""
    everywhere = not field.ordinary_is_certain()
    found, places, sequences = [], [], []
    for i, text in enumerate(texts):
        text = text or ""
        found.append(pattern_spans(text)[0])
        for section in sections(text, everywhere):
            places.append((i, section))
            sequences.append(section_features(text, section))
    more: list[list[Span]] = [[] for _ in texts]
    for (i, section), labels in zip(places, viterbi(sequences, field)):
        if labels.any():
            more[i] += field_spans(texts[i], section, labels)
    out = []
    for text, passed, extra in zip(texts, found, more):
        known = sorted(span[1:] for span in passed)
        starts, ends = [a for a, _ in known], np.maximum.accumulate([b for _, b in known] or [0])
        new = [s for s in extra if (not (k := np.searchsorted(starts, s[2])) or ends[k - 1] <= s[1]) and holds(s[0], text[s[1]:s[2]])]
        out.append((sorted(passed), sorted(passed + new)))
    return out


# Made-up data in forms that the patterns miss, and other words with digits.
FORMS = {
    "email": ["ann@ example.com"],
    "ip": ["192-0-2-17", "192,0,2,17", "192 . 0 . 2 . 17"],
    "card": ["4111.1111.1111.1111", "4111/1111/1111/1111", "4111_1111_1111_1111"],
    "phone": ["(555) 010-1000", "(0555) 010 1000", "(555)010-1000", "555-010-1000", "555.010.1000", "555/010-1000", "555 010 1000",
              "555 010-1000", "0555 0101000", "0555/0101000", "0555-010100", "1-555-010-1000", "1 (555) 010-1000", "+1/555/010/1000"],
    "ordinary": ["7", "42", "350", "1998", "12500", "1234567890", "3.14", "12,500.00", "1,234,567", "10:30", "2024-05-01", "01.05.2024",
                 "2024/05/01", "2024-05-01 10:30", "2024-05-01T10:30:00", "1990-2010", "2.10.3", "50%", "10 20 30", "978-3-16-148410-0",
                 "a1b2c3d4e5", "3rd", "(2024)", "(12)", "@", "+", "1 + 2"],
}
_NUMBERS = re.compile(r"[+(]?[0-9][0-9 ()./-]*[0-9]")


def examples() -> list[tuple[str, list[Span]]]:
    """Every form of ``FORMS`` at the start, in the middle and at the end of a sentence."""
    return [(before + form + after, [(KINDS.index(kind), len(before), len(before) + len(form))] if kind in KINDS else [])
            for kind, forms in FORMS.items() for form in forms
            for before, after in (("", " is what they wrote"), ("they wrote ", " in the note"), ("this is in the note: ", "."))]


def in_doubt(text: str, spans: list[Span]) -> bool:
    """Whether a text holds numbers outside its spans that can be a phone number in another form."""
    return any(holds(3, m[0]) and not any(a < m.end() and m.start() < b for _, a, b in spans) for m in _NUMBERS.finditer(text))


def labelled_sample(docs: DataFrame, size: int = 400) -> list[tuple[str, list[Span]]]:
    """A small labelled table: the examples, and up to ``size`` passages that hold a digit or ``@``.

    The patterns mark the passages, so those with numbers in doubt are left out.
    """
    around = "substring(text, greatest(1, regexp_instr(text, '[0-9@]') - 200), 400)"
    passages = (docs.select(F.col("text").cast("string")).where("text rlike '[0-9@]'").select(F.expr(around).alias("part"))
                .groupBy("part").agg(F.xxhash64("part").alias("h"))
                .orderBy("h", "part").limit(size).collect())
    marked = [(row["part"], pattern_spans(row["part"])[0]) for row in passages]
    return examples() + [(text, spans) for text, spans in marked if not in_doubt(text, spans)]


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, base, spans)``: pattern spans and all spans, as arrays of ``(kind, start, end)``.

    Positions count code points and the end is exclusive.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = find_all(part.column(1).to_pylist(), field)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([named(f[k]) for f in found], span) for k in (0, 1))],
                    ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, base {spans}, spans {spans}")
