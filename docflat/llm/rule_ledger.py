"""Quality rules kept as a ledger of bits and measurements.

``build_ledger`` reads every text once and stores, per document, what was
measured and one bit for each rule that failed.  A policy is a named set of
rules; applying another one, or asking what dropping a rule would change, reads
only the ledger and never a text again.

Null and empty texts have no words, so they fail ``short_text``.  Each row
gives one row, repeated rows included; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]

_WHITE, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _CAPITALS + _CAPITALS.lower()

#: Rules in bit order; each holds when a text fails it.  New rules go to the end, so old ledgers stay valid.
RULES = {
    "short_text": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 2 * n_words",
    "capitals": "n_letters > 0 and 100 * n_capitals > 50 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policies by version.
POLICIES = {
    "base": ["short_text", "repeated_phrases"],
    "v1": list(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    a = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.uint64)
    # A linear hash with large odd factors tells the windows of one text apart.
    keys = a[:-2] + a[1:-1] * np.uint64(0x9E3779B97F4A7C15) + a[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(words), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    starts = int(((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80).sum())
    return (len(words), starts - _count(text, _WHITE), _count(text, _SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), _count(text, _LETTERS), _count(text, _CAPITALS))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(text.as_py()) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["doc_id", *MEASURES])


def build_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, <measures>, failed)``: bit *i* of ``failed`` is set when rule *i* of ``RULES`` failed."""
    measured = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = " | ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def mask(policy: list[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(policy))


def fails(policy: list[str]) -> Column:
    """Whether a ledger row fails one of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(ledger: DataFrame, policy: list[str]) -> DataFrame:
    """``(rule, n_failed, n_only)`` for each rule of a policy, from one pass over the ledger's bits.

    ``n_only`` documents fail no other rule of the policy: they would come back without this one.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).cast("long").alias("bit"))
                                for rule in policy)))
    return (counts.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.expr("if(bits & r.bit != 0, n, 0)")).alias("n_failed"),
                 F.sum(F.expr("if(bits = r.bit, n, 0)")).alias("n_only")))


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, which follows the named policy and the base rules."""
    return build_ledger(docs).withColumns({
        "base_failed": fails(POLICIES["base"]), "kept": ~fails(POLICIES["base"] + POLICIES[policy])})
