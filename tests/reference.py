"""Brute-force readings of the landing table with Python's json module, for comparison."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(strict=True, parse_constant=_no_constant)


def classify(path: str, raw: bytes):
    """(status, documents-or-None) for one landed file, by the rules of the library."""
    name = path.rsplit("/", 1)[-1]
    if not name.endswith(".json") or name.startswith("_") or name.startswith("."):
        return "skipped", None
    body = raw[3:] if raw.startswith(b"\xef\xbb\xbf") else raw
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    if _SPACE.fullmatch(text):
        return "empty", None
    values, pos = [], _SPACE.match(text, 0).end()
    try:
        while pos < len(text):
            value, pos = DECODER.raw_decode(text, pos)
            values.append(value)
            pos = _SPACE.match(text, pos).end()
    except ValueError:
        return ("multiple_roots" if len(values) > 1 else "malformed"), None
    if len(values) > 1:
        return "multiple_roots", None
    root = values[0]
    if isinstance(root, dict):
        return "valid", [root]
    if isinstance(root, list) and all(isinstance(x, dict) for x in root):
        return "valid", root
    return "not_object", None


def landed(tables_dir: str):
    t = pq.read_table(f"{tables_dir}/case_files.parquet").to_pylist()
    return t


def documents(tables_dir: str):
    """[(file_id, doc_index, landed_at, doc)] for every document of every valid file."""
    out = []
    for row in landed(tables_dir):
        status, docs = classify(row["file_path"], row["raw_bytes"])
        if status == "valid":
            for i, d in enumerate(docs):
                out.append((row["file_id"], i, row["landed_at"], d))
    return out


def arr(v):
    return v if isinstance(v, list) else []


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def text(v):
    """A JSON value as Spark renders it into a text field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def score_value(v):
    t = text(v)
    if t is None:
        return None
    t = t.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def case_reference(doc):
    for path in (("data", "risks"), ("data", "kyc", "individuals")):
        for el in arr(get(doc, *path)):
            if isinstance(el, dict) and el.get("caseReferenceNumber") is not None:
                return text(el["caseReferenceNumber"])
    return None
