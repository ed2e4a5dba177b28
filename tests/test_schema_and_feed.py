"""Schema inference, the pinned scan and feed JSON functions against brute-force computations."""

import json
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq

from docflat.plans import feed
from tests.reference import arr, documents, get, text
from tests.test_sql_queries import parse_ts

# Merge rules for JSON kinds: what a field is typed as when documents disagree.
SCALARS = {"bigint", "double", "boolean", "string"}


def kind_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return ("struct", {k: kind_of(x) for k, x in v.items()})
    return ("array", merge_all(kind_of(x) for x in v))


def merge(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if isinstance(a, str) and isinstance(b, str):
        if a == b:
            return a
        if {a, b} == {"bigint", "double"}:
            return "double"
        return "string"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        return ("struct", {k: merge(a[1].get(k), b[1].get(k)) for k in a[1].keys() | b[1].keys()})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", merge(a[1], b[1]))
    return "string"


def merge_all(kinds):
    out = None
    for k in kinds:
        out = merge(out, k)
    return out


def label(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "struct":
        return "struct"
    return f"array<{label(t[1]) if t[1] is not None else 'string'}>"


def rows_of(t, prefix=""):
    out = {}
    for name, sub in t[1].items():
        path = prefix + name
        if isinstance(sub, tuple) and sub[0] == "array":
            out[path + "[]"] = label(sub)
            if isinstance(sub[1], tuple) and sub[1][0] == "struct":
                out.update(rows_of(sub[1], path + "[]."))
        else:
            out[path] = label(sub)
            if isinstance(sub, tuple):
                out.update(rows_of(sub, path + "."))
    return out


def payload_object(p):
    if p is None:
        return None
    try:
        v = json.loads(p, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_sql_json_fns(spark, tables_odd):
    want = Counter()
    for r in pq.read_table(f"{tables_odd}/case_events.parquet").to_pylist():
        m = payload_object(r["payload"])
        if m is None:
            want[(r["msg_offset"], None, None, None, None, None)] += 1
            continue
        seq = get(m, "meta", "seq")
        det = m.get("details")
        want[(r["msg_offset"], text(m.get("eventID")), text(m.get("channel")),
              int(seq) if isinstance(seq, int) else None,
              len(det) if isinstance(det, list) else None, "score" in m)] += 1
    assert Counter(map(tuple, feed.sql_json_fns(spark, tables_odd).collect())) == want


def test_feed_json_lines_query(spark, tables_odd):
    want = Counter()
    for r in pq.read_table(f"{tables_odd}/case_events.parquet").to_pylist():
        m = payload_object(r["payload"])
        if m is None:
            continue
        for d in arr(m.get("details")):
            d = d if isinstance(d, dict) else {}
            want[(text(m.get("caseReferenceNumber")), text(m.get("eventID")), d.get("id"), text(d.get("party")),
                  text(d.get("oldData")), text(d.get("newData")))] += 1
    assert Counter(map(tuple, feed.feed_json_lines_query(spark, tables_odd).collect())) == want


def test_late_event_report(spark, tables_odd):
    seen = {}
    for r in pq.read_table(f"{tables_odd}/case_events.parquet").to_pylist():
        seen.setdefault(r["msg_offset"], r)
    days = {}
    for r in seen.values():
        m = payload_object(r["payload"])
        c = parse_ts(m.get("createDate")) if m else None
        if c is None:
            continue
        delay = r["arrived_at"] - c
        row = days.setdefault(c.date(), [0, 0, 0, None])
        row[0] += 1
        row[1] += delay > timedelta(hours=1)
        row[2] += delay > timedelta(days=1)
        hours = delay / timedelta(hours=1)
        row[3] = hours if row[3] is None else max(row[3], hours)
    got = {r.event_date: r for r in feed.late_event_report(spark, tables_odd).collect()}
    assert set(got) == set(days)
    for day, (n, h, d, worst) in days.items():
        r = got[day]
        assert (r.n_events, r.n_late_1h, r.n_late_1d) == (n, h, d)
        assert abs(r.max_delay_hours - worst) < 1e-6 and abs(r.p_late_1d - d / n) < 1e-12


def test_flatten_auto_names_and_rows(spark, tables_small):
    from docflat.plans import flattening

    flat = flattening.flatten_auto(spark, tables_small)
    assert len({c.lower() for c in flat.columns}) == len(flat.columns)

    def innermost(value, path=()):
        """The arrays that records without child records come from."""
        found = []
        for name, inner in (value or {}).items():
            if isinstance(inner, dict):
                found += innermost(inner, (*path, name))
            elif isinstance(inner, list) and any(isinstance(x, dict) for x in inner):
                for x in inner:
                    found += innermost(x, (*path, name)) or [".".join((*path, name))]
        return found

    want = Counter((f, i, of) for f, i, _, d in documents(tables_small) for of in innermost(d) or [None])
    assert Counter(map(tuple, flat.select("file_id", "doc_index", "row_of").collect())) == want


def test_flatten_all_keeps_every_value_once_per_element(spark):
    from docflat.operators.nested import flatten_all

    df = spark.createDataFrame([(1, ([(1, ["x"], [(7,), (8,)]), (2, None, [])], [(3,), None]), "t"), (2, None, "u")],
                               "k int, r struct<a array<struct<id int, p array<string>, c array<struct<id int>>>>, b array<struct<id int>>>, row_of string")
    got = flatten_all(df)
    assert got.columns == ["row_of", "k", "row_of_1", "a_id", "p", "b_id", "c_id"]
    assert Counter(map(tuple, got.collect())) == Counter([
        ("r.a.c", 1, "t", 1, '["x"]', None, 7), ("r.a.c", 1, "t", 1, '["x"]', None, 8), ("r.a", 1, "t", 2, None, None, None),
        ("r.b", 1, "t", None, None, 3, None), ("r.b", 1, "t", None, None, None, None), (None, 2, "u", None, None, None, None)])
