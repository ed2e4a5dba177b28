"""The SQL conformance queries against brute-force computations on the same documents."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from docflat.plans import document_sql
from tests.reference import arr, case_reference, documents, get, score_value, text

WS = " \t\n\x0b\f\r"


def norm(v):
    t = text(v)
    return None if t is None else t.strip(WS).upper()


def blank(v):
    t = text(v)
    return t is None or t.strip(WS) == ""


def parse_ts(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        try:
            return datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def parse_date(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            return datetime.strptime(v, "%Y-%m-%d").date()
        except ValueError:
            return None
    return None


def rec(x):
    return x if isinstance(x, dict) else {}


@pytest.fixture(scope="module")
def docs(tables_small):
    return documents(tables_small)


def got(spark, tables_small, fn):
    return Counter(map(tuple, fn(spark, tables_small).collect()))


def test_sql_filter(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        for r in arr(get(d, "data", "risks")):
            r = rec(r)
            sv = score_value(r.get("score"))
            if norm(r.get("result")) in ("HIGH", "REFER") and ((sv is not None and sv >= 50) or blank(r.get("ruleId"))):
                want[(f, i, r.get("id"), text(r.get("category")), norm(r.get("result")), sv,
                      "score" if sv is not None and sv >= 50 else "no_rule")] += 1
    assert got(spark, tables_small, document_sql.sql_filter) == want


def test_sql_lateral_view(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        risks = arr(get(d, "data", "risks"))
        if not risks:
            want[(f, i, None, None, None)] += 1
        for p, r in enumerate(risks):
            want[(f, i, p, rec(r).get("id"), text(rec(r).get("category")))] += 1
    assert got(spark, tables_small, document_sql.sql_lateral_view) == want


def test_sql_join_equi(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        inds = [rec(x) for x in arr(get(d, "data", "kyc", "individuals")) if isinstance(x, dict)]
        for e in arr(get(d, "data", "reviewCase", "reviewEvents")):
            for det in arr(rec(e).get("details")):
                det = rec(det)
                pid = det.get("partyId")
                matches = [x for x in inds if pid is not None and x.get("id") == pid]
                for m in matches or [None]:
                    want[(f, i, rec(e).get("eventID"), det.get("id"), pid, text(rec(e).get("eventType")),
                          text(m.get("fullName")) if m else None)] += 1
    assert got(spark, tables_small, document_sql.sql_join_equi) == want


def test_sql_join_semi_anti(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        for x in arr(get(d, "data", "kyc", "individuals")):
            x = rec(x)
            exc = arr(x.get("exceptions"))
            want[(f, i, x.get("id"), len(exc) > 0,
                  sum(1 for e in exc if norm(rec(e).get("code")) == "PEP_MATCH"))] += 1
    assert got(spark, tables_small, document_sql.sql_join_semi_anti) == want


def test_sql_join_theta(spark, tables_small, docs):
    import pyarrow.parquet as pq

    rules = pq.read_table(f"{tables_small}/risk_rules.parquet").to_pylist()
    want = Counter()
    for f, i, _, d in docs:
        for r in arr(get(d, "data", "risks")):
            r = rec(r)
            ts = parse_ts(r.get("lastUpdateTimeStamp"))
            for k in rules:
                if norm(r.get("ruleId")) == k["rule_id"] and ts is not None and ts >= k["effective_from"]:
                    want[(f, i, r.get("id"), k["rule_id"], k["weight"], k["active"])] += 1
    assert got(spark, tables_small, document_sql.sql_join_theta) == want


def test_sql_subquery(spark, tables_small, docs):
    counts = [len(arr(get(d, "data", "risks"))) for _, _, _, d in docs]
    avg = sum(counts) / len(counts)
    want = Counter()
    for (f, i, _, d), n in zip(docs, counts):
        pep = any(norm(rec(e).get("code")) == "PEP_MATCH"
                  for x in arr(get(d, "data", "kyc", "individuals")) for e in arr(rec(x).get("exceptions")))
        if n > avg and pep:
            want[(f, i, case_reference(d), n)] += 1
    assert got(spark, tables_small, document_sql.sql_subquery) == want


def test_sql_distinct(spark, tables_small, docs):
    g = defaultdict(lambda: [0, set(), set(), set()])
    for _, _, _, d in docs:
        row = g[text(get(d, "data", "reviewCase", "portfolioCode"))]
        row[0] += 1
        if case_reference(d) is not None:
            row[1].add(case_reference(d))
        for x in arr(get(d, "data", "kyc", "individuals")):
            x = rec(x)
            if x.get("id") is not None:
                row[2].add(x["id"])
                if arr(x.get("exceptions")):
                    row[3].add(x["id"])
    want = Counter((k, v[0], len(v[1]), len(v[2]), len(v[3])) for k, v in g.items())
    assert got(spark, tables_small, document_sql.sql_distinct) == want


def test_sql_grouping_sets(spark, tables_small, docs):
    c0, c1, c2 = Counter(), Counter(), 0
    for _, _, _, d in docs:
        div = text(get(d, "data", "reviewCase", "division"))
        for r in arr(get(d, "data", "risks")):
            c0[(div, text(rec(r).get("category")))] += 1
            c1[div] += 1
            c2 += 1
    want = Counter([(0, a, b, n) for (a, b), n in c0.items()] + [(1, a, None, n) for a, n in c1.items()]
                   + [(2, None, None, c2)])
    assert got(spark, tables_small, document_sql.sql_grouping_sets) == want


def test_sql_sort_limit(spark, tables_small, docs):
    cands = []
    for f, i, _, d in docs:
        for p, r in enumerate(arr(get(d, "data", "risks"))):
            sv = score_value(rec(r).get("score"))
            if sv is not None:
                rid = rec(r).get("id")
                cands.append((-sv, rid is None, rid or 0, f, i, p, rid, sv))
    cands.sort()
    want = [(k + 1, c[3], c[4], c[6], c[7]) for k, c in enumerate(cands[:100])]
    rows = sorted(map(tuple, document_sql.sql_sort_limit(spark, tables_small).collect()))
    assert rows == want


def test_sql_set_ops(spark, tables_small, docs):
    a, e = set(), set()
    for _, _, _, d in docs:
        ref = case_reference(d)
        if ref is None:
            continue
        if any(norm(rec(r).get("result")) == "HIGH" for r in arr(get(d, "data", "risks"))):
            a.add(ref)
        if any(arr(rec(x).get("exceptions")) for x in arr(get(d, "data", "kyc", "individuals"))):
            e.add(ref)
    want = Counter((c, c in a and c in e, c in a and c not in e, c in e and c not in a) for c in a | e)
    assert got(spark, tables_small, document_sql.sql_set_ops) == want


def test_sql_string_fns(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        for x in arr(get(d, "data", "kyc", "individuals")):
            x = rec(x)
            full = text(x.get("fullName"))
            name = None if full is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", full.strip(WS)).upper()
            email = text(x.get("email"))
            dom = email.rsplit("@", 1)[1].strip(WS).lower() if email and "@" in email else None
            addrs = arr(x.get("presentPreviousAddresses"))
            pc = text(rec(addrs[0]).get("postCode")) if addrs else None
            area = None if pc is None else pc.strip(WS).split(" ", 1)[0].upper()
            ini = "".join(t.strip(WS)[:1].upper() for t in (text(x.get("firstName")), text(x.get("surname")))
                          if t is not None)
            want[(f, i, x.get("id"), name, dom, area, ini)] += 1
    assert got(spark, tables_small, document_sql.sql_string_fns) == want


def test_sql_date_fns(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        s, u = parse_ts(get(d, "data", "reviewCase", "caseSubmitDate")), parse_ts(
            get(d, "data", "reviewCase", "lastUpdateTimeStamp"))
        bad = sum(1 for x in arr(get(d, "data", "kyc", "individuals"))
                  if rec(x).get("birthDate") is not None and parse_date(rec(x).get("birthDate")) is None)
        want[(f, i, s, u, (u.date() - s.date()).days if s and u else None,
              date(s.year, s.month, 1) if s else None, bad)] += 1
    assert got(spark, tables_small, document_sql.sql_date_fns) == want


def test_sql_math_cast(spark, tables_small, docs):
    import math

    want = Counter()
    for f, i, _, d in docs:
        for r in arr(get(d, "data", "risks")):
            r = rec(r)
            sv = score_value(r.get("score"))
            want[(f, i, r.get("id"), text(r.get("score")), sv, sv is not None,
                  int(10 * math.floor(sv / 10)) if sv is not None else None)] += 1
    assert got(spark, tables_small, document_sql.sql_math_cast) == want


def test_sql_array_map_fns(spark, tables_small, docs):
    want = Counter()
    for f, i, _, d in docs:
        for x in arr(get(d, "data", "kyc", "individuals")):
            x = rec(x)
            p = x.get("positions")
            if not isinstance(p, list):
                want[(f, i, x.get("id"), None, None, None, None, None)] += 1
                continue
            counts = Counter(v for v in p if v is not None)
            srt = sorted(v for v in p if v is not None) + [None] * sum(1 for v in p if v is None)
            want[(f, i, x.get("id"), len(p), "DIRECTOR" in p, tuple(srt), p[0] if p else None,
                  tuple(sorted(counts.items())))] += 1
    rows = Counter()
    for r in document_sql.sql_array_map_fns(spark, tables_small).collect():
        rows[(r.file_id, r.doc_index, r.individual_id, r.n_positions, r.is_director,
              None if r.positions_sorted is None else tuple(r.positions_sorted), r.first_position,
              None if r.position_counts is None else tuple(sorted(r.position_counts.items())))] += 1
    assert rows == want
